import pytest

from gridcast import jobs
from gridcast.plans import sources_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    ("publish_places", sources_sql.PUBLISH_PLACES_SQL, ["area", "station"]),
    ("ingest_weather_payloads", sources_sql.INGEST_WEATHER_PAYLOADS_SQL,
     ["city", "time", "temp", "dwpt", "rhum", "prcp", "snow", "wdir", "wspd", "wpgt", "pres", "tsun", "coco"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql, keys):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-12, abs_tol=1e-12)
