import pytest

from gridcast import jobs
from gridcast.plans import features_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    ("dashboard_series", features_sql.DASHBOARD_SERIES_SQL, ["area", "timestamp"]),
    ("load_by_day_type", features_sql.LOAD_BY_DAY_TYPE_SQL, ["area", "day_type"]),
    ("load_weather_correlation_by_area", features_sql.LOAD_WEATHER_CORRELATION_BY_AREA_SQL, ["area", "measure"]),
    ("weather_chunk_plan", features_sql.WEATHER_CHUNK_PLAN_SQL, ["station", "chunk_start"]),
    ("feature_table_coverage", features_sql.FEATURE_TABLE_COVERAGE_SQL, ["area"]),
    ("daily_load_profile", features_sql.DAILY_LOAD_PROFILE_SQL, ["area", "day_type", "hour"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql, keys):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-9, abs_tol=1e-9)
