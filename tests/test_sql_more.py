import pytest

from gridcast import jobs
from gridcast.plans import day_lengths_sql, energy_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    ("day_length_minutes", day_lengths_sql.DAY_LENGTH_MINUTES_SQL, ["country", "month_index"]),
    ("day_length_extremes", day_lengths_sql.DAY_LENGTH_EXTREMES_SQL, ["country", "extreme"]),
    ("day_length_trend", day_lengths_sql.DAY_LENGTH_TREND_SQL, ["country"]),
    ("load_lags", energy_sql.LOAD_LAGS_SQL, ["area", "timestamp"]),
    ("load_lags_by_rows", energy_sql.LOAD_LAGS_BY_ROWS_SQL, ["area", "timestamp"]),
    ("naive_forecast_errors", energy_sql.NAIVE_FORECAST_ERRORS_SQL, ["area", "lag_hours", "is_weekend"]),
]


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql, keys):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-9, abs_tol=1e-9)
