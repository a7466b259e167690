import pytest

from gridcast import jobs
from gridcast.plans import holidays_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    ("prepare_holidays", holidays_sql.PREPARE_HOLIDAYS_SQL,
     ["country", "page_year", "holiday_name", "date_raw"]),
    ("holidays_per_year", holidays_sql.HOLIDAYS_PER_YEAR_SQL, ["country", "page_year"]),
    ("holiday_name_counts", holidays_sql.HOLIDAY_NAME_COUNTS_SQL, ["country", "rank"]),
    ("holiday_weekday_mismatches", holidays_sql.HOLIDAY_WEEKDAY_MISMATCHES_SQL, ["country"]),
    ("holiday_dates", holidays_sql.HOLIDAY_DATES_SQL, ["country", "date"]),
    ("holidays_per_year_stats", holidays_sql.HOLIDAYS_PER_YEAR_STATS_SQL, ["country"]),
]


def test_calendar_matches_sql(spark, sf):
    got = jobs.build_calendar(spark, sf)
    expected = spark.createDataFrame(duckdb_result(holidays_sql.BUILD_CALENDAR_SQL, sf)).select(got.columns)
    expected = expected.selectExpr("country", "cast(timestamp as timestamp) as timestamp", "weekday",
                                   "is_weekend", "is_holiday")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0


@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_job_matches_sql(spark, request, folder, name, sql, keys):
    root = request.getfixturevalue(folder)
    got = getattr(jobs, name)(spark, root)
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_profiles_match_sql(spark, request, folder):
    from gridcast.plans import day_lengths_sql
    root = request.getfixturevalue(folder)
    keys = ["scope", "section", "column_a", "statistic"]
    for name, sql in [("profile_holidays", holidays_sql.PROFILE_HOLIDAYS_SQL),
                      ("profile_day_lengths", day_lengths_sql.PROFILE_DAY_LENGTHS_SQL)]:
        got = getattr(jobs, name)(spark, root)
        assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-9, abs_tol=1e-9)
