import pytest

from gridcast.plans import weather, weather_sql
from gridcast.sources.tables import Tables
from tests.compare import assert_same_rows, duckdb_result, rows_of


def _panel(t):
    return weather.prepare_station_weather(t.weather_raw)


CASES = [
    ("prepare_station_weather", lambda t: _panel(t), weather_sql.PREPARE_STATION_WEATHER_SQL, ["city", "timestamp"]),
    ("regional_weather", lambda t: weather.regional_weather(_panel(t), t.market_areas),
     weather_sql.REGIONAL_WEATHER_SQL, ["area", "timestamp"]),
    ("station_temperatures", lambda t: weather.station_temperatures(_panel(t), t.market_areas),
     weather_sql.STATION_TEMPERATURES_SQL, ["area", "timestamp"]),
    ("weather_file_parts", lambda t: weather.weather_file_parts(t.weather_raw), weather_sql.WEATHER_FILE_PARTS_SQL,
     ["source_file"]),
    ("weather_file_inventory", lambda t: weather.weather_file_inventory(t.weather_raw, t.market_areas),
     weather_sql.WEATHER_FILE_INVENTORY_SQL, ["area", "station"]),
    ("weather_missing_counts", lambda t: weather.weather_missing_counts(t.weather_raw),
     weather_sql.WEATHER_MISSING_COUNTS_SQL, ["city", "column_name"]),
    ("weather_invalid_times", lambda t: weather.weather_invalid_times(t.weather_raw),
     weather_sql.WEATHER_INVALID_TIMES_SQL, ["source_file", "line_no"]),
    ("weather_out_of_range", lambda t: weather.weather_out_of_range(t.weather_raw),
     weather_sql.WEATHER_OUT_OF_RANGE_SQL, ["source_file", "line_no", "rule"]),
    ("weather_violation_counts", lambda t: weather.weather_violation_counts(t.weather_raw),
     weather_sql.WEATHER_VIOLATION_COUNTS_SQL, ["city", "rule"]),
    ("weather_duplicate_count", lambda t: weather.weather_duplicate_count(t.weather_raw),
     weather_sql.WEATHER_DUPLICATE_COUNT_SQL, ["city"]),
    ("station_time_coverage", lambda t: weather.station_time_coverage(t.weather_raw),
     weather_sql.STATION_TIME_COVERAGE_SQL, ["city"]),
    ("weather_describe", lambda t: weather.weather_describe(t.weather_raw), weather_sql.WEATHER_DESCRIBE_SQL,
     ["city", "column_name"]),
    ("weather_correlation_matrix", lambda t: weather.weather_correlation_matrix(t.weather_raw),
     weather_sql.WEATHER_CORRELATION_MATRIX_SQL, ["column_a", "column_b"]),
    ("station_mean_temperature", lambda t: weather.station_mean_temperature(t.weather_raw),
     weather_sql.STATION_MEAN_TEMPERATURE_SQL, ["city"]),
    ("station_hour_gaps", lambda t: weather.station_hour_gaps(_panel(t)), weather_sql.STATION_HOUR_GAPS_SQL,
     ["city", "gap_start"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_weather_jobs_match_sql(spark, request, folder, name, job, sql, keys):
    root = request.getfixturevalue(folder)
    got = job(Tables(spark, root))
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-7, abs_tol=1e-7)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_profiles_match_sql(spark, request, folder):
    from gridcast import jobs
    from gridcast.plans import energy_sql
    root = request.getfixturevalue(folder)
    keys = ["scope", "section", "column_a", "column_b", "statistic"]
    for name, sql in [("profile_energy", energy_sql.PROFILE_ENERGY_SQL),
                      ("profile_weather", weather_sql.PROFILE_WEATHER_SQL)]:
        got = getattr(jobs, name)(spark, root)
        assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-7, abs_tol=1e-7)
