import pytest

from gridcast.plans import energy, energy_sql
from gridcast.sources.tables import Tables
from tests.compare import assert_same_rows, duckdb_result, rows_of

CASES = [
    (energy.prepare_energy, energy_sql.PREPARE_ENERGY_SQL, ["area", "timestamp"]),
    (energy.energy_missing_counts, energy_sql.ENERGY_MISSING_COUNTS_SQL, ["area", "column_name"]),
    (energy.energy_invalid_timestamps, energy_sql.ENERGY_INVALID_TIMESTAMPS_SQL, ["area", "line_no"]),
    (energy.energy_out_of_range, energy_sql.ENERGY_OUT_OF_RANGE_SQL, ["area", "line_no", "rule"]),
    (energy.energy_describe, energy_sql.ENERGY_DESCRIBE_SQL, ["area", "column_name"]),
    (energy.load_forecast_deviation_stats, energy_sql.LOAD_FORECAST_DEVIATION_STATS_SQL, ["area"]),
    (energy.energy_correlation_matrix, energy_sql.ENERGY_CORRELATION_MATRIX_SQL, ["area", "column_a", "column_b"]),
    (energy.score_provider_forecast, energy_sql.SCORE_PROVIDER_FORECAST_SQL, ["area"]),
]


@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_energy_jobs_match_sql(spark, request, folder, job, sql, keys):
    root = request.getfixturevalue(folder)
    got = job(Tables(spark, root).energy_raw)
    assert_same_rows(rows_of(got), duckdb_result(sql, root), keys, rel=1e-7, abs_tol=1e-7)


def test_energy_hour_gaps(spark, sf):
    got = energy.energy_hour_gaps(energy.prepare_energy(Tables(spark, sf).energy_raw))
    assert_same_rows(rows_of(got), duckdb_result(energy_sql.ENERGY_HOUR_GAPS_SQL, sf), ["area", "gap_start"])


def test_prepare_energy_is_idempotent_and_unique(spark, odd):
    from pyspark.sql import functions as F
    out = energy.prepare_energy(Tables(spark, odd).energy_raw)
    assert out.groupBy("area", "timestamp").count().filter("count > 1").count() == 0
    again = out.withColumn("line_no", F.lit(1)).withColumn(
        "utc_timestamp", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'")).withColumnsRenamed(
        {"load_mw": "load_actual_entsoe_transparency", "solar_mw": "solar_generation_actual",
         "wind_mw": "wind_onshore_generation_actual"})
    assert energy.prepare_energy(again).exceptAll(out).count() == 0


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("A", 1)], "area string, line_no bigint")
    with pytest.raises(ValueError, match="utc_timestamp.*load_actual"):
        energy.prepare_energy(df)


def test_score_provider_forecast_example(spark):
    rows = [("A", 1, "2019-01-01T00:00:00Z", "x", 100.0, 110.0, None, 0.0, 0.0),
            ("A", 2, "2019-01-01T01:00:00Z", "x", 200.0, 170.0, None, 0.0, 0.0)]
    from gridcast.sources.tables import ENERGY_RAW_SCHEMA
    df = spark.createDataFrame(rows, ENERGY_RAW_SCHEMA)
    r = energy.score_provider_forecast(df).collect()[0]
    assert r.n == 2 and r.mae == pytest.approx(20) and r.rmse == pytest.approx(22.3607, abs=1e-4)
    assert r.rel_mae == pytest.approx(0.1333, abs=1e-4)
