"""Plan checks: fact data never funnels into one partition, filters and columns reach the scan."""

import pytest

from gridcast import jobs

FACT_JOBS = ["prepare_energy", "prepare_station_weather", "regional_weather", "station_temperatures",
             "load_lags", "load_lags_by_rows", "energy_hour_gaps", "build_feature_table",
             "build_station_feature_table", "profile_energy", "naive_forecast_errors", "cleaning_audit"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_JOBS)
def test_no_single_partition_exchange(spark, sf, name):
    plan = _plan(getattr(jobs, name)(spark, sf))
    assert "SinglePartition" not in plan


def test_no_python_in_hot_paths(spark, sf):
    for name in ["prepare_energy", "prepare_station_weather", "build_feature_table", "prepare_holidays",
                 "build_sun_table", "profile_weather"]:
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_scan_prunes_columns(spark, sf):
    plan = _plan(jobs.energy_invalid_timestamps(spark, sf))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "load_actual_entsoe_transparency" not in scan and "utc_timestamp" in scan


def test_points_window_prunes_partitions(spark, sf, tmp_path):
    from gridcast.plans import features
    features.write_points(jobs.publish_points(spark, sf), str(tmp_path / "p"))
    stored = spark.read.parquet(str(tmp_path / "p"))
    plan = _plan(features.read_points_window(stored, start="2019-01-01T00:00:00Z", stop="2019-01-03T00:00:00Z"))
    assert "PartitionFilters: [isnotnull(_month" in plan or "_month" in plan.split("PartitionFilters")[1][:200]


def test_points_of_an_hour_are_gathered_before_the_shuffle(spark):
    from gridcast.plans import features
    points = spark.sql("select 'A' area, timestamp'2019-01-01' _time, 'features_hourly' _measurement, 'load_mw' _field, "
                       "cast(id as double) _value from range(2)")
    assert _plan(features.read_points_window(points)).count("Exchange hashpartitioning") == 1
