import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.functions.times import format_hms, parse_utc
from gridcast.operators.clean import drop_not_finite, first_per_key, in_period
from gridcast.plans import energy, weather
from gridcast.sources.tables import ENERGY_RAW_SCHEMA, WEATHER_RAW_SCHEMA


def test_instant_forms(spark):
    texts = ["2015-01-01T00:00:00Z", "2015-01-01T01:00:00+0100", "2015-01-01 00:00:00", "x", "",
             "2015-02-30 00:00:00", "2015-13-01T00:00:00Z", None, "31.12.2018 23:00", "2015-01-01T00:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_utc("s").alias("t")).collect()]
    assert got[:3] == [dt.datetime(2015, 1, 1)] * 3
    assert got[3:] == [None] * 7


def test_offsets_with_a_colon(spark):
    df = spark.createDataFrame([("2015-01-01T01:00:00+01:00",), ("2015-01-01T01:00:00+0100",), ("2015-01-01T00:00:00Z",),
                                ("2015-01-01T01:00:00+01:xx",)], "s string")
    got = [r.t for r in df.select(parse_utc("s", colon_offsets=True).alias("t")).collect()]
    assert got == [dt.datetime(2015, 1, 1)] * 3 + [None]
    assert df.select(parse_utc("s").alias("t")).first().t is None


def test_file_names_of_year_and_month_alone(spark):
    rows = [(f"raw/d/c/{name}.csv", 1, None, *([None] * 11)) for name in ("2019_03", "c_2019_03", "03")]
    got = {r.source_file[8:-4]: (r.year, r.month, r.valid)
           for r in weather.weather_file_parts(spark.createDataFrame(rows, WEATHER_RAW_SCHEMA)).collect()}
    assert got == {"2019_03": (2019, 3, False), "c_2019_03": (2019, 3, True), "03": (None, None, False)}


def test_period_ends(spark):
    df = spark.createDataFrame([(dt.datetime(2019, 12, 31, 23),), (dt.datetime(2020, 1, 1),),
                                (dt.datetime(2015, 1, 1),), (dt.datetime(2014, 12, 31, 23),)], "t timestamp")
    assert [r.t for r in df.filter(in_period("t")).orderBy("t").collect()] == [
        dt.datetime(2015, 1, 1), dt.datetime(2019, 12, 31, 23)]


def test_first_row_keeps_its_nulls(spark):
    df = spark.createDataFrame([("a", 1, None), ("a", 2, 5.0), ("a", 3, 6.0)], "k string, o long, v double")
    assert first_per_key(df, ["k"], ["o"], ["v"]).collect()[0].v is None
    df2 = df.withColumn("f", F.lit("file"))
    assert first_per_key(df2, ["k"], ["f", "o"], ["v"]).collect()[0].v is None


def test_duplicate_count_counts_rows_beyond_first(spark):
    rows = [("raw/d/c/c_2019_01.csv", i, "2019-01-01 00:00:00", *([None] * 11)) for i in (1, 2, 3)]
    rows.append(("raw/d/c/c_2019_01.csv", 4, "x", *([None] * 11)))
    rows.append(("raw/d/c/c_2019_01.csv", 5, None, *([None] * 11)))
    df = spark.createDataFrame(rows, WEATHER_RAW_SCHEMA)
    r = weather.weather_duplicate_count(df).collect()[0]
    assert (r.n_rows, r.n_keys, r.n_duplicates) == (5, 2, 3)


def test_temperature_rule_limits(spark):
    temps = [-30.0, 45.0, 45.1, None, float("nan"), -30.5]
    rows = [("raw/d/c/c_2019_01.csv", i, "2019-01-01 00:00:00", t, *([None] * 10)) for i, t in enumerate(temps)]
    df = spark.createDataFrame(rows, WEATHER_RAW_SCHEMA)
    got = sorted(r.value for r in weather.weather_out_of_range(df).collect())
    assert got == [-30.5, 45.1]


def test_non_finite_rows_dropped(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "v double")
    assert [r.v for r in drop_not_finite(df, ["v"]).collect()] == [1.0]


def test_negative_load_rule_and_infinity(spark):
    rows = [("A", 1, "2019-01-01T00:00:00Z", "x", -1.0, None, None, float("inf"), 0.0),
            ("A", 2, "2019-01-01T01:00:00Z", "x", 0.0, None, None, float("-inf"), float("nan"))]
    df = spark.createDataFrame(rows, ENERGY_RAW_SCHEMA)
    got = sorted((r.line_no, r.rule) for r in energy.energy_out_of_range(df).collect())
    assert got == [(1, "load_actual_entsoe_transparency"), (2, "solar_generation_actual")]
    clean = {r.timestamp.hour: r for r in energy.prepare_energy(df).collect()}
    assert clean[0].solar_mw == float("inf") and clean[1].wind_mw is None


def test_station_mean_and_population_std(spark):
    panel = spark.createDataFrame(
        [("a", dt.datetime(2019, 1, 1, h), t, None, None, None, None) for h, t in [(0, 1.0), (0, None), (1, 5.0)]]
        + [("b", dt.datetime(2019, 1, 1, 0), None, None, None, None, None),
           ("c", dt.datetime(2019, 1, 1, 0), 3.0, None, None, None, None),
           ("b", dt.datetime(2019, 1, 1, 2), None, None, None, None, None)],
        "city string, timestamp timestamp, temp_c double, precip_mm double, humidity_pct double, "
        "wind_speed_kmh double, pressure_hpa double").dropDuplicates(["city", "timestamp"])
    areas = spark.createDataFrame([("A", "XA", "Europe/Vienna", "A", ["a", "B ", "c"])],
                                  "area string, country string, time_zone string, name string, stations array<string>")
    got = {r.timestamp.hour: r for r in weather.station_temperatures(panel, areas).collect()}
    assert got[0].temp_c_mean == 2.0 and got[0].temp_c_std == 1.0
    assert got[1].temp_c_mean == 5.0 and got[1].temp_c_std == 0.0
    assert got[2].temp_c_mean is None and got[2].temp_c_std is None and got[2].temp_c_by_station == {"b": None}


def test_correlation_pairs_only(spark):
    rows = [("A", 1, "t", "t", 1.0, 2.0, 7.0, 0.0, 0.0), ("A", 2, "t", "t", 2.0, None, 7.0, 0.0, 0.0),
            ("A", 3, "t", "t", 3.0, 5.0, 7.0, 0.0, 0.0), ("A", 4, "t", "t", 10.0, 7.0, 7.0, 0.0, 0.0)]
    df = spark.createDataFrame(rows, ENERGY_RAW_SCHEMA)
    got = {(r.column_a, r.column_b): r for r in energy.energy_correlation_matrix(df).collect()}
    pair = got[("load_actual_entsoe_transparency", "load_forecast_entsoe_transparency")]
    assert pair.n_pairs == 3 and pair.corr == pytest.approx(0.910897, abs=1e-6)
    assert got[("load_actual_entsoe_transparency", "price_day_ahead")].corr is None
    assert got[("load_actual_entsoe_transparency", "load_actual_entsoe_transparency")].corr == 1.0


def test_describe_quartiles(spark):
    rows = [("A", i, "t", "t", v, None, None, None, None) for i, v in enumerate([1.0, 2.0, 3.0, 10.0, float("nan")])]
    r = [x for x in energy.energy_describe(spark.createDataFrame(rows, ENERGY_RAW_SCHEMA)).collect()
         if x.column_name == "load_actual_entsoe_transparency"][0]
    assert (r.n, r.q25, r.q50, r.q75, r.min, r.max) == (4, 1.75, 2.5, 4.75, 1.0, 10.0)
    assert r.std == pytest.approx(math.sqrt(((1 - 4) ** 2 + (2 - 4) ** 2 + (3 - 4) ** 2 + (10 - 4) ** 2) / 3))


def test_hms_rounding_and_wrapping(spark):
    df = spark.createDataFrame([(86400,), (-1,), (3661,)], "s long")
    assert [r.t for r in df.select(format_hms("s").alias("t")).collect()] == ["00:00:00", "23:59:59", "01:01:01"]
    mean = spark.createDataFrame([(2,), (3,)], "s int").agg(F.bround(F.avg("s"), 0).cast("int").alias("m"))
    assert mean.first().m == 2
