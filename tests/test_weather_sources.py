import datetime as dt
import json

import pytest

from gridcast import jobs
from gridcast.plans import features_sql, payloads, weather, weather_sql
from tests.compare import assert_same_rows, duckdb_result, rows_of

HOUR = dt.datetime(2019, 1, 1)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_merged_panel_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = jobs.merge_weather_sources(spark, root).cache()
    assert_same_rows(rows_of(got), duckdb_result(weather_sql.MERGE_WEATHER_SOURCES_SQL, root), ["city", "timestamp"])
    files = got.filter("source = 'file'").drop("source")
    assert files.exceptAll(jobs.prepare_station_weather(spark, root)).count() == 0
    assert files.count() == jobs.prepare_station_weather(spark, root).count()


def test_order_of_precedence(spark):
    # Made-up readings: temperatures tell which source row was kept.
    def body(*rows):
        return json.dumps({"data": [{"time": t, "temp": v} for t, v in rows]})

    times = [f"2019-01-01 0{h}:00:00" for h in range(4)]
    responses = [("Wien", "2019-01-02", body((times[1], 20.0), (times[2], 21.0))), ("Wien", "2019-01-01", body((times[1], 30.0), (times[1], 31.0))),
                 ("WIEN", "2019-01-01", body((times[1], None), (times[0], 41.0))), ("x", "2019-01-01", "{}"), ("x", "2019-01-01", '{"data": [')]
    df = spark.createDataFrame([(c, s, s, None, b) for c, s, b in responses],
                               "city string, chunk_start string, chunk_end string, fetched_at timestamp, body string")
    raw = spark.createDataFrame([("r/d/wien/wien_2019_01.csv", 1, times[0], None), ("r/d/wien/wien_2019_01.csv", 2, "2014-12-31 23:00:00", 1.0)],
                                "source_file string, line_no long, time string, temp double").selectExpr(
        "*", "0d prcp", "0d rhum", "0d wspd", "double('nan') pres")
    got = {r.timestamp.hour: (r.temp_c, r.source, r.pressure_hpa) for r in weather.merge_weather_sources(raw, payloads.payload_elements(df)).collect()}
    assert got == {0: (None, "file", None), 1: (None, "response", None), 2: (21.0, "response", None)}


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_backfill_matches_sql(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same_rows(rows_of(jobs.weather_backfill_plan(spark, root)), duckdb_result(features_sql.WEATHER_BACKFILL_PLAN_SQL, root),
                     ["station", "chunk_start"])


def test_only_full_hours_fill_a_window(spark):
    areas = spark.createDataFrame([("A", ["S ", "none"])], "area string, stations array<string>")
    windows = payloads.weather_chunk_plan(areas, "2019-01-01", "2019-01-31")
    hours = [HOUR + dt.timedelta(hours=h) for h in range(720)]
    rows = [("s", h, None) for h in hours] + [("s", dt.datetime(2019, 1, 31, 5, 30), 1.0), ("s", dt.datetime(2019, 1, 31, 6), 1.0),
                                              ("s", dt.datetime(2019, 2, 1), 1.0), ("other", HOUR, 1.0)]
    panel = spark.createDataFrame(rows, "city string, timestamp timestamp, temp_c double")
    got = {(r.station, str(r.chunk_start)): (r.n_expected, r.n_missing) for r in payloads.weather_backfill_plan(windows, panel).collect()}
    assert got == {("none", "2019-01-01"): (720, 720), ("none", "2019-01-31"): (24, 24), ("s", "2019-01-31"): (24, 23)}
    short = payloads.weather_chunk_plan(areas, "2019-01-01", "2019-01-02")
    assert {r.station for r in payloads.weather_backfill_plan(short, panel).collect()} == {"none"}


def test_merged_rows_are_narrow(spark, data_root):
    # Each task sorts its rows by station and time, so every column more takes memory for all of them.
    node = jobs.merge_weather_sources(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan()
    while node.nodeName() != "Union":
        node = node.children().head()
    assert node.output().size() == 10
