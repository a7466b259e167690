import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridcast import jobs
from gridcast.plans import features, payloads
from tests.compare import assert_same_rows, rows_of


@pytest.fixture(scope="module")
def feature_table(spark, sf):
    return jobs.build_feature_table(spark, sf).cache()


def test_feature_table_keeps_energy_rows(spark, sf, feature_table):
    energy = jobs.prepare_energy(spark, sf)
    assert feature_table.count() == energy.count()
    assert feature_table.select("area", "timestamp").exceptAll(energy.select("area", "timestamp")).count() == 0
    assert feature_table.columns == features.FEATURE_TABLE_COLUMNS
    assert feature_table.filter("weekday is null").count() == 0


def test_station_feature_table_keeps_energy_rows(spark, odd):
    energy = jobs.prepare_energy(spark, odd)
    table = jobs.build_station_feature_table(spark, odd)
    assert table.count() == energy.count() and table.columns == features.STATION_TABLE_COLUMNS
    cov = rows_of(features.table_coverage(table))
    assert all(r["n_expected"] - r["n_rows"] == r["n_missing_hours"] and r["n_columns"] == 16 for r in cov)


def test_times_off_the_full_hour_match_no_hourly_values(spark, odd):
    hour = jobs.prepare_energy(spark, odd).limit(1).cache()
    energy = hour.union(hour.withColumn("timestamp", F.col("timestamp") + F.expr("interval 10 minutes")))
    areas, pages = (spark.read.parquet(f"{odd}/{t}.parquet") for t in ("market_areas", "holiday_pages"))
    table = features.build_feature_table(energy, jobs.regional_weather(spark, odd), jobs.build_sun_table(spark, odd),
                                         areas, pages, jobs.prepare_holidays(spark, odd))
    full, off = table.orderBy("timestamp").collect()
    assert full.weekday is not None and off.load_mw == full.load_mw
    assert [off[c] for c in features.FEATURE_TABLE_COLUMNS[-5:]] == [None] * 5


def test_points_round_trip(spark, sf, feature_table, tmp_path):
    points = features.publish_points(feature_table)
    path = str(tmp_path / "points")
    features.write_points(points, path)
    stored = spark.read.parquet(path)
    back = features.read_points_window(stored)
    values = features.FEATURE_VALUE_COLUMNS
    expected = feature_table.filter(" or ".join(f"{c} is not null" for c in values)).select(
        "area", "timestamp", *[F.col(c).cast("double") for c in values])
    assert back.count() == expected.count()
    assert back.exceptAll(expected).count() == 0
    narrow = features.read_points_window(stored, start="2019-01-01T00:00:00Z", stop="2019-01-02T00:00:00Z")
    assert narrow.agg(F.min("timestamp"), F.max("timestamp")).first()[1] < dt.datetime(2019, 1, 2)
    plan = narrow._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "_month" in plan


def _hours(spark, values):
    rows = [("A", dt.datetime(2019, 1, 1, h), v) for h, v in values]
    return spark.createDataFrame(rows, "area string, timestamp timestamp, load_mw double")


def test_lags_by_time_and_by_rows(spark):
    df = _hours(spark, [(0, 10.0), (1, 20.0), (3, 40.0)])
    by_time = [r["load_lag_1"] for r in rows_of(features.load_lags(df).orderBy("timestamp"))]
    by_rows = [r["load_lag_1"] for r in rows_of(features.load_lags_by_rows(df).orderBy("timestamp"))]
    assert by_time == [None, 10.0, None] and by_rows == [None, 10.0, 20.0]


def test_lags_agree_without_gaps(spark, sf):
    energy = jobs.prepare_energy(spark, sf)
    full = energy.groupBy("area").agg(F.count("*").alias("n"), F.min("timestamp").alias("a"),
                                      F.max("timestamp").alias("b"))
    no_gap = full.filter((F.unix_seconds("b") - F.unix_seconds("a")) / 3600 + 1 == F.col("n")).select("area")
    a = features.load_lags(energy).join(no_gap, "area")
    b = features.load_lags_by_rows(energy).join(no_gap, "area")
    assert a.exceptAll(b).count() == 0


def test_naive_forecast_errors_brute_force(spark, odd):
    lags = jobs.load_lags(spark, odd)
    pdf = lags.toPandas()
    pdf = pdf[pdf.timestamp >= pd.Timestamp("2019-01-01")]
    rows = []
    for lag in (24, 168):
        f = pdf[f"load_lag_{lag}"]
        ok = pdf.load_mw.notna() & f.notna() & pdf.load_mw.abs().lt(float("inf")) & f.abs().lt(float("inf"))
        part = pdf[ok].assign(err=(f - pdf.load_mw)[ok], lag_hours=lag,
                              is_weekend=pdf[ok].timestamp.dt.weekday.isin([5, 6]).astype(int))
        for (area, wk), g in part.groupby(["area", "is_weekend"]):
            rows.append({"area": area, "lag_hours": lag, "is_weekend": wk, "n": len(g),
                         "mae": g.err.abs().mean(), "rmse": (g.err ** 2).mean() ** 0.5})
    expected = pd.DataFrame(rows)
    got = rows_of(features.naive_forecast_errors(lags))
    assert_same_rows(got, expected, ["area", "lag_hours", "is_weekend"], rel=1e-9)


def test_day_types(spark, sf, feature_table):
    by_type = features.load_by_day_type(feature_table)
    assert {r["day_type"] for r in rows_of(by_type)} <= {"working", "weekend", "holiday"}
    dash = features.dashboard_series(feature_table)
    parts = sum(features.dashboard_series(feature_table, kind=k).count() for k in ("working", "weekend", "holiday"))
    assert dash.count() == parts + dash.filter("day_type is null").count()


def test_chunk_plan_counts(spark):
    areas = spark.createDataFrame([("A", "XA", "Europe/Vienna", "A", ["Wien ", "wien", "graz"])],
                                  "area string, country string, time_zone string, name string, stations array<string>")
    plan = payloads.weather_chunk_plan(areas)
    assert plan.count() == 2 * 95
    jan = rows_of(plan.filter("station = 'wien' and chunk_start < '2015-02-01'").orderBy("chunk_start"))
    assert [(r["chunk_start"], r["chunk_end"]) for r in jan] == [
        (dt.date(2015, 1, 1), dt.date(2015, 1, 30)), (dt.date(2015, 1, 31), dt.date(2015, 1, 31))]
    short = payloads.weather_chunk_plan(areas, "2019-03-15", "2019-04-10")
    assert sorted((r["chunk_start"], r["chunk_end"]) for r in rows_of(short.filter("station = 'graz'"))) == [
        (dt.date(2019, 3, 1), dt.date(2019, 3, 30)), (dt.date(2019, 3, 31), dt.date(2019, 3, 31)),
        (dt.date(2019, 4, 1), dt.date(2019, 4, 10))]


def test_payload_flattening_and_monthly_files(spark, tmp_path):
    # Made-up service responses: two usable bodies and four unusable ones.
    good = '{"meta": {}, "data": [{"time": "2019-01-01 00:00:00", "temp": 1.5}, {"time": "bad", "rhum": 80}]}'
    later = '{"data": [{"time": "2019-02-01 00:00:00", "temp": null, "wspd": 3.0}]}'
    bodies = [good, later, '{"data": []}', "{}", '{"data": null}', '{"data": [{"time": "2019']
    rows = [("st_x", "2019-01-01", "2019-01-30", dt.datetime(2019, 1, 2), b) for b in bodies]
    df = spark.createDataFrame(rows, "city string, chunk_start string, chunk_end string, fetched_at timestamp, "
                                     "body string")
    flat = payloads.flatten_payloads(df)
    got = sorted(rows_of(flat), key=lambda r: r["time"])
    assert [(r["time"], r["year"], r["month"], r["temp"], r["rhum"]) for r in got] == [
        ("2019-01-01 00:00:00", 2019, 1, 1.5, None), ("2019-02-01 00:00:00", 2019, 2, None, None),
        ("bad", None, None, None, 80.0)]
    assert payloads.unusable_payloads(df).first().n_unusable == 4
    written = rows_of(payloads.write_monthly_station_csv(flat, str(tmp_path)))
    assert sorted(r["path"].rsplit("/", 2)[-2] + "/" + r["path"].rsplit("/", 1)[-1] for r in written) == [
        "st_x/st_x_2019_01.csv", "st_x/st_x_2019_02.csv"]


def test_approximate_quantiles_are_close_in_rank(spark, sf):
    import math
    energy = jobs.prepare_energy(spark, sf)
    got = rows_of(jobs.approx_load_quantiles(spark, sf))
    pdf = energy.toPandas()
    pdf = pdf[pdf.load_mw.notna() & pdf.load_mw.abs().lt(float("inf"))]
    pdf["hour"] = pdf.timestamp.dt.hour
    groups = {k: sorted(g.load_mw) for k, g in pdf.groupby(["area", "hour"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r["area"], r["hour"])]
        n = len(values)
        assert r["n"] == n
        for p, name in [(0.05, "p05"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.95, "p95")]:
            exact_rank = max(1, math.ceil(p * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert ranks, (r, name)
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (r, name)


def test_approximate_weather_quantiles_are_close_in_rank(spark, odd):
    import math
    panel = jobs.prepare_station_weather(spark, odd).toPandas()
    got = rows_of(jobs.approx_weather_quantiles(spark, odd))
    expected_groups = 0
    for measure in ("temp_c", "wind_speed_kmh"):
        for city, g in panel.groupby("city"):
            values = sorted(v for v in g[measure] if v == v and abs(v) != float("inf"))
            if not values:
                continue
            expected_groups += 1
            r = next(x for x in got if x["city"] == city and x["measure"] == measure)
            n = len(values)
            assert r["n"] == n
            for p, name in [(0.01, "p01"), (0.5, "p50"), (0.99, "p99")]:
                exact_rank = max(1, math.ceil(p * n))
                ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
                assert ranks and min(abs(k - exact_rank) for k in ranks) <= 0.01 * n, (r, name)
    assert expected_groups == len(got)


def test_top_missing_columns_brute_force(spark, odd):
    import math
    table = jobs.build_station_feature_table(spark, odd)
    rows = [r.asDict() for r in table.collect()]
    members = {}
    for r in jobs._t(spark, odd).market_areas.collect():
        members.setdefault(r.area, set()).update(s.strip().lower() for s in r.stations)
    plain = [c for c in features.STATION_TABLE_COLUMNS[2:] if c != "temp_c_by_station"]

    def missing(v):
        return v is None or (isinstance(v, float) and math.isnan(v))

    expected = []
    for area in sorted({r["area"] for r in rows}):
        part = [r for r in rows if r["area"] == area]
        counts = {c: sum(missing(r[c]) for r in part) for c in plain}
        for s in members.get(area, ()):
            counts[f"temp_c_{s}"] = sum(missing((r["temp_c_by_station"] or {}).get(s)) for r in part)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:15]
        expected += [(area, i + 1, c, n) for i, (c, n) in enumerate(ranked)]
    got = sorted((r.area, r.rank, r.column_name, r.n_missing) for r in
                 jobs.top_missing_feature_columns(spark, odd).collect())
    assert got == sorted(expected)
