import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridcast.plans import daylight
from tests.compare import rows_of

AREAS_SCHEMA = "area string, country string, time_zone string, name string, stations array<string>"


@pytest.fixture(scope="module")
def vienna(spark):
    places = spark.createDataFrame([("A", "wien", 48.2082, 16.3738)],
                                   "area string, station string, latitude double, longitude double")
    areas = spark.createDataFrame([("A", "XA", "Europe/Vienna", "A", ["wien"])], AREAS_SCHEMA)
    return places, areas


def test_places_decode_and_round(spark):
    # A made-up geocoding document with an escaped non-ASCII name and a null coordinate.
    body = '{\n "st_p\\u00f6lten": {"latitude": 48.2041234567, "longitude": 15.6234567891},\n "x": {"latitude": null}}'
    docs = spark.createDataFrame([("A", body), ("B", "[1, 2]"), ("C", "{broken")], "area string, body string")
    got = sorted(rows_of(daylight.publish_places(docs)), key=lambda r: r["station"])
    assert [(r["area"], r["station"], r["latitude"], r["longitude"]) for r in got] == [
        ("A", "st_pölten", 48.204123, 15.623457), ("A", "x", None, None)]


def altitude(seconds, lat, lon):
    """Altitude of the sun's centre in degrees at a Unix time, from its longitude and the sidereal time."""
    d = seconds / 86400 + 2440587.5 - 2451545.0
    t = d / 36525
    m = math.radians(357.52911 + 35999.05029 * t)
    centre = (1.914602 - 0.004817 * t) * math.sin(m) + 0.019993 * math.sin(2 * m) + 0.000289 * math.sin(3 * m)
    sun = math.radians(280.46646 + 36000.76983 * t + centre - 0.00569)
    tilt = math.radians(23.43929 - 0.0130042 * t)
    ra, decl = math.atan2(math.cos(tilt) * math.sin(sun), math.cos(sun)), math.asin(math.sin(tilt) * math.sin(sun))
    hour_angle = math.radians(280.46061837 + 360.98564736629 * d + lon) - ra
    lat = math.radians(lat)
    return math.degrees(math.asin(math.sin(lat) * math.sin(decl) + math.cos(lat) * math.cos(decl) * math.cos(hour_angle)))


def test_events_lie_where_the_sun_crosses_the_horizon(spark):
    lats = {"a": 35.0, "b": 48.2, "c": 60.0, "d": 65.0, "e": 66.0}
    places = spark.createDataFrame([("A", s, lat, 16.0) for s, lat in lats.items()],
                                   "area string, station string, latitude double, longitude double")
    rows = daylight.station_sun_times(places, "2019-01-01", "2019-12-31").select(
        "station", F.unix_seconds("sunrise_utc").alias("rise"), F.unix_seconds("sunset_utc").alias("set")).collect()
    assert len(rows) == 5 * 365
    for r in rows[::3]:
        for event, direction in ((r["rise"], 1), (r["set"], -1)):
            if event is None:
                assert lats[r["station"]] > 65.5
                continue
            below, above = (altitude(event + s * direction, lats[r["station"]], 16.0) + 0.833 for s in (-120, 120))
            assert below < 0 < above, (r, below, above)


def test_polar_night_gives_nulls(spark):
    places = spark.createDataFrame([("A", "north", 78.2, 15.6)],
                                   "area string, station string, latitude double, longitude double")
    r = daylight.station_sun_times(places, "2019-12-21", "2019-12-21").collect()[0]
    assert r.sunrise_utc is None and r.sunset_utc is None


def test_local_daylight_dst_and_fill(spark, vienna):
    places, areas = vienna
    sun = daylight.build_sun_table(daylight.station_sun_times(places), areas)
    local = daylight.build_daylight_local(sun, areas)
    assert local.count() == 43824

    def at(ts):
        return rows_of(local.filter(F.col("timestamp") == F.lit(ts).cast("timestamp")))[0]

    def now_s(r):
        return round(r["sunrise_avg_seconds"] + 3600 * r["hours_since_sunrise"])

    assert now_s(at("2019-03-31 00:00:00")) == 3600 and now_s(at("2019-03-31 01:00:00")) == 10800
    assert now_s(at("2019-10-27 00:00:00")) == 7200 and now_s(at("2019-10-27 01:00:00")) == 7200
    last, dec31 = at("2019-12-31 23:00:00"), at("2019-12-31 12:00:00")
    assert last["sunrise_avg_seconds"] == dec31["sunrise_avg_seconds"]
    for r in rows_of(local.filter("timestamp between '2019-06-01' and '2019-06-02'")):
        assert r["is_daylight"] == int(r["hours_since_sunrise"] >= 0 and r["hours_until_sunset"] > 0)
        assert r["daylight_hours"] == r["daylight_seconds"] / 3600


def test_local_daylight_fails_when_unfillable(spark):
    sun = spark.createDataFrame([("A", dt.date(2019, 1, 1), None, None, None, None)],
                                "area string, date date, sunrise_avg string, sunset_avg string, "
                                "sunrise_avg_seconds int, sunset_avg_seconds int")
    areas = spark.createDataFrame([("A", "XA", "Europe/Vienna", "A", ["s"])], AREAS_SCHEMA)
    with pytest.raises(ValueError, match="still missing"):
        daylight.build_daylight_local(sun, areas, "2019-01-01", "2019-01-02")


def test_utc_daylight_keeps_missing_dates_null(spark):
    sun = spark.createDataFrame([("A", dt.date(2019, 1, 1), "08:00:00", "16:00:00", 28800, 57600)],
                                "area string, date date, sunrise_avg string, sunset_avg string, "
                                "sunrise_avg_seconds int, sunset_avg_seconds int")
    hourly = daylight.build_daylight(sun, "2019-01-01", "2019-01-02")
    assert hourly.count() == 48
    assert hourly.filter("daylight_seconds = 28800 and daylight_hours = 8.0").count() == 24
    assert hourly.filter("daylight_seconds is null").count() == 24


def test_daily_fill_equals_hourly_fill(spark, odd):
    from gridcast import jobs
    from gridcast.plans import features
    sun = jobs.build_sun_table(spark, odd)
    areas = jobs._t(spark, odd).market_areas
    got = daylight.build_daylight_local(sun, areas).toPandas()
    # Brute force: local date of every hour, join, fill each area's hours in time order.
    hours = got[["area", "timestamp"]].copy()
    zones = dict((r.area, r.time_zone) for r in areas.collect())
    hours["d"] = [ts.tz_localize("UTC").tz_convert(zones[a]).date() for a, ts in zip(hours.area, hours.timestamp)]
    s = sun.toPandas()[["area", "date", "sunrise_avg_seconds", "sunset_avg_seconds"]].rename(columns={"date": "d"})
    m = hours.merge(s, on=["area", "d"], how="left").sort_values(["area", "timestamp"])
    for c in ["sunrise_avg_seconds", "sunset_avg_seconds"]:
        m[c] = m.groupby("area")[c].transform(lambda x: x.ffill().bfill())
    merged = got.merge(m, on=["area", "timestamp"], suffixes=("", "_bf"))
    assert len(merged) == len(got)
    for c in ["sunrise_avg_seconds", "sunset_avg_seconds"]:
        assert (merged[c] == merged[c + "_bf"]).all()
    station = jobs.build_station_feature_table(spark, odd)
    cols = ["daylight_hours", "daylight_seconds", "hours_since_sunrise", "hours_until_sunset", "is_daylight"]
    hourly = daylight.build_daylight_local(sun, areas).select(
        "area", "timestamp", *[F.col(c).alias("e_" + c) for c in cols])
    joined = station.join(hourly, ["area", "timestamp"], "left")
    for c in cols:
        assert joined.filter(~F.col(c).eqNullSafe(F.col("e_" + c))).count() == 0
    assert features.STATION_TABLE_COLUMNS == station.columns
