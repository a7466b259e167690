"""Geocoding, sunrise/sunset and daylight jobs.

Station coordinates come from stored geocoding documents; sunrise and sunset
are computed with built-in trigonometric expressions (no per-row Python), and
daily values are spread to hours by joining at day level first and expanding
to 24 hours afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.solar import with_sun_events
from gridcast.functions.times import format_hms, local_wall_clock, seconds_of_day, utc_date
from gridcast.operators.clean import assert_complete
from gridcast.session import scratch_dir

PLACES_JSON_SCHEMA = "map<string, struct<latitude: double, longitude: double>>"
DATE_START, DATE_END = "2015-01-01", "2019-12-31"


def publish_places(place_docs: DataFrame) -> DataFrame:
    """One row per (area, station) entry of the geocoding documents, coordinates rounded to 6 decimals."""
    parsed = place_docs.select("area", F.from_json("body", PLACES_JSON_SCHEMA).alias("_m"))
    entries = parsed.select("area", F.explode("_m").alias("station", "_c"))
    return entries.select("area", "station", F.bround(F.col("_c.latitude"), 6).alias("latitude"),
                          F.bround(F.col("_c.longitude"), 6).alias("longitude"))


def date_spine(df: DataFrame, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Every row of ``df`` repeated for every date from ``start`` to ``end`` (a generator, not a join)."""
    return df.withColumn("date", F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))))


def hours_of_day(df: DataFrame, date_col: str = "date") -> DataFrame:
    """Every row of a daily table repeated for its 24 UTC hours, with a ``timestamp``."""
    hour = F.explode(F.sequence(F.lit(0), F.lit(23)))
    out = df.withColumn("_hour", hour)
    ts = F.timestamp_seconds(F.unix_date(date_col).cast("long") * 86400 + F.col("_hour") * 3600)
    return out.withColumn("timestamp", ts).drop("_hour")


def station_sun_times(places: DataFrame, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Sunrise and sunset instants per geocoded station and date; null where the sun does not cross."""
    located = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    # Few stations make many dates: spread the stations before they are repeated.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    days = date_spine(located.repartition(tasks), start, end)
    return with_sun_events(days, "date", "latitude", "longitude").select("area", "station", "date", "sunrise_utc", "sunset_utc")


def build_sun_table(sun_times: DataFrame, areas: DataFrame) -> DataFrame:
    """Daily mean local sunrise and sunset per area, as seconds of day (half to even) and HH:MM:SS."""
    zones = areas.select("area", "time_zone")
    local = sun_times.join(zones, "area").select(
        "area", "date",
        seconds_of_day(local_wall_clock("sunrise_utc", F.col("time_zone"))).alias("rise_s"),
        seconds_of_day(local_wall_clock("sunset_utc", F.col("time_zone"))).alias("set_s"))
    daily = local.groupBy("area", "date").agg(F.bround(F.avg("rise_s"), 0).cast("int").alias("sunrise_avg_seconds"),
                                              F.bround(F.avg("set_s"), 0).cast("int").alias("sunset_avg_seconds"))
    return daily.select("area", "date", format_hms("sunrise_avg_seconds").alias("sunrise_avg"),
                        format_hms("sunset_avg_seconds").alias("sunset_avg"),
                        "sunrise_avg_seconds", "sunset_avg_seconds")


def daylight_daily(sun: DataFrame) -> DataFrame:
    """Day length per (area, date) from the sun table."""
    secs = (F.col("sunset_avg_seconds") - F.col("sunrise_avg_seconds")).cast("int")
    return sun.select("area", "date", (secs / 3600.0).alias("daylight_hours"), secs.alias("daylight_seconds"))


def build_daylight(sun: DataFrame, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Hourly day length per area; each UTC hour takes its UTC date's value, missing dates stay null."""
    areas = sun.select("area").distinct()
    days = date_spine(areas, start, end).join(daylight_daily(sun), ["area", "date"], "left")
    return hours_of_day(days).select("area", "timestamp", "daylight_hours", "daylight_seconds")


def add_daylight_by_utc_date(df: DataFrame, sun: DataFrame) -> DataFrame:
    """Join day length onto hourly rows by (area, UTC date): the hourly table's values, at day level."""
    daily = daylight_daily(sun).withColumnRenamed("date", "_date")
    return (df.withColumn("_date", utc_date("timestamp")).join(daily, ["area", "_date"], "left").drop("_date"))


def filled_local_sun(sun: DataFrame, areas: DataFrame, start: str = DATE_START, end: str = DATE_END) -> DataFrame:
    """Sunrise and sunset seconds per area and local date, gaps filled in date order.

    Covers every local date that an hour of the period falls on in the area's
    zone. Each hour takes its local date's values, and local dates rise with
    time, so filling the daily series equals filling the hourly one, at a
    24th of the rows: missing values take the last earlier known value, then
    leading gaps the first later one. Windows run per area over its dates.
    """
    zones = areas.select("area", "time_zone")
    present = sun.select("area").distinct().join(zones, "area")
    first = F.to_timestamp(F.lit(f"{start} 00:00:00Z"), "yyyy-MM-dd HH:mm:ssX")
    last = F.to_timestamp(F.lit(f"{end} 23:00:00Z"), "yyyy-MM-dd HH:mm:ssX")
    tz = F.col("time_zone")
    dates = present.select("area", F.explode(F.sequence(F.to_date(local_wall_clock(first, tz)),
                                                        F.to_date(local_wall_clock(last, tz)))).alias("_local_date"))
    sun_keys = sun.select("area", F.col("date").alias("_local_date"), "sunrise_avg_seconds", "sunset_avg_seconds")
    joined = dates.join(sun_keys, ["area", "_local_date"], "left")
    order = Window.partitionBy("area").orderBy("_local_date")
    fwd = order.rowsBetween(Window.unboundedPreceding, 0)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return joined.select(
        "area", "_local_date",
        *[F.coalesce(F.last(c, ignorenulls=True).over(fwd), F.first(c, ignorenulls=True).over(whole)).alias(c)
          for c in ["sunrise_avg_seconds", "sunset_avg_seconds"]])


def add_local_daylight(df: DataFrame, filled: DataFrame, areas: DataFrame) -> DataFrame:
    """Add local daylight features to hourly (area, timestamp) rows from the filled daily table.

    Rows of areas without sun data, or on dates it does not cover, get nulls.
    """
    zones = areas.select("area", F.col("time_zone").alias("_tz"))
    wall = local_wall_clock("timestamp", F.col("_tz"))
    local = (df.join(zones, "area", "left")
             .withColumn("_local_date", F.to_date(wall)).withColumn("_now_s", seconds_of_day(wall)))
    joined = local.join(filled, ["area", "_local_date"], "left")
    rise, set_, now = F.col("sunrise_avg_seconds"), F.col("sunset_avg_seconds"), F.col("_now_s")
    secs = (set_ - rise).cast("int")
    return (joined
            .withColumn("sunrise_avg_seconds", rise.cast("int"))
            .withColumn("sunset_avg_seconds", set_.cast("int"))
            .withColumn("daylight_hours", secs / 3600.0)
            .withColumn("daylight_seconds", secs)
            .withColumn("hours_since_sunrise", (now - rise) / 3600.0)
            .withColumn("hours_until_sunset", (set_ - now) / 3600.0)
            .withColumn("is_daylight", F.when(rise.isNotNull() & set_.isNotNull(),
                                              ((rise <= now) & (now < set_)).cast("int")))
            .drop("_tz", "_local_date", "_now_s"))


LOCAL_DAYLIGHT_COLUMNS = ["sunrise_avg_seconds", "sunset_avg_seconds", "daylight_hours", "daylight_seconds",
                          "hours_since_sunrise", "hours_until_sunset", "is_daylight"]


def build_daylight_local(sun: DataFrame, areas: DataFrame, start: str = DATE_START, end: str = DATE_END,
                         check: bool = True) -> DataFrame:
    """Hourly daylight features on the local date of each area, respecting summer time.

    The filled daily table is stored first, as the check and the hours both read it. Fails with five sample rows if any
    area's values cannot be filled.
    """
    path = scratch_dir(sun.sparkSession, "daily-sun")
    filled_local_sun(sun, areas, start, end).write.parquet(path)
    filled = sun.sparkSession.read.parquet(path)
    if check:  # filling leaves a gap on all dates of an area or on none, so the daily table decides
        assert_complete(filled, ["sunrise_avg_seconds", "sunset_avg_seconds"], "local daylight table")
    hours = hours_of_day(date_spine(filled.select("area").distinct(), start, end)).select("area", "timestamp")
    return add_local_daylight(hours, filled, areas).select("area", "timestamp", *LOCAL_DAYLIGHT_COLUMNS)
