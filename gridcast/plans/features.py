"""Hourly feature tables, lags, stored points and the reports built on them.

Every join here is keyed by (area, timestamp), or by (area, date) for daily
values, and each input is already one row per key, so left joins keep the
energy table's row count exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridcast.functions.times import utc_hour, utc_instant, utc_month, utc_weekday
from gridcast.functions.values import is_finite, is_missing
from gridcast.operators.clean import TEST_START
from gridcast.plans.daylight import add_daylight_by_utc_date
from gridcast.plans.holidays import calendar_flags

FEATURE_TABLE_COLUMNS = ["area", "timestamp", "load_mw", "solar_mw", "wind_mw", "temp_c", "precip_mm",
                         "humidity_pct", "wind_speed_kmh", "pressure_hpa", "daylight_hours", "daylight_seconds",
                         "weekday", "is_weekend", "is_holiday"]
FEATURE_VALUE_COLUMNS = FEATURE_TABLE_COLUMNS[2:]
STATION_TABLE_COLUMNS = ["area", "timestamp", "load_mw", "solar_mw", "wind_mw", "temp_c_by_station",
                         "temp_c_mean", "temp_c_std", "daylight_hours", "daylight_seconds", "hours_since_sunrise",
                         "hours_until_sunset", "is_daylight", "weekday", "is_weekend", "is_holiday"]
POINTS_MEASUREMENT = "features_hourly"
LAG_HOURS = (1, 24, 168)


def with_country(df: DataFrame, areas: DataFrame) -> DataFrame:
    return df.join(areas.select("area", F.col("country").alias("_country")), "area", "left")


def matched_on_full_hours(df: DataFrame, columns: list[str]) -> DataFrame:
    """The table, with its daylight and calendar columns: these are hourly, so other times have no match and get nulls."""
    full_hour = F.unix_micros("timestamp") % 3_600_000_000 == 0
    hourly = columns[columns.index("daylight_hours"):]
    return df.select(*[F.when(full_hour, F.col(c)).alias(c) if c in hourly else c for c in columns])


def build_feature_table(energy: DataFrame, regional: DataFrame, sun: DataFrame, areas: DataFrame,
                        pages: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per clean energy hour with regional weather, day length and calendar flags."""
    df = energy.join(regional, ["area", "timestamp"], "left")
    df = add_daylight_by_utc_date(df, sun)
    df = calendar_flags(with_country(df, areas), "_country", pages, holidays)
    return matched_on_full_hours(df, FEATURE_TABLE_COLUMNS)


def build_station_feature_table(energy: DataFrame, station_temps: DataFrame, sun: DataFrame,
                                areas: DataFrame, pages: DataFrame, holidays: DataFrame) -> DataFrame:
    """One row per clean energy hour with per-station temperatures, local daylight and calendar flags.

    The local daylight columns equal a left join with the hourly local
    daylight table; they are computed for the energy hours only, from the
    filled daily sun table, so the full hourly table is never built.
    """
    from gridcast.plans.daylight import add_local_daylight, filled_local_sun
    df = energy.join(station_temps, ["area", "timestamp"], "left")
    df = add_local_daylight(df, filled_local_sun(sun, areas), areas).drop("sunrise_avg_seconds",
                                                                          "sunset_avg_seconds")
    df = calendar_flags(with_country(df, areas), "_country", pages, holidays)
    return matched_on_full_hours(df, STATION_TABLE_COLUMNS)


def table_coverage(table: DataFrame) -> DataFrame:
    """Per area: rows, first and last time, expected whole hours, missing hours, column count."""
    n_columns = len(table.columns)
    agg = table.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"), F.min("timestamp").alias("first_time"),
                                    F.max("timestamp").alias("last_time"))
    expected = ((F.unix_seconds("last_time") - F.unix_seconds("first_time")) / 3600).cast("long") + 1
    return agg.select("area", F.col("n_rows").cast("long"), "first_time", "last_time",
                      expected.alias("n_expected"), (expected - F.col("n_rows")).alias("n_missing_hours"),
                      F.lit(n_columns).cast("int").alias("n_columns"))


def top_missing_feature_columns(table: DataFrame, areas: DataFrame, k: int = 15) -> DataFrame:
    """Per area the ``k`` columns with the most missing values; station temperatures count per station."""
    from gridcast.plans.weather import area_stations
    plain = [c for c in STATION_TABLE_COLUMNS[2:] if c != "temp_c_by_station"]
    doubles = {f.name for f in table.schema.fields if f.dataType.typeName() in ("double", "float")}
    wide = table.groupBy("area").agg(F.count(F.lit(1)).alias("n_rows"),
                                     *[F.count_if(is_missing(c, c in doubles)).alias(c) for c in plain])
    plain_long = wide.unpivot(["area", "n_rows"], plain, "column_name", "n_missing").drop("n_rows")
    present = (table.select("area", F.explode("temp_c_by_station").alias("station", "v"))
               .filter(F.col("v").isNotNull() & ~F.isnan("v")).groupBy("area", "station")
               .agg(F.count(F.lit(1)).alias("n_present")))
    members = area_stations(areas).join(wide.select("area", "n_rows"), "area")
    stations = (members.join(present, ["area", "station"], "left")
                .select("area", F.concat(F.lit("temp_c_"), F.col("station")).alias("column_name"),
                        (F.col("n_rows") - F.coalesce("n_present", F.lit(0))).alias("n_missing")))
    counts = plain_long.unionByName(stations)
    rank = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("n_missing"), "column_name"))
    return (counts.withColumn("rank", rank).filter(F.col("rank") <= k)
            .select("area", F.col("rank").cast("int"), "column_name", F.col("n_missing").cast("long")))


def day_type() -> F.Column:
    """'holiday', else 'weekend', else 'working'; null when the flags are null."""
    return (F.when(F.col("is_holiday") == 1, "holiday").when(F.col("is_weekend") == 1, "weekend")
            .when(F.col("is_holiday").isNotNull() & F.col("is_weekend").isNotNull(), "working"))


def dashboard_series(table: DataFrame, start: str = TEST_START, end: str = "2019-12-31T23:00:00Z",
                     kind: str = "all") -> DataFrame:
    """Hourly load and regional temperature per area in a time range, marked by day type."""
    if kind not in ("all", "working", "weekend", "holiday"):
        raise ValueError(f"unknown day type {kind!r}")
    rows = (table.filter(F.col("timestamp").between(utc_instant(start), utc_instant(end)))
            .select("area", "timestamp", "load_mw", "temp_c", F.coalesce(day_type(), F.lit("working")).alias("day_type")))
    return rows if kind == "all" else rows.filter(F.col("day_type") == kind)


def load_by_day_type(table: DataFrame) -> DataFrame:
    """Mean and maximum hourly load per area on working days, weekends and holidays."""
    rows = table.filter(is_finite("load_mw")).withColumn("day_type", day_type()).filter(
        F.col("day_type").isNotNull())
    return (rows.groupBy("area", "day_type")
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("load_mw").alias("mean_load_mw"),
                 F.max("load_mw").alias("max_load_mw"))
            .select("area", "day_type", F.col("n_hours").cast("long"), "mean_load_mw", "max_load_mw"))


def publish_points(table: DataFrame, measurement: str = POINTS_MEASUREMENT) -> DataFrame:
    """The wide feature table as long points, one per area, hour and non-null field."""
    values = [F.col(c).cast("double").alias(c) for c in FEATURE_VALUE_COLUMNS]
    long = table.select("area", "timestamp", *values).unpivot(["area", "timestamp"], FEATURE_VALUE_COLUMNS,
                                                              "_field", "_value")
    return long.filter(F.col("_value").isNotNull()).select(
        "area", F.col("timestamp").alias("_time"), F.lit(measurement).alias("_measurement"), "_field", "_value")


def write_points(points: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store points partitioned by measurement and month, so a time range and measurement prune files.

    Rows are not shuffled by month first (a month holds a large share of all
    points); each task writes its rows, sorted by time within each folder so
    row-group statistics also prune within a month.
    """
    (points.withColumn("_month", F.date_format("_time", "yyyy-MM"))
     .sortWithinPartitions("_measurement", "_month", "_time").write.mode(mode)
     .option("maxRecordsPerFile", 5_000_000)
     .partitionBy("_measurement", "_month").parquet(path))


def read_points_window(points: DataFrame, measurement: str = POINTS_MEASUREMENT,
                       start: str = "2015-01-01T00:00:00Z", stop: str = "2020-01-01T00:00:00Z",
                       fields: list[str] = FEATURE_VALUE_COLUMNS) -> DataFrame:
    """Points of one measurement in [start, stop), pivoted back to one wide row per area and hour.

    With stored points the month partition filter prunes whole folders before
    any file is opened.
    """
    cond = ((F.col("_measurement") == measurement) & (F.col("_time") >= utc_instant(start))
            & (F.col("_time") < utc_instant(stop)))
    if "_month" in points.columns:
        cond = cond & F.col("_month").between(start[:7], stop[:7])
    window = points.filter(cond & F.col("_field").isin(fields))
    # One aggregate per field gathers an hour's points before the shuffle; a pivot would shuffle every point on its own first.
    wide = window.groupBy("area", "_time").agg(*[
        F.first(F.when(F.col("_field") == f, F.col("_value")), ignorenulls=True).cast("double").alias(f) for f in fields])
    return wide.withColumnRenamed("_time", "timestamp")


def add_lags(df: DataFrame, value: str = "load_mw", hours=LAG_HOURS, keys=("area",),
             prefix: str = "load_lag_") -> DataFrame:
    """Value of the same key exactly ``h`` hours earlier (null when that hour is absent).

    A range frame on epoch seconds picks the row at exactly t - h hours, so
    gaps never shift a lag. The window is partitioned by the keys; each
    partition is one series, bounded by its period.
    """
    w = Window.partitionBy(*keys).orderBy(F.unix_seconds("timestamp"))
    for h in hours:
        df = df.withColumn(f"{prefix}{h}", F.max(value).over(w.rangeBetween(-3600 * h, -3600 * h)))
    return df


def add_row_lags(df: DataFrame, value: str = "load_mw", rows=LAG_HOURS, keys=("area",),
                 prefix: str = "load_lag_") -> DataFrame:
    """Value ``n`` rows earlier in time order per key, whatever the time gap."""
    w = Window.partitionBy(*keys).orderBy("timestamp")
    for n in rows:
        df = df.withColumn(f"{prefix}{n}", F.lag(value, n).over(w))
    return df


def load_lags(energy: DataFrame) -> DataFrame:
    return add_lags(energy.select("area", "timestamp", "load_mw"))


def load_lags_by_rows(energy: DataFrame) -> DataFrame:
    return add_row_lags(energy.select("area", "timestamp", "load_mw"))


def naive_forecast_errors(lags: DataFrame, test_start: str = TEST_START) -> DataFrame:
    """Errors of 'same hour yesterday' (lag 24) and 'same hour last week' (lag 168) in the test period."""
    test = lags.filter(F.col("timestamp") >= utc_instant(test_start))
    long = test.select("area", "load_mw", utc_weekday("timestamp").isin(5, 6).cast("int").alias("is_weekend"),
                       F.inline(F.array(F.struct(F.lit(24).alias("lag_hours"), F.col("load_lag_24").alias("f")),
                                        F.struct(F.lit(168).alias("lag_hours"), F.col("load_lag_168").alias("f")))))
    err = F.col("f") - F.col("load_mw")
    return (long.filter(is_finite("load_mw") & is_finite("f")).groupBy("area", "lag_hours", "is_weekend")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.sqrt(F.avg(err * err)).alias("rmse"))
            .select("area", F.col("lag_hours").cast("int"), F.col("is_weekend").cast("int"),
                    F.col("n").cast("long"), "mae", "rmse"))


def load_weather_correlation_by_area(energy: DataFrame, regional: DataFrame) -> DataFrame:
    """Pearson correlation per area of load with temperature, humidity and wind speed."""
    from gridcast.functions.stats import pearson_from_parts, pearson_parts
    from gridcast.functions.values import finite_or_null
    measures = ["temp_c", "humidity_pct", "wind_speed_kmh"]
    joined = energy.join(regional, ["area", "timestamp"])
    aggs = [a for m in measures for a in pearson_parts(finite_or_null("load_mw"), finite_or_null(m), m)]
    wide = joined.groupBy("area").agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").cast("long").alias("n_pairs"),
                              pearson_from_parts(m).alias("corr")) for m in measures])
    return wide.select("area", F.inline(rows))


def hour_and_month(df: DataFrame) -> DataFrame:
    return df.withColumn("hour", utc_hour("timestamp")).withColumn("month", utc_month("timestamp"))


def daily_load_profile(table: DataFrame) -> DataFrame:
    """Typical daily load curve per area and day type: statistics of load by UTC hour of day."""
    rows = (table.filter(is_finite("load_mw")).withColumn("day_type", day_type())
            .filter(F.col("day_type").isNotNull()))
    return (rows.groupBy("area", "day_type", utc_hour("timestamp").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_hours"), F.avg("load_mw").alias("mean_load_mw"),
                 F.min("load_mw").alias("min_load_mw"), F.max("load_mw").alias("max_load_mw"))
            .select("area", "day_type", F.col("hour").cast("int"), F.col("n_hours").cast("long"),
                    "mean_load_mw", "min_load_mw", "max_load_mw"))
