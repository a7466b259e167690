"""Readers for plain files: station file listings, Parquet series, place documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions.values import folder_of, station_key
from gridcast.plans.daylight import PLACES_JSON_SCHEMA
from gridcast.sources.tables import MissingColumnsError, require_columns


def station_file_inventory(spark: SparkSession, pattern: str, expected: DataFrame | None = None,
                           strict: bool = False) -> DataFrame:
    """Files per station folder from a listing (file contents are never read).

    ``expected`` (a ``station`` column) adds stations without files with a
    count of 0; ``strict`` fails naming them.
    """
    listing = spark.read.format("binaryFile").load(pattern).select("path")
    counts = listing.groupBy(folder_of("path").alias("station")).agg(F.count(F.lit(1)).alias("n_files"))
    if expected is None:
        return counts
    wanted = expected.select(station_key("station").alias("station")).distinct()
    out = wanted.join(counts, "station", "left").select("station",
                                                         F.coalesce("n_files", F.lit(0)).alias("n_files"))
    if strict:
        missing = [r.station for r in out.filter("n_files = 0").collect()]
        if missing:
            raise FileNotFoundError(f"stations without files: {', '.join(sorted(missing))}")
    return out


def read_parquet_series(spark: SparkSession, path: str, required: tuple[str, ...] = ()) -> DataFrame:
    """A stored hourly series, with its times in the column ``timestamp``, or in ``_time`` where it has none.

    Spark has no nanosecond type; with ``spark.sql.legacy.parquet.nanosAsLong``
    (set here for the session) such columns load as integers. They are cut to
    whole microseconds in integers, as a double can't hold them exactly. Fails
    naming the columns found when there is no time column, and naming each
    missing one of ``required``.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = spark.read.parquet(path)
    time = next((c for c in ("timestamp", "_time") if c in df.columns), None)
    if time is None:
        raise MissingColumnsError(f"{path} has no column timestamp or _time, only {', '.join(df.columns)}")
    require_columns(df, required, path)
    if dict(df.dtypes)[time] == "bigint":
        whole = F.col(time) - F.pmod(time, F.lit(1000))
        instant = F.timestamp_micros(F.call_function("div", whole, F.lit(1000)))
    else:
        instant = F.col(time).cast("timestamp")
    names = ["timestamp" if c == time else c for c in df.columns if c == time or c != "timestamp"]
    return df.withColumn("timestamp", instant).select(*names)


def read_places(spark: SparkSession, path: str) -> DataFrame:
    """Station coordinates from JSON files: one ``{name: {latitude, longitude}}`` object per file,
    or one ``{"station", "latitude", "longitude"}`` record per line as written by the place writer."""
    whole = spark.read.text(path, wholetext=True).select(F.from_json("value", PLACES_JSON_SCHEMA).alias("m"))
    as_map = whole.select(F.explode("m").alias("station", "c")).select(
        "station", F.col("c.latitude").alias("latitude"), F.col("c.longitude").alias("longitude"))
    lines = (spark.read.text(path)
             .select(F.from_json("value", "station string, latitude double, longitude double").alias("r"))
             .filter(F.col("r.station").isNotNull()).select("r.*"))
    return as_map.unionByName(lines).filter(F.col("station").isNotNull())
