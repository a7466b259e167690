"""Stored weather-service responses: request-window planning, flattening and monthly files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.times import parse_naive_utc, utc_date
from gridcast.functions.values import station_key
from gridcast.session import qualified
from gridcast.sources.tables import WEATHER_MEASURES

# One element of a response's "data" array.
PAYLOAD_SCHEMA = ("struct<data: array<struct<time: string, "
                  + ", ".join(f"{m}: double" for m in WEATHER_MEASURES) + ">>>")
# The service accepts request windows of at most this many days.
MAX_WINDOW_DAYS = 30


def payload_elements(payloads: DataFrame) -> DataFrame:
    """Every element of each response's data array with its city, window and ``place`` in the array."""
    parsed = payloads.select("city", "chunk_start", F.from_json("body", PAYLOAD_SCHEMA).alias("_p"))
    return parsed.select("city", "chunk_start", F.posexplode("_p.data").alias("place", "_e")).select("city", "chunk_start", "place", "_e.*")


def flatten_payloads(payloads: DataFrame) -> DataFrame:
    """One row per element of each response's data array; unusable bodies give no rows."""
    rows = payload_elements(payloads)
    t = parse_naive_utc("time")
    return rows.select("city", "time", F.year(t).alias("year"), F.month(t).alias("month"),
                       *[F.col(m).cast("double") for m in WEATHER_MEASURES])


def unusable_payloads(payloads: DataFrame) -> DataFrame:
    """Count of bodies that are invalid JSON or have no, null or empty data."""
    parsed = payloads.select(F.from_json("body", PAYLOAD_SCHEMA).alias("_p"))
    bad = F.col("_p").isNull() | F.col("_p.data").isNull() | (F.size("_p.data") == 0)
    return parsed.agg(F.count_if(bad).alias("n_unusable"))


def write_monthly_station_csv(rows: DataFrame, root: str) -> DataFrame:
    """Write one ``<city>/<city>_<YYYY>_<MM>.csv`` per city and month with rows; return what was written.

    Each task writes the files of the (city, month) groups it receives; a
    group is bounded by one station-month, and months without rows write
    nothing. ``root`` may be any URI that pyarrow's file systems support; a path
    without a scheme is on Spark's default file system, as for Spark's own writers.
    """
    import pandas as pd

    root = qualified(rows.sparkSession, root)
    cols = ["time"] + WEATHER_MEASURES

    def write_group(pdf: pd.DataFrame) -> pd.DataFrame:
        import pyarrow as pa
        import pyarrow.csv as pacsv
        import pyarrow.fs as pafs
        city, year, month = pdf["city"].iloc[0], int(pdf["year"].iloc[0]), int(pdf["month"].iloc[0])
        fs, base = pafs.FileSystem.from_uri(root)
        folder = f"{base.rstrip('/')}/{city}"
        fs.create_dir(folder, recursive=True)
        path = f"{folder}/{city}_{year:04d}_{month:02d}.csv"
        table = pa.Table.from_pandas(pdf[cols], preserve_index=False)
        with fs.open_output_stream(path) as out:
            pacsv.write_csv(table, out)
        return pd.DataFrame({"city": [city], "year": [year], "month": [month], "n_rows": [len(pdf)],
                             "path": [path]})

    return (rows.filter(F.col("year").isNotNull() & F.col("month").isNotNull())
            .groupBy("city", "year", "month")
            .applyInPandas(write_group, "city string, year int, month int, n_rows long, path string"))


def _window_start(date: Column, max_days: int) -> Column:
    """First day of the request window that holds a date: the month's start or a multiple of ``max_days`` after it."""
    return F.date_add(F.trunc(date, "MM"), (F.floor((F.dayofmonth(date) - 1) / max_days) * max_days).cast("int"))


def weather_backfill_plan(windows: DataFrame, panel: DataFrame, max_days: int = MAX_WINDOW_DAYS) -> DataFrame:
    """The request windows of ``weather_chunk_plan`` whose station lacks full UTC hours in the panel.

    Each reading belongs to the one window that starts on a day its date determines, so readings are counted by window
    and matched by equality, without comparing ranges.
    """
    full = F.unix_micros("timestamp") % 3_600_000_000 == 0
    hours = panel.filter(full).select(F.col("city").alias("station"), utc_date("timestamp").alias("date"))
    present = hours.groupBy("station", "date").agg(F.count(F.lit(1)).alias("n"))
    present = present.withColumn("chunk_start", _window_start(F.col("date"), max_days))
    # A plan may end within a window of its month; days after it don't count.
    found = (windows.join(present, ["station", "chunk_start"]).filter(F.col("date") <= F.col("chunk_end"))
             .groupBy("station", "chunk_start").agg(F.sum("n").alias("n_present")))
    n_expected = (F.datediff("chunk_end", "chunk_start") + 1).cast("long") * 24
    plan = windows.join(found, ["station", "chunk_start"], "left").select(
        "station", "chunk_start", "chunk_end", n_expected.alias("n_expected"),
        (n_expected - F.coalesce("n_present", F.lit(0))).alias("n_missing"))
    return plan.filter("n_missing > 0")


def weather_chunk_plan(areas: DataFrame, start: str = "2015-01-01", end: str = "2019-12-31",
                       max_days: int = MAX_WINDOW_DAYS) -> DataFrame:
    """Request windows per station: each month from start's to end's cut into pieces of at most ``max_days``.

    The first piece of a month starts on the 1st; pieces end at start + max_days - 1,
    at the month's last day or at ``end``, whichever is first.
    """
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    stations = areas.select(F.explode("stations").alias("s")).select(station_key("s").alias("station")).distinct()
    months = stations.select("station", F.explode(F.sequence(F.trunc(s, "MM"), F.trunc(e, "MM"),
                                                             F.expr("INTERVAL 1 MONTH"))).alias("m"))
    n_pieces = F.floor((F.dayofmonth(F.last_day("m")) - 1) / max_days).cast("int")
    pieces = months.select("station", "m", F.explode(F.sequence(F.lit(0), n_pieces)).alias("i"))
    chunk_start = F.date_add("m", F.col("i") * max_days)
    chunk_end = F.least(F.date_add(chunk_start, max_days - 1), F.last_day("m"), e)
    return (pieces.select("station", chunk_start.alias("chunk_start"), chunk_end.alias("chunk_end"))
            .filter(F.col("chunk_start") <= e))
