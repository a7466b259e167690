"""Monthly station CSV files (``<root>/<delivery>/<city>/<city>_YYYY_MM.csv``) as one raw weather table.

A multi-file CSV scan binds columns by position, so files whose headers
differ would silently swap values. The reader therefore reads the header
line of every file first, groups files by header, scans each group with its
own header and binds columns by name, then appends the groups by name. No
file is left out: a first line without the required columns is an error. The
result has the schema of the ``weather_raw`` table (``source_file``,
``line_no``, ``time`` and the measures), so every weather job runs on it.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.sources.tables import WEATHER_MEASURES, MissingColumnsError

REQUIRED_CSV_COLUMNS = ["time", "temp", "rhum", "prcp", "wspd", "pres"]
# An error names at most so many files of one layout.
MAX_FILES_NAMED = 20


def read_station_files(spark: SparkSession, pattern: str, strict: bool = True) -> DataFrame:
    """All station CSV files under ``pattern`` with columns bound by header name.

    ``strict`` fails naming files that lack a required column; otherwise those
    files are skipped. Line numbers count data lines from 1 within a file.
    """
    lines = spark.read.text(pattern).select(
        F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("row"),
        F.regexp_replace("value", "^\ufeff", "").alias("value")).filter(F.trim("value") != "")
    first = F.min(F.struct("row", "value"))
    headers = lines.groupBy("source_file").agg(first.alias("first")).select(
        "source_file", F.col("first.row").alias("header_row"), F.col("first.value").alias("header"))
    parts, bad = [], []
    for (header,) in headers.select("header").distinct().collect():  # a few layouts, however many files
        names = [c.strip() for c in next(csv.reader([header]))]
        of_header = headers.filter(F.col("header") == header)
        if missing := [c for c in REQUIRED_CSV_COLUMNS if c not in names]:
            files = [r.source_file for r in of_header.orderBy("source_file").limit(MAX_FILES_NAMED).collect()]
            bad.append(f"{', '.join(files)} (missing {', '.join(missing)})")
            continue
        row = F.from_csv("value", ", ".join(f"`{i}` string" for i in range(len(names))))
        data = lines.join(of_header, "source_file").filter("row > header_row").select("source_file", "row", row.alias("r"))
        column = {n: F.col(f"r.`{i}`") for i, n in enumerate(names)}
        parts.append(data.select("source_file", "row", column["time"].alias("time"), *[
            column.get(m, F.lit(None).cast("string")).try_cast("double").alias(m) for m in WEATHER_MEASURES]))
    if bad and strict:
        raise MissingColumnsError("station files without required columns: " + "; ".join(bad))
    if not parts:
        raise FileNotFoundError(f"no readable station files match {pattern}")
    # A row's number within its file; rows of a file are numbered in line order, also where a file is split.
    line_no = F.row_number().over(Window.partitionBy("source_file").orderBy("row"))
    return reduce(DataFrame.unionByName, parts).select("source_file", line_no.cast("long").alias("line_no"), "time",
                                                       *WEATHER_MEASURES)
