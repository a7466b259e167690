"""Writers for job outputs: Parquet, CSV with ISO UTC times, partitioned folders, UTF-8 JSON.

Failures raise; nothing is swallowed or only logged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions.times import format_iso_utc


def with_iso_times(df: DataFrame) -> DataFrame:
    """Timestamp columns as '2015-01-01T00:00:00Z' text, for CSV and other text outputs."""
    return df.select(*[format_iso_utc(f.name).alias(f.name) if f.dataType.typeName() == "timestamp"
                       else F.col(f.name) for f in df.schema.fields])


def _flat_for_text(df: DataFrame) -> DataFrame:
    """Complex columns (maps, arrays, structs) as JSON text, which CSV cannot hold otherwise."""
    return df.select(*[F.to_json(f.name).alias(f.name)
                       if f.dataType.typeName() in ("map", "array", "struct") else F.col(f.name)
                       for f in df.schema.fields])


# Upper bound of rows per output file, so no file grows with one hot partition value.
MAX_RECORDS_PER_FILE = 5_000_000


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Parquet, optionally in one folder per value of ``partition_by``.

    The data is not shuffled by the partition columns first: a value holding
    a large share of the rows would then be written by a single task. Each
    task writes its own rows, and files are capped in size.
    """
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """CSV with a header row and ISO UTC times ending in Z."""
    out = _flat_for_text(with_iso_times(df))
    writer = out.write.mode(mode).option("header", True).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """UTF-8 JSON lines, one record per row."""
    with_iso_times(df).write.mode(mode).option("encoding", "UTF-8").json(path)
