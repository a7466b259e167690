"""Cleaning operators: period filter, first-row deduplication, completeness checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridcast.functions.times import utc_instant
from gridcast.functions.values import is_finite

# The five-year hourly period the forecasting workload covers, both ends included.
PERIOD_START = "2015-01-01T00:00:00Z"
PERIOD_END = "2019-12-31T23:00:00Z"
# First hour of the hold-out year.
TEST_START = "2019-01-01T00:00:00Z"


def in_period(c, start: str = PERIOD_START, end: str = PERIOD_END) -> Column:
    """Instants from ``start`` to ``end``, both included."""
    c = F.col(c) if isinstance(c, str) else c
    return c.between(utc_instant(start), utc_instant(end))


def first_per_key(df: DataFrame, keys: list[str], order: list[str], values: list[str]) -> DataFrame:
    """One row per key: the values of the row with the smallest ``order`` tuple.

    An aggregate with map-side partial aggregation (``min_by``), so a hot key
    is reduced inside each input partition before the shuffle and never
    gathered whole into one task. With a single numeric order column every
    value gets its own ``min_by``, whose buffers are fixed-width, so Spark
    runs a hash aggregate; other orders keep the row as one struct. Rows that
    tie on the order are copies of each other, so both forms pick the same
    row. The kept row's nulls stay (no merging).
    """
    numeric = {"bigint", "int", "smallint", "tinyint", "double", "float", "timestamp", "date"}
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    if len(order) == 1 and types.get(order[0]) in numeric:
        aggs = [F.min_by(F.col(v), F.col(order[0])).alias(v) for v in values]
        return df.groupBy(*keys).agg(*aggs)
    order_col = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    kept = F.min_by(F.struct(*[F.col(v) for v in values]), order_col).alias("_kept")
    return df.groupBy(*keys).agg(kept).select(*keys, *[F.col("_kept")[v].alias(v) for v in values])


def any_not_finite(cols: list[str]) -> Column:
    """True when any of the columns is null, NaN or infinite."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | ~is_finite(c)
    return cond


def drop_not_finite(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose listed columns are all non-null and finite."""
    return df.filter(~any_not_finite(cols))


def assert_complete(df: DataFrame, cols: list[str], what: str, sample: int = 5) -> DataFrame:
    """Fail, showing ``sample`` offending rows, if any listed column is null."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    bad = df.filter(cond).limit(sample).collect()
    if bad:
        rows = "\n".join(str(r.asDict()) for r in bad)
        raise ValueError(f"{what}: values still missing after filling, for example:\n{rows}")
    return df
