"""Building blocks of the long quality reports: rule checks, correlation matrices, report entries."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridcast.functions.stats import DESCRIBE_STATS, describe_columns, pearson_from_parts, pearson_parts
from gridcast.functions.values import finite_or_null


def broken_rules(checks: dict[str, object]) -> F.Column:
    """Array of (rule, value) for each rule a row breaks; one pass over the data."""
    items = [F.when(cond, F.struct(F.lit(rule).alias("rule"), value.alias("value")))
             for rule, (cond, value) in checks.items()]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def correlation_pairs(columns: list[str]) -> list[tuple[int, int]]:
    return [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]


def correlation_matrix_aggs(columns: list[str]) -> list:
    """Aggregates for every unordered pair (diagonal included) of finite values."""
    aggs = []
    for i, j in correlation_pairs(columns):
        aggs += pearson_parts(finite_or_null(columns[i]), finite_or_null(columns[j]), f"p{i}_{j}")
    return aggs


def correlation_matrix_rows(columns: list[str]) -> F.Column:
    """Array of (column_a, column_b, n_pairs, corr) over all ordered pairs."""
    rows = []
    for a in range(len(columns)):
        for b in range(len(columns)):
            i, j = min(a, b), max(a, b)
            name = f"p{i}_{j}"
            rows.append(F.struct(F.lit(columns[a]).alias("column_a"),
                                 F.lit(columns[b]).alias("column_b"),
                                 F.col(f"{name}__n").cast("long").alias("n_pairs"),
                                 pearson_from_parts(name, diagonal=(i == j)).alias("corr")))
    return F.array(*rows)


def report_row(section: str, column_a, column_b, statistic: str, value) -> F.Column:
    """One (section, column_a, column_b, statistic, value) entry of a long quality report."""
    def text(v):
        return F.lit(v).cast("string") if v is None or isinstance(v, str) else v.cast("string")
    return F.struct(F.lit(section).alias("section"), text(column_a).alias("column_a"),
                    text(column_b).alias("column_b"), F.lit(statistic).alias("statistic"),
                    value.cast("double").alias("value"))


def describe_entries(section: str, column_a, prefix: str) -> list:
    """Report entries for the statistics produced by ``describe_aggs`` with ``prefix``."""
    cols = describe_columns(prefix)
    return [report_row(section, column_a, None, name, col) for name, col in zip(DESCRIBE_STATS, cols)]


def correlation_entries(columns: list[str]) -> list:
    """Report entries of the correlation matrix built by ``correlation_matrix_aggs``."""
    out = []
    for a in range(len(columns)):
        for b in range(len(columns)):
            i, j = min(a, b), max(a, b)
            out.append(report_row("correlation", columns[a], columns[b], "corr",
                                  pearson_from_parts(f"p{i}_{j}", diagonal=(i == j))))
    return out
