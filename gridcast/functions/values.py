"""Value cleaning and path parsing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null; other values, infinities included, are unchanged."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def finite_or_null(c) -> Column:
    """The value when finite, else null (for statistics that skip non-finite values)."""
    return F.when(is_finite(c), _col(c))


def is_missing(c, is_double: bool) -> Column:
    """Null, or NaN for double columns."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if is_double else c.isNull()


def folder_of(path) -> Column:
    """The folder directly holding a file, lower-cased ('a/b/city/file.csv' gives 'city')."""
    last_two = F.substring_index(_col(path), "/", -2)
    return F.lower(F.when(F.instr(last_two, "/") > 0, F.substring_index(last_two, "/", 1)).otherwise(F.lit("")))


def file_stem(path) -> Column:
    """File name without folder and without a trailing '.csv'."""
    return F.regexp_replace(F.regexp_extract(_col(path), r"([^/]*)$", 1), r"\.csv$", "")


def station_key(c) -> Column:
    """Station names as keys: trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))
