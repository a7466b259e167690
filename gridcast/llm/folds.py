"""Folds of documents kept from training."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(fold: int, folds: int) -> Column:
    """Whether the document's id falls into the fold kept from training; documents without an id do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))
