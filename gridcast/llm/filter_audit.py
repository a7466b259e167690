"""How quality filters act on each other: what each removes, in every order that they could run in.

Each text is measured once and reduced to a mask of the filters that it fails.
Documents are then only counted by mask, at most 32 cells for each part of the
corpus, so the audit of all orders costs no further pass over the texts.

The survivors of every set of filters come from a walk that switches one filter
at a time (a Gray code). Each cell counts its failures among the filters that
are on; a filter that gives a cell its first failure takes its documents away,
one whose absence clears the last failure brings them back. What a filter
removes after others is the difference of two of the 32 stored states.

Edge cases: a null text is empty; a null source forms the part '' with empty
ones; documents without a label are in no loss; of repeated rows, and of equal
texts without ids, all but one count as copies; an empty table gives no rows.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
#: Letters of the filters: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
COPY = FILTERS.index("E")

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def failed_filters(words: Column, text: Column) -> Column:
    """Bits of the filters that a text fails by itself."""
    n_words, n_distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    failures = [n_words < MIN_WORDS,
                100 * n_distinct < MIN_DISTINCT_PERCENT * n_words,
                100 * capitals > MAX_CAPITALS_PERCENT * F.length(text),
                text.rlike(r"[#$%&*|]")]
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures)), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents by part and mask of failed filters, with those labelled good and toxic among them.

    Copies are counted in each input partition first, so a text that makes up much of the corpus is a few rows by the
    time it is shuffled.
    """
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    words = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    measured = words.select("doc_id", "part", failed_filters(F.col("words"), F.col("text")).alias("mask"),
                            F.unhex(F.sha2("text", 256)).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    marked = measured.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    copies = (marked.groupBy("digest", "part", "mask", "good", "toxic")
              .agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id")))
    order = Window.partitionBy("digest").orderBy(F.asc_nulls_last("first_id"), "part", "good", "toxic")
    first = (F.row_number().over(order) == 1).cast("long")
    cells = copies.withColumn("first", first).select(
        "part", "good", "toxic", F.inline(F.array(
            F.struct("mask", F.col("first").alias("n")),
            F.struct(F.col("mask").bitwiseOR(F.lit(1 << COPY)).alias("mask"), (F.col("n") - F.col("first")).alias("n")))))
    return cells.filter("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def survivors(masks: np.ndarray, counts: np.ndarray, n_filters: int) -> np.ndarray:
    """What is left of ``counts`` (a row per mask) under every set of filters, indexed by the set's bits."""
    failures, left, active = np.zeros(len(masks), dtype=np.int64), counts.sum(axis=0), 0
    states = np.zeros((1 << n_filters, counts.shape[1]), dtype=np.int64)
    states[0] = left
    for step in range(1, 1 << n_filters):
        toggled = step & -step  # the one bit in which this set of the Gray code differs from the one before
        active ^= toggled
        fails = (masks & toggled) != 0
        if active & toggled:
            left = left - counts[fails & (failures == 0)].sum(axis=0)
            failures += fails
        else:
            failures -= fails
            left = left + counts[fails & (failures == 0)].sum(axis=0)
        states[active] = left
    return states


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter keeps, removes and loses at each step of all orders, per part."""
    orders = list(permutations(range(len(filters))))
    names = np.repeat(["".join(filters[f] for f in order) for order in orders], len(filters))
    applied = np.array(orders).ravel()
    bits = 1 << np.array(orders)
    after = np.bitwise_or.accumulate(bits, axis=1).ravel()
    before, steps, everything = after ^ bits.ravel(), np.tile(np.arange(len(filters)) + 1, len(orders)), (1 << len(filters)) - 1

    def report(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        states = survivors(frame["mask"].to_numpy(), frame[["n", "good", "toxic"]].to_numpy(dtype=np.int64), len(filters))
        removed, good, toxic = (states[before] - states[after]).T
        kept = states[:, 0]
        shapley = np.zeros(len(filters), dtype=np.int64)
        np.add.at(shapley, applied, removed)
        return pd.DataFrame({
            "part": key[0], "filter_order": names, "step": steps, "kept": kept[after], "removed": removed,
            "redundant": kept[0] - kept[1 << applied] - removed,
            "unique_fails": kept[everything ^ (1 << applied)] - kept[everything],
            "good_lost": good, "toxic_lost": toxic, "shapley": shapley[applied]})

    return cells.groupBy("part").applyInPandas(report, REPORT)


def document_filter_audit(spark: SparkSession, root: str) -> DataFrame:
    """The five filters over all ``documents`` in all their orders, per source."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    return audit_orders(failure_cells(docs, labels))
