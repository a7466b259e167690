"""Remove passages of at least ``LENGTH`` bytes that occur more than once anywhere.

Every stretch of ``LENGTH`` bytes names itself by the smallest hash among the
short grams inside it, its anchor. Equal stretches have equal anchors, so a
repeat can only be found among contexts with one anchor, a context being the
bytes of all neighbouring stretches that chose it. Most anchors occur once and
are dropped by a count. Contexts that are equal as a whole are repeats as a
whole. What is left, contexts that agree in part, goes to blocks in which the
common prefixes of all suffixes are derived from a Burrows-Wheeler transform
(see ``suffix_intervals``) up to ``LENGTH``.

An anchor with very many different contexts, such as the edge of a passage that
thousands of texts embed, would fill one task. Its stretches are counted one by
one instead, which is exact as well and can be spread.

Edge cases: a null or empty text has no bytes; texts shorter than ``LENGTH`` are
kept; repeated rows repeat each other; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.suffix_intervals import long_repeats
from gridcast.llm.text_arrays import Texts, column_texts, text_chunks
from gridcast.session import scratch_dir

LENGTH, GRAM = 200, 40
BLOCK_BYTES = 1_000_000
MAX_CONTEXTS = 2_000

CONTEXTS = "doc_id long, text_key long, start int, size int, anchor long, context long"


def contexts(texts: Texts) -> tuple[np.ndarray, ...]:
    """Text, start, size, anchor and hash of each context: a run of stretches with one anchor."""
    size, reach = len(texts.data), LENGTH - GRAM + 1
    if size < LENGTH:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(5))
    at = np.arange(size - GRAM + 1)
    grams = texts.hashes(at, at + GRAM)
    # The leftmost of equal hashes is taken, so the choice depends on the bytes of the stretch alone.
    low = np.uint64(30)
    keyed = np.full(-(-len(at) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    keyed[:len(at)] = ((grams >> low) << low) | at.astype(np.uint64)
    blocks = keyed.reshape(-1, reach)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    stretches = size - LENGTH + 1
    anchor = (np.minimum(behind[:stretches], before[reach - 1:reach - 1 + stretches]) & ((np.uint64(1) << low) - np.uint64(1)))
    anchor = anchor.astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))[:stretches]
    valid = np.arange(stretches) + LENGTH <= texts.offsets[text + 1]
    new, end = valid.copy(), valid.copy()
    same = valid[1:] & valid[:-1] & (anchor[1:] == anchor[:-1])
    new[1:] &= ~same
    end[:-1] &= ~same
    first, last = np.flatnonzero(new), np.flatnonzero(end)
    return (text[first], first - texts.offsets[text[first]], last - first + LENGTH, grams[anchor[first]].view(np.int64),
            texts.hashes(first, last + LENGTH).view(np.int64))


def _listed_contexts(documents: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            text, start, size, anchor, context = contexts(column_texts(batch["text"], lower=False))
            rows = batch.select(["doc_id", "text_key"]).take(pa.array(text))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array(start, pa.int32()), pa.array(size, pa.int32()), pa.array(anchor), pa.array(context)],
                ["doc_id", "text_key", "start", "size", "anchor", "context"])

    return documents.select("doc_id", "text_key", "text").mapInArrow(find, CONTEXTS)


def _block_repeats(pieces: DataFrame) -> DataFrame:
    """Repeated runs (context, first, last: starts within the context) among contexts that share anchors."""

    def runs(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        texts = column_texts(table["bytes"], lower=False)
        sizes = np.diff(texts.offsets)
        block = np.zeros(len(texts.data) + len(sizes), dtype=np.uint8)
        piece = np.repeat(np.arange(len(sizes)), sizes)
        # Symbol 0 ends each piece; a zero byte of a text becomes 255, which UTF-8 never uses.
        block[np.arange(len(texts.data)) + piece] = np.where(texts.data == 0, 255, texts.data)
        begins = texts.offsets[:-1] + np.arange(len(sizes))
        found = long_repeats(block, LENGTH)
        place = np.arange(len(block)) - np.repeat(begins, sizes + 1)
        found &= place <= np.repeat(sizes, sizes + 1) - LENGTH
        first = np.flatnonzero(found & ~np.concatenate(([False], found[:-1])))
        last = np.flatnonzero(found & ~np.concatenate((found[1:], [False])))
        owner = np.searchsorted(begins, first, side="right") - 1
        return pa.RecordBatch.from_arrays(
            [table["context"].combine_chunks().take(pa.array(owner)), pa.array(place[first], pa.int32()),
             pa.array(place[last], pa.int32())], ["context", "first", "last"])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in text_chunks(batches, "bytes", BLOCK_BYTES // 4):
            if size > BLOCK_BYTES:  # cut only between anchors
                anchors = np.asarray(batch["anchor"])
                cut = int(np.argmax(np.append(anchors, anchors[-1] + 1) != held[-1]["anchor"][-1].as_py()))
                held.append(batch.slice(0, cut))
                if cut < len(batch):
                    yield runs(held)
                    held, size = [], 0
                    batch = batch.slice(cut)
                else:
                    continue
            held.append(batch)
            size += batch["bytes"].nbytes
        if held:
            yield runs(held)

    return (pieces.select("anchor", "context", "bytes").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(expand, "context long, first int, last int"))


def _repeated_runs(documents: DataFrame, folder: str) -> DataFrame:
    """Runs of repeated stretches: doc_id, text_key, start and stop in bytes. Texts that may have some are kept in the folder."""
    spark = documents.sparkSession
    _listed_contexts(documents).write.parquet(f"{folder}/contexts")
    listed = spark.read.parquet(f"{folder}/contexts")
    shared = listed.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    listed.join(shared, "anchor").write.parquet(f"{folder}/shared")
    listed = spark.read.parquet(f"{folder}/shared")

    one = F.min(F.struct("doc_id", "text_key", "start", "size")).alias("one")
    kinds = listed.groupBy("anchor", "context").agg(F.count("*").alias("n"), one)
    kinds.write.parquet(f"{folder}/kinds")
    kinds = spark.read.parquet(f"{folder}/kinds")
    several = kinds.groupBy("anchor").agg(F.count("*").alias("contexts")).filter("contexts > 1")
    mixed = kinds.join(several, "anchor").select("anchor", "context", "contexts", "one.*")
    texts = documents.join(listed.select("doc_id", "text_key").distinct().withColumnsRenamed(
        {"doc_id": "d", "text_key": "k"}), F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k")))
    texts.select("doc_id", "text_key", "text").write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    mixed = mixed.withColumnsRenamed({"doc_id": "d", "text_key": "k"})
    sources = texts.dropDuplicates(["doc_id", "text_key"])
    pieces = mixed.join(sources, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))).select(
        "anchor", "context", "contexts", "size",
        F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("size")).alias("bytes"))
    pieces.write.parquet(f"{folder}/pieces")
    pieces = spark.read.parquet(f"{folder}/pieces")

    single = pieces.filter(F.col("contexts") > MAX_CONTEXTS).select(
        "anchor", "context", "bytes", F.explode(F.sequence(F.lit(0), F.col("size") - LENGTH)).alias("at"))
    single = single.select("anchor", "context", "at", F.xxhash64(F.substring("bytes", F.col("at") + 1, F.lit(LENGTH)), "anchor")
                           .alias("stretch"))
    twice = single.groupBy("stretch").agg(F.count("*").alias("n")).filter("n > 1").select("stretch")
    parts = _block_repeats(pieces.filter(F.col("contexts") <= MAX_CONTEXTS)).unionByName(
        single.join(twice, "stretch").select("context", F.col("at").alias("first"), F.col("at").alias("last")))
    whole = kinds.filter("n > 1").select("context", F.lit(0).alias("first"), (F.col("one.size") - LENGTH).alias("last"))
    whole.unionByName(parts).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    return listed.join(runs, "context").select(
        "doc_id", "text_key", (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + LENGTH).alias("stop"))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, byte counts, removed runs, the kept bytes' digest, and the kept bytes if any went."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "repeated-passages")
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", F.xxhash64("text"))
    runs = _repeated_runs(documents, folder).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "stop")).alias("runs")).withColumnsRenamed({"doc_id": "d", "text_key": "k"})
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("k"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            rows = []
            for text, runs in zip(batch["text"], batch["runs"]):
                data = np.frombuffer(text.as_py().encode(), dtype=np.uint8)
                edges = np.zeros(len(data) + 1, dtype=np.int64)
                spans = runs.values.flatten()
                np.add.at(edges, np.asarray(spans[0]), 1)
                np.add.at(edges, np.asarray(spans[1]), -1)
                gone = np.cumsum(edges[:-1]) > 0
                kept = data[~gone].tobytes()
                begins = np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1])))
                rows.append((len(data), int(gone.sum()), begins, hashlib.sha256(kept).hexdigest(), kept))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], *map(pa.array, zip(*rows))], names)

    names = ["doc_id", "text_key", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = ("doc_id long, text_key long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    texts = spark.read.parquet(f"{folder}/texts")
    texts.join(runs, same).select("doc_id", "text_key", "text", "runs").mapInArrow(cut, schema).write.parquet(f"{folder}/cut")
    changed = spark.read.schema(schema).parquet(f"{folder}/cut")
    keys = changed.select(F.col("doc_id").alias("d"), F.col("text_key").alias("k")).distinct()
    light = documents.select("doc_id", "text_key", F.octet_length("text").cast("long").alias("n_bytes"),
                             F.sha2("text", 256).alias("kept_sha256"))
    unchanged = light.join(keys, same, "left_anti").select(
        "doc_id", "text_key", "n_bytes", F.lit(0).cast("long").alias("n_removed"), F.lit(0).cast("long").alias("n_spans"),
        "kept_sha256", F.lit(None).cast("binary").alias("kept"))
    return changed.unionByName(unchanged)


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every text of ``documents`` without passages that occur elsewhere."""
    return remove_repeats(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key", "kept")
