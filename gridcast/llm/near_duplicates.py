"""Near-duplicate texts by consistent weighted sampling.

Texts are weighted sets of five-word shingles; a shingle weighs its inverse
document frequency times one plus the logarithm of its count, so passages that
many documents share count less, and a line repeated all through a text does not
outweigh the rest. Samples drawn from the sets are equal for two texts with a
probability equal to their weighted Jaccard similarity. Bands of samples name
buckets, and texts that meet in a bucket are compared exactly. Links of at least
``MIN_SIMILARITY`` join texts into classes. The shingles of a text copied many
times are frequent themselves and would weigh less than the copies' small
differences, so texts link as well if the similarity without weights suffices.
Half of the bands are drawn with weights and half without, so that texts alike in
either way meet.

In a large bucket each text is compared with one leader, so a large group of
copies costs one comparison per text. Those unlike it go on in buckets named by
their rarest shingles, of which similar texts always share one: texts that have
little more in common than a frequent passage part ways there, and no link is
lost. Copies stay together and get a leader of their own. After a few leaders all
texts still left in a large bucket are compared with each other, block by block.
The text that meets most others leads. Texts like a leader leave the bucket with it;
their links to texts unlike the leader are found at the end, by comparing both sides
block by block. Both similarities obey the triangle inequality, which rules out most
of the texts unlike the leader beforehand.

Edge cases: equal texts always share a class, but texts without words (null,
empty, only signs) stay alone; a text of fewer than five words is one shingle;
repeated rows are duplicates of each other; documents without an id are members
but represent a class only if no member has one; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from gridcast.llm.components import connected_components
from gridcast.llm.text_arrays import Texts, column_texts, mixed, shingles, text_chunks
from gridcast.session import scratch_dir

MIN_SIMILARITY = 0.8
#: Bands of each kind, with and without weights.
BANDS, BAND_SAMPLES = 16, 4
SMALL_BUCKET = 12
#: So many leaders are tried in a large bucket before all texts left there are compared with each other.
LEADERS = 2
#: Sides of many texts are compared in blocks of about so many bytes.
BLOCK_BYTES = 1_000_000
#: Added to each text's size, so that a block of short texts does not hold too many.
TEXT_BYTES = 500
#: Document frequencies are counted in so many hashed cells. Cells are shared, which adds to every count the same
#: small share of all documents at any input size: rare shingles weigh alike, frequent ones visibly less.
FREQUENCY_BITS = 17
_SLICES = 16
#: Shingles draw their random numbers from one of so many rows of a table.
_TABLE_ROWS = 4096


def weighted_shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their counts, and how many lie before each text."""
    found, offsets = shingles(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(offsets))
    bits = np.uint64(max(1, int(len(texts)).bit_length()))
    order = np.argsort((text << (np.uint64(64) - bits)) | (found >> bits))
    found, text = found[order], text[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(found) != 0) | (np.diff(text) != 0)))[:len(found)])
    return found[first], np.diff(np.append(first, len(found))), np.searchsorted(text[first], np.arange(len(texts) + 1))


def _weights(found: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts)) * idf[_cells(found)]


def _cells(found: np.ndarray) -> np.ndarray:
    return (found >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)


def _summed(frames: DataFrame, *keys: str) -> DataFrame:
    """Sum arrays of counts that share their keys."""
    schema = ", ".join([*(f"{k} int" for k in keys), "counts array<long>"])

    def total(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({**dict(zip(keys, ([k] for k in key))), "counts": [np.sum(np.stack(frame["counts"]), axis=0)]})

    return frames.groupBy(*keys).applyInPandas(total, schema)


def shingle_weights(documents: DataFrame) -> np.ndarray:
    """Inverse document frequency by shingle cell, counted over all documents."""
    size = 1 << FREQUENCY_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, seen = np.zeros(size, dtype=np.int64), 0
        for batch in text_chunks(batches):
            found, _, _ = weighted_shingles(column_texts(batch["text"]))
            cells += np.bincount(_cells(found), minlength=size)
            seen += len(batch)
        if seen:
            salt = int(cells.sum() % 64)  # parts are summed in two steps, so no task gets one from every other task
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(_SLICES), pa.int32()), pa.array([salt] * _SLICES, pa.int32()),
                 pa.array(list(cells.reshape(_SLICES, -1)), pa.list_(pa.int64()))], ["slice", "salt", "counts"])

    parts = documents.select("text").mapInArrow(count, "slice int, salt int, counts array<long>")
    rows = _summed(_summed(parts, "slice", "salt").drop("salt"), "slice").collect()
    counts = np.zeros(size)
    for row in rows:
        counts.reshape(_SLICES, -1)[row["slice"]] = row["counts"]
    return np.log1p(documents.count() / np.maximum(counts, 1)).astype(np.float32)


def _tables() -> tuple[np.ndarray, ...]:
    """Random numbers of the sampling scheme: r and c are gamma(2, 1), b is uniform."""
    rng, shape = np.random.Generator(np.random.PCG64(29)), (_TABLE_ROWS, BANDS * BAND_SAMPLES)
    r, c, b = rng.gamma(2.0, size=shape), rng.gamma(2.0, size=shape), rng.random(shape)
    return tuple(x.astype(np.float32) for x in (r, 1 / r, np.log(c), b))


#: Without weights, a sample is the least of the shingles' hashes after they are multiplied by one of these odd numbers.
_FACTORS = np.random.Generator(np.random.PCG64(31)).integers(0, 2**31, BANDS * BAND_SAMPLES, dtype=np.uint32) * 2 + 1


def signatures(texts: Texts, idf: np.ndarray, tables: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket names (texts x bands of both kinds), one sample of each band, and which texts have words."""
    found, counts, before = weighted_shingles(texts)
    logs = np.log(_weights(found, counts, idf)).astype(np.float32)
    rows = (found & np.uint64(_TABLE_ROWS - 1)).astype(np.int64)
    samples, plain = (np.zeros((len(texts), BANDS * BAND_SAMPLES), dtype=np.uint64) for _ in range(2))
    short = (found >> np.uint64(32)).astype(np.uint32)
    filled = np.flatnonzero(np.diff(before))
    start = 0
    while start < len(filled):  # some thousand shingles at a time stay in the cache
        stop = max(start + 1, int(np.searchsorted(before[filled], before[filled[start]] + 4096)))
        group = filled[start:stop]
        low, high = before[group[0]], before[group[-1] + 1]
        r, inverse, log_c, b = (t.take(rows[low:high], axis=0) for t in tables)
        level = np.floor(logs[low:high, None] * inverse + b)
        value = log_c - r * (level - b + 1)
        first = before[group] - low
        text = np.repeat(np.arange(len(group)), np.diff(before)[group])
        shingle, sample = np.nonzero(value == np.minimum.reduceat(value, first, axis=0)[text])
        names = mixed(found[low + shingle] + level[shingle, sample].astype(np.int64).astype(np.uint64))
        samples[group[text[shingle[::-1]]], sample[::-1]] = names[::-1]  # of equal values the first one stays
        plain[group] = np.minimum.reduceat(short[low:high, None] * _FACTORS, first, axis=0)
        start = stop
    samples = np.concatenate((samples, plain), axis=1)
    bands = np.arange(2 * BANDS, dtype=np.uint64) + np.zeros((len(texts), 1), dtype=np.uint64)
    for k in range(BAND_SAMPLES):
        bands = mixed(bands * np.uint64(31) + samples[:, k::BAND_SAMPLES])
    return bands.view(np.int64), mixed(samples[:, ::BAND_SAMPLES]).astype(np.uint32).view(np.int32), np.diff(before) > 0


def rare_shingles(texts: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of each text, and how many lie before each text.

    What follows them weighs less than ``MIN_SIMILARITY`` of the text, with and without weights. Two texts that share
    none of them have no more than that in common, so they are not similar.
    """
    found, counts, before = weighted_shingles(texts)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    order = np.lexsort((found, -idf[_cells(found)], text))
    kept = np.zeros(len(found), dtype=bool)
    for weights in (_weights(found, counts, idf)[order], np.ones(len(found))):
        sums = np.concatenate(([0], np.cumsum(weights)))
        start, total = sums[before[text]], sums[before[text + 1]] - sums[before[text]]
        kept |= sums[:-1] - start <= (1 - MIN_SIMILARITY + 1e-6) * total
    return found[order][kept], np.concatenate(([0], np.cumsum(kept)))[before]


def _similarities(a: Texts, place: np.ndarray, b: Texts, idf: np.ndarray) -> np.ndarray:
    """Jaccard similarities of text ``place[i]`` of ``a`` and text i of ``b``, with and without weights (2 x texts)."""
    (hash_a, count_a, before_a), (hash_b, count_b, before_b) = weighted_shingles(a), weighted_shingles(b)
    weight_a, weight_b = _weights(hash_a, count_a, idf), _weights(hash_b, count_b, idf)
    out = np.zeros((2, len(b)))
    for i, j in enumerate(place):
        x, y = slice(before_a[j], before_a[j + 1]), slice(before_b[i], before_b[i + 1])
        _, p, q = np.intersect1d(hash_a[x], hash_b[y], assume_unique=True, return_indices=True)
        both = np.minimum(weight_a[x][p], weight_b[y][q]).sum()
        out[0, i] = both / max(weight_a[x].sum() + weight_b[y].sum() - both, 1e-12)
        out[1, i] = len(p) / max(x.stop - x.start + y.stop - y.start - len(p), 1)
    return out


def _all_similar(a: Texts, b: Texts, idf: np.ndarray) -> np.ndarray:
    """Which texts of ``b`` (rows) and ``a`` (columns) are similar enough.

    Sums over shared shingles are matrix products. The n-th time a shingle occurs in a text counts as a unit of its
    own, which weighs what it adds to the shingle's weight.
    """
    sides = [weighted_shingles(x) for x in (a, b)]
    totals = [np.add.reduceat(np.append(_weights(found, counts, idf), 0), before[:-1]) * (np.diff(before) > 0)
              for found, counts, before in sides]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    entries, most = [], []
    for found, counts, before in sides:
        text = np.repeat(np.arange(len(before) - 1), np.diff(before))
        place = np.minimum(np.searchsorted(shared, found), max(len(shared) - 1, 0))
        there = np.flatnonzero(shared[place] == found) if len(shared) else np.zeros(0, np.int64)
        entries.append((text[there], place[there], counts[there]))
        most.append(np.zeros(len(shared), dtype=np.int64))
        np.maximum.at(most[-1], place[there], counts[there])
    units = np.minimum(*most)
    start = np.cumsum(units) - units
    number = np.arange(units.sum()) - np.repeat(start, units) + 1
    weight = np.where(number > 1, np.log(number / np.maximum(number - 1, 1)), 1) * np.repeat(idf[_cells(shared)], units)
    cells = []
    for text, place, counts in entries:
        times = np.minimum(counts, units[place])
        unit = np.repeat(start[place] - np.cumsum(times) + times, times) + np.arange(times.sum())
        order = np.argsort(unit, kind="stable")
        cells.append((np.repeat(text, times)[order], unit[order]))
    weighted, plain = (np.zeros((len(b), len(a)), dtype=np.float32) for _ in range(2))
    for low in range(0, len(number), 2048):
        own, first = [], number[low:low + 2048] == 1
        for (text, unit), size in zip(cells, (len(a), len(b))):
            part = slice(*np.searchsorted(unit, (low, low + 2048)))
            own.append(np.zeros((size, len(first)), dtype=np.float32))
            own[-1][text[part], unit[part] - low] = 1
        weighted += (own[1] * weight[low:low + 2048].astype(np.float32)) @ own[0].T
        plain += own[1][:, first] @ own[0][:, first].T
    sizes = [np.diff(before) for _, _, before in sides]
    similar = weighted >= MIN_SIMILARITY * np.maximum(totals[1][:, None] + totals[0] - weighted, 1e-12)
    return similar | (plain / np.maximum(sizes[1][:, None] + sizes[0] - plain, 1) >= MIN_SIMILARITY)


def _first_similar(a: Texts, b: Texts, idf: np.ndarray) -> np.ndarray:
    """For each text of ``b`` the place of a text of ``a`` that is similar enough, or -1."""
    similar = _all_similar(a, b, idf)
    return np.where(similar.any(axis=1), similar.argmax(axis=1), -1)


def _one_class_links(a: Texts, b: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of one link for each text of ``b`` that has any: enough if ``a`` is one class already."""
    place = _first_similar(a, b, idf)
    found = np.flatnonzero(place >= 0)
    return place[found], found


def _joining_links(a: Texts, b: Texts, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of links that join the same texts as all links do, without a pair for any two copies."""
    similar = _all_similar(a, b, idf)
    joined, links = np.arange(len(a)), [np.zeros((0, 2), dtype=np.int64)]
    for row in np.flatnonzero(similar.any(axis=1)):
        near = np.flatnonzero(similar[row])
        classes, first = np.unique(joined[near], return_index=True)
        links.append(np.stack((near[first], np.full(len(first), row)), axis=1))
        if len(classes) > 1:
            joined[np.isin(joined, classes)] = classes[0]
    return tuple(np.concatenate(links).T)


def _compared(pairs: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Similarities of the pairs (a, b) with and without weights; pairs without a leader are kept only if they link."""

    names = ["a", "b", "a_leads", "b_leads"]

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text_b"):
            keys, first, place = np.unique(np.asarray(batch["a"]), return_index=True, return_inverse=True)
            scores = _similarities(column_texts(batch["text_a"].take(pa.array(first))), place,
                                   column_texts(batch["text_b"]), idf.value)
            kept = (scores.max(axis=0) >= MIN_SIMILARITY) | np.asarray(batch["a_leads"]) | np.asarray(batch["b_leads"])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), *map(pa.array, scores)],
                                             [*names, "weighted", "plain"]).filter(pa.array(kept))

    for side in ("b", "a"):
        pairs = pairs.join(texts.select(F.col("text_key").alias(side), F.col("text").alias(f"text_{side}")), side)
    return pairs.select(*names, "text_a", "text_b").mapInArrow(
        similar, "a long, b long, a_leads boolean, b_leads boolean, weighted double, plain double")


def _links_past_leaders(scores: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Links (a, b) between texts like a leader and texts that met the leader but are unlike it.

    The texts like a leader are in one class already, so one link for each text and block is enough.
    """
    met = scores.filter("a_leads").select(F.col("a").alias("leader"), F.col("b").alias("text_key"), "weighted", "plain").union(
        scores.filter("b_leads").select("b", "a", "weighted", "plain")).distinct()
    like = F.greatest("weighted", "plain") >= MIN_SIMILARITY
    # A text can link to one like the leader only if it is at most one link's distance farther from the leader.
    bounds = met.groupBy("leader").agg(*(F.min(F.when(like, F.col(c))).alias(f"least_{c}") for c in ("weighted", "plain")))
    reach = 1 - MIN_SIMILARITY + 1e-9
    near = (F.col("weighted") >= F.col("least_weighted") - reach) | (F.col("plain") >= F.col("least_plain") - reach)
    met = met.join(bounds, "leader").filter(like | near).select("leader", "text_key", like.alias("like"))
    return _block_links(met, texts, idf, _one_class_links)


def _links_among(left: DataFrame, texts: DataFrame, idf) -> DataFrame:
    """Links (a, b) that join all similar texts of each bucket."""
    several = left.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    left = left.join(several, "bucket").select(
        F.col("bucket").alias("leader"), "text_key", F.explode(F.array(F.lit(True), F.lit(False))).alias("like"))
    return _block_links(left, texts, idf, _joining_links)


def _block_links(met: DataFrame, texts: DataFrame, idf, links: Callable) -> DataFrame:
    """Links (a, b) between both sides (``like`` or not) of each leader's texts, compared block by block.

    The number of blocks and both sides need the same rows, so these are put together once and stored.
    """
    path = scratch_dir(met.sparkSession, "leaders-texts")
    met.join(texts.select("text_key", "size"), "text_key").write.parquet(path)
    met = met.sparkSession.read.parquet(path)
    blocks = met.groupBy("leader").agg(*(
        F.ceil(F.sum(F.when(side, F.col("size"))) / BLOCK_BYTES).cast("int").alias(name)
        for side, name in ((F.col("like"), "like_blocks"), (~F.col("like"), "unlike_blocks"))))
    met = met.join(blocks.filter("like_blocks > 0 and unlike_blocks > 0"), "leader")
    met = met.join(texts.select("text_key", "text"), "text_key")

    keys = ["leader", "like_block", "unlike_block"]

    def dealt(side: DataFrame, own: str, other: str) -> GroupedData:
        """Each text goes to one block of its own side and meets all blocks of the other."""
        side = side.withColumn(own, F.pmod(F.xxhash64("text_key"), F.col(f"{own}s")).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)))
        return side.select(*(F.col(c).alias(c) for c in (*keys, "text_key", "text"))).groupBy(*keys)

    def compare(like: pa.Table, unlike: pa.Table) -> pa.Table:
        if not len(like) or not len(unlike):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = links(column_texts(like["text"]), column_texts(unlike["text"]), idf.value)
        return pa.table({"a": like["text_key"].take(pa.array(a)), "b": unlike["text_key"].take(pa.array(b))})

    return dealt(met.filter("like"), "like_block", "unlike_block").cogroup(
        dealt(met.filter("not like"), "unlike_block", "like_block")).applyInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, text_key, class_id (the smallest doc_id of its class) and is_first."""
    spark = documents.sparkSession
    folder = scratch_dir(spark, "near-duplicates")
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    idf = spark.sparkContext.broadcast(shingle_weights(documents))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables()
        for batch in text_chunks(batches):
            bands, _, filled = signatures(column_texts(batch["text"]), idf.value, tables)
            buckets = pa.array([own if f else None for own, f in zip(bands, filled)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], buckets], ["doc_id", "text_key", "buckets"])

    documents.mapInArrow(sign, "doc_id long, text_key long, buckets array<long>").write.parquet(f"{folder}/signed")
    signed = spark.read.parquet(f"{folder}/signed")
    _links(documents, signed, folder, idf)
    links = spark.read.parquet(f"{folder}/links")
    roots = connected_components(links).select(F.col("node").alias("text_key"), "component")
    # Texts without words stay alone: their documents are told apart by their ids.
    alone = F.xxhash64("doc_id", "text_key")
    rows = signed.select("doc_id", "text_key", F.col("buckets").isNotNull().alias("words")).join(roots, "text_key", "left")
    rows = rows.select("doc_id", "text_key", F.when(F.col("words"), F.coalesce("component", "text_key")).otherwise(alone)
                       .alias("class_key"), "words")
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    firsts = rows.groupBy("class_key", "words").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_key") == F.col("first.text_key"))
    return rows.join(firsts, ["class_key", "words"]).select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), is_first.alias("is_first"))


def _links(documents: DataFrame, signed: DataFrame, folder: str, idf) -> None:
    """Write links that join all similar texts which share a bucket, whatever its size."""
    spark = documents.sparkSession
    entries = signed.select("text_key", F.explode("buckets").alias("bucket")).distinct()
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1").select("bucket")
    entries.join(sizes, "bucket").write.parquet(f"{folder}/entries/0")
    entries = spark.read.parquet(f"{folder}/entries/0")
    wanted = entries.select("text_key").distinct()
    (documents.select("text_key", "text").join(wanted, "text_key", "left_semi")
     .groupBy("text_key").agg(F.first("text").alias("text"))
     .withColumn("size", F.octet_length("text") + TEXT_BYTES).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            found, before = rare_shingles(column_texts(batch["text"]), idf.value)
            buckets = pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(found.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch["text_key"], buckets], ["text_key", "buckets"])

    number, alike = 0, F.greatest("weighted", "plain") >= MIN_SIMILARITY
    while True:
        order = F.xxhash64("text_key", "bucket")
        sizes = entries.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
        entries.join(sizes, "bucket").write.parquet(f"{folder}/sized/{number}")
        sized = spark.read.parquet(f"{folder}/sized/{number}")
        small, large = sized.filter(F.col("n") <= SMALL_BUCKET), sized.filter(F.col("n") > SMALL_BUCKET)
        within = small.groupBy("bucket").agg(F.collect_set("text_key").alias("keys"))  # at most SMALL_BUCKET
        within = within.select("keys", F.explode("keys").alias("a")).select("a", F.explode("keys").alias("b"))
        # The text that meets most others in all its buckets leads: edited copies are closer to their origin than to each other.
        met = sized.groupBy("text_key").agg(F.sum("n").alias("met"))
        (large.join(met, "text_key").groupBy("bucket").agg(F.max_by("text_key", F.struct("met", order)).alias("leader"))
         .write.parquet(f"{folder}/leaders/{number}"))
        leaders = spark.read.parquet(f"{folder}/leaders/{number}")
        led = large.join(leaders, "bucket").filter("leader != text_key").select(
            "bucket", "text_key", F.least("leader", "text_key").alias("a"), F.greatest("leader", "text_key").alias("b"))
        pairs = within.filter("a < b").select("a", "b", F.lit(False).alias("a_leads"), F.lit(False).alias("b_leads")).union(
            led.select("a", "b", F.col("a") != F.col("text_key"), F.col("b") != F.col("text_key")))
        pairs = pairs.groupBy("a", "b").agg(F.max("a_leads").alias("a_leads"), F.max("b_leads").alias("b_leads"))
        _compared(pairs, texts, idf).write.parquet(f"{folder}/scores/{number}")
        found = spark.read.parquet(f"{folder}/scores/{number}").filter(alike)
        # Go on with the texts of large buckets that are unlike the leader.
        done = led.join(found, ["a", "b"]).select("bucket", "text_key").union(leaders.select("bucket", "leader"))
        left = large.select("text_key", "bucket").join(done.distinct(), ["bucket", "text_key"], "left_anti")
        if number == 0:
            left = texts.join(left.select("text_key").distinct(), "text_key").select("text_key", "text").mapInArrow(
                rarest, "text_key long, buckets array<long>").select("text_key", F.explode("buckets").alias("bucket"))
        number += 1
        left.write.parquet(f"{folder}/entries/{number}")
        entries = spark.read.parquet(f"{folder}/entries/{number}")
        if number > LEADERS or entries.isEmpty():
            break
    scores = spark.read.parquet(f"{folder}/scores/*")
    links = scores.filter(alike).select("a", "b").union(_links_past_leaders(scores, texts, idf))
    if not entries.isEmpty():
        links = links.union(_links_among(entries, texts, idf))
    links.write.parquet(f"{folder}/links")


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of every class, with all its columns."""
    kept = near_duplicate_classes(documents).filter("is_first").select(
        F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same = (F.col("text_key") == F.col("kept_key")) & F.col("row.doc_id").eqNullSafe(F.col("kept_id"))
    return (rows.join(kept, same).groupBy("kept_key", "kept_id").agg(F.first("row").alias("row")).select("row.*"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate classes of the ``documents`` table."""
    return near_duplicate_classes(spark.read.parquet(f"{root}/documents.parquet")).select("doc_id", "class_id", "is_first")
