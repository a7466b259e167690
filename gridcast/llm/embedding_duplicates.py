"""Near-duplicate embeddings by product quantisation.

Unit vectors are filed in inverted lists around coarse centroids, and what is
left after the centroid is coded by one small codebook per subspace. A vector
then searches its own and all other lists into which a close neighbour may have
fallen. Table lookups give its distance to every code; with the stored length
of each coding error this bounds the true distance, so no link in a searched
list is missed. Whatever is close enough is compared by exact cosine. A link that
only one of its vectors finds, as the other doesn't search its list, counts for both.

Lists lie side by side and are cut into equal blocks. A task compares one block
of lists with one block of searching vectors, so a vector is sent once to each
block however many of its lists it searches. Tasks return counts and a spanning
set of links, so a dense group of vectors costs arithmetic but no rows.

Edge cases: null, empty, zero and non-finite vectors link with nothing; vectors of
each length are searched by themselves; equal vectors are compared once and count
fully; repeated rows are separate vectors with equal ids; an empty table gives
no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.text_arrays import mixed
from gridcast.session import scratch_dir

MIN_COSINE = 0.9
#: Centroids and codebooks are fitted on at most so many vectors, chosen by a hash of their ids.
MAX_TRAINING_VECTORS = 20_000
VECTORS_PER_LIST, MIN_LISTS, MAX_LISTS = 1500, 8, 2048
SUBSPACES, CODES = 8, 64
#: A neighbour is displaced in a direction unrelated to the border between two lists, so its step across the border
#: is about distance / sqrt(dimensions); lists within so many times that are searched.
PROBE_MARGIN = 4.5
#: Vectors are sent to as many tasks as there are blocks, so blocks are as large as a task can hold.
BLOCK_VECTORS, MIN_BLOCKS = 50_000, 6

RADIUS = np.sqrt(2 - 2 * MIN_COSINE)


def _centroids(data: np.ndarray, count: int, seed: int, rounds: int = 8) -> np.ndarray:
    """k-means; empty clusters keep their place."""
    rng = np.random.Generator(np.random.PCG64(seed))
    centres = data[rng.choice(len(data), min(count, len(data)), replace=False)]
    for _ in range(rounds):
        nearest = _distances(data, centres).argmin(axis=1)
        size = np.bincount(nearest, minlength=len(centres))
        order = np.argsort(nearest, kind="stable")
        filled = size > 0
        sums = np.add.reduceat(data[order], (np.cumsum(size) - size)[filled], axis=0)
        centres[filled] = sums / size[filled][:, None]
    return centres


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of x and y."""
    return np.maximum((x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T, 0)


@dataclass
class Quantiser:
    centres: np.ndarray          # lists x D
    codebooks: list[np.ndarray]  # per subspace: codes x D/S, of residuals
    ends: np.ndarray             # share of all vectors in each list and those before it

    def _parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codebooks), axis=1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and length of the coding error of unit vectors."""
        lists = _distances(x, self.centres).argmin(axis=1)
        parts = self._parts(x - self.centres[lists])
        codes = np.stack([_distances(p, book).argmin(axis=1) for p, book in zip(parts, self.codebooks)], axis=1)
        error = sum(((p - book[c])**2).sum(axis=1) for p, book, c in zip(parts, self.codebooks, codes.T))
        return lists, codes.astype(np.uint8), np.sqrt(error)

    def probes(self, x: np.ndarray, lists: np.ndarray) -> np.ndarray:
        """Which lists each vector searches: those whose border is near, in units of a typical step (rows x lists)."""
        far = _distances(x, self.centres)
        own = far[np.arange(len(x)), lists]
        between = np.sqrt(_distances(self.centres, self.centres))[lists]
        border = (far - own[:, None]) / np.maximum(2 * between, 1e-12)
        near = border <= PROBE_MARGIN * RADIUS / np.sqrt(x.shape[1])
        near[np.arange(len(x)), lists] = True
        return near

    def blocks(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last block of each list if all lists are cut into ``count`` blocks of about equal size."""
        starts = np.concatenate(([0.0], self.ends[:-1]))
        first = np.minimum((starts * count).astype(np.int64), count - 1)
        return first, np.maximum(first, np.ceil(self.ends * count - 1e-9).astype(np.int64) - 1)

    def code_distances(self, x: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances of vectors to coded members of one list, from one lookup table per subspace."""
        total = np.zeros((len(codes), len(x)), dtype=np.float32)  # a member a row: each lookup copies a whole row
        for part, book, code in zip(self._parts(x - self.centres[number]), self.codebooks, codes.T):
            total += _distances(book, part).astype(np.float32)[code]
        return np.sqrt(total).T


def train(vectors: DataFrame, max_vectors: int = MAX_TRAINING_VECTORS) -> Quantiser:
    """Fit the lists and codebooks on a bounded sample."""
    count = vectors.count()
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(max_vectors).select("embedding").toPandas()["embedding"]
    data = _unit(sample)
    lists = int(np.clip(count // VECTORS_PER_LIST, MIN_LISTS, MAX_LISTS))
    centres = _centroids(data, lists, seed=1)
    # Along their widest direction, so that lists searched together tend to share a block.
    centres = centres[np.argsort(np.linalg.svd(centres - centres.mean(axis=0), full_matrices=False)[0][:, 0])]
    nearest = _distances(data, centres).argmin(axis=1)
    parts = np.array_split(data - centres[nearest], min(SUBSPACES, data.shape[1]), axis=1)
    ends = np.cumsum(np.bincount(nearest, minlength=len(centres))) / len(data)
    return Quantiser(centres, [_centroids(p, CODES, seed=2 + i) for i, p in enumerate(parts)], ends)


def _unit(column) -> np.ndarray:
    data = np.stack(list(column)).astype(np.float64)
    data /= np.abs(data).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return data / np.sqrt((data**2).sum(axis=1, keepdims=True))


def _usable(vector: Column) -> Column:
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def _spanning(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the matrix connects, one per row and column: each to the smallest id it reaches."""
    top = np.iinfo(np.int64).max
    right = columns.copy()
    while True:
        left = np.minimum(rows, np.where(linked, right, top).min(axis=1))
        new = np.minimum(right, np.where(linked, left[:, None], top).min(axis=0))
        if (new == right).all():
            return np.concatenate((rows, columns)), np.concatenate((left, new))
        right = new


@dataclass
class Filed:
    """Some vectors with their lists, codes, coding errors and the lists they search (vectors x lists)."""
    ids: np.ndarray
    x: np.ndarray
    copies: np.ndarray
    lists: np.ndarray
    codes: np.ndarray
    error: np.ndarray
    searched: np.ndarray

    @staticmethod
    def of(frame: pd.DataFrame, n_lists: int) -> Filed:
        codes, searched = (np.frombuffer(b"".join(frame[c]), np.uint8).reshape(len(frame), -1) for c in ("codes", "searched"))
        return Filed(frame["id"].to_numpy(), _unit(frame["embedding"]), frame["copies"].to_numpy(dtype=np.float64),
                     frame["list"].to_numpy(), codes, frame["error"].to_numpy(), np.unpackbits(searched, axis=1, count=n_lists).view(bool))

    def take(self, rows: np.ndarray) -> Filed:
        return Filed(*(getattr(self, f.name)[rows] for f in fields(self)))


def _compare(quantiser: Quantiser, number: int, members: Filed, searching: Filed) -> Iterator[pd.DataFrame]:
    """Counts (a, null, n) and spanning links (a, b, 0) between members of one list and vectors that search it."""
    for k in range(0, len(searching.ids), 256):
        part = searching.take(slice(k, k + 256))
        close = quantiser.code_distances(part.x, number, members.codes) <= RADIUS + members.error + 1e-4
        columns = np.flatnonzero(close.any(axis=0))
        near = members.take(columns)
        linked = close[:, columns] & (part.x @ near.x.T >= MIN_COSINE) & (part.ids[:, None] != near.ids)
        rows = np.flatnonzero(linked.any(axis=1))
        if len(rows):
            linked, part = linked[rows], part.take(rows)
            yield pd.DataFrame({"a": part.ids, "b": None, "n": (linked @ near.copies).astype(np.int64)})
            one_sided = linked & ~near.searched[:, part.lists].T
            if one_sided.any():
                back = (part.copies @ one_sided).astype(np.int64)
                yield pd.DataFrame({"a": near.ids, "b": None, "n": back})[back > 0]
            a, b = _spanning(linked, part.ids, near.ids)
            yield pd.DataFrame({"a": a, "b": b, "n": 0})[a != b]


def link_embeddings(embeddings: DataFrame) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept."""
    spark = embeddings.sparkSession
    folder = scratch_dir(spark, "embeddings")
    rows = embeddings.select("vec_id", "embedding")
    # Equal vectors are one; -0.0 and 0.0 count as equal in grouping.
    rows = rows.select("vec_id", F.when(_usable(F.col("embedding")), F.col("embedding")).alias("embedding"))
    distinct = (rows.filter("embedding is not null and vec_id is not null").groupBy("embedding")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    distinct.write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    # A repeated id may belong to several vectors; its smallest serves as the name of one of them only.
    found, size = spark.createDataFrame([], "a long, b long, n long"), F.size("embedding")
    for row in distinct.select(size.alias("n")).distinct().orderBy("n").collect():  # as many as there are embedding models
        found = found.union(_found(distinct.filter(size == row.n), f"{folder}/{row.n}"))
    counts = found.filter("b is null").groupBy("a").agg(F.sum("n").alias("links"))
    parts = connected_components(found.filter("b is not null").select("a", "b"))
    named = (distinct.join(counts, F.col("id") == F.col("a"), "left").join(parts, F.col("id") == F.col("node"), "left")
             .select(F.col("embedding").alias("vector"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n"),
                     F.coalesce("component", "id").alias("component")))
    out = rows.join(named, F.col("embedding") == F.col("vector"), "left")
    return out.select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long")
                      .alias("n_links"), F.when(F.col("vec_id").isNotNull(), F.coalesce("component", "vec_id"))
                      .alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _found(distinct: DataFrame, folder: str) -> DataFrame:
    """Counts and spanning links of all vectors, see ``_compare``."""
    spark = distinct.sparkSession
    shared = spark.sparkContext.broadcast(train(distinct))
    count = max(MIN_BLOCKS, -(-distinct.count() // BLOCK_VECTORS))

    def file(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        quantiser = shared.value
        first, last = quantiser.blocks(count)
        held = (np.arange(count) >= first[:, None]) & (np.arange(count) <= last[:, None])  # lists x blocks
        for frame in frames:
            x = _unit(frame["embedding"]) if len(frame) else np.zeros((0, quantiser.centres.shape[1]))
            lists, codes, error = quantiser.encode(x)
            near, lot = quantiser.probes(x, lists), mixed(frame["id"].to_numpy().astype(np.uint64))
            block = first[lists] + (lot % (last - first + 1)[lists].astype(np.uint64)).astype(np.int64)
            yield frame.assign(list=lists, codes=[c.tobytes() for c in codes], error=error, block=block,
                               searched=[r.tobytes() for r in np.packbits(near, axis=1)],
                               targets=[np.flatnonzero(r) for r in near.astype(np.float32) @ held.astype(np.float32)])

    schema = ("embedding array<float>, id long, copies long, list int, codes binary, error double, block int, "
              "searched binary, targets array<int>")
    distinct.mapInPandas(file, schema).write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")
    columns = ["embedding", "id", "copies", "list", "codes", "error", "searched"]
    members = filed.select(*columns, "block", F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("search"))
    searching = filed.select(*[F.col(c).alias(c) for c in columns], F.explode("targets").alias("block"),
                             F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias("search"))

    def compare(members: pd.DataFrame, searching: pd.DataFrame) -> pd.DataFrame:
        parts = []
        if len(members) and len(searching):
            own, others = (Filed.of(side, len(shared.value.centres)) for side in (members, searching))
            for number in np.unique(own.lists):
                parts += _compare(shared.value, number, own.take(own.lists == number), others.take(others.searched[:, number]))
        return pd.concat([p.astype({"b": "Int64"}) for p in parts]) if parts else pd.DataFrame(
            {"a": [], "b": [], "n": []}, dtype="int64")

    found = members.groupBy("block", "search").cogroup(searching.groupBy("block", "search")).applyInPandas(
        compare, "a long, b long, n long")
    found.write.parquet(f"{folder}/found")
    return spark.read.parquet(f"{folder}/found")


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of the ``embeddings`` table."""
    return link_embeddings(spark.read.parquet(f"{root}/embeddings.parquet"))
