"""Mix document sources to target weights.

Source weights are token shares raised to an exponent and normalised: 1 keeps
the shares, 0 makes all sources equal. The exponent is bisected until the mix
reaches a target entropy, or lower where a source would otherwise repeat too
often. A token budget then becomes whole passes over each source plus part of
one more. Documents lie in hashed blocks; every pass visits the blocks, and the
documents within a block, in an order of its own. The last pass stops where the
budget of its source ends.

Only a small table of block totals is ranked per source, and documents are
ranked only within the one block per source in which the budget ends, so a
source with most of the rows is never handled by one task.

Edge cases: null sources form a source of their own; null, empty and blank
texts have no tokens and ride along with their block; a source without any
tokens gets no weight; repeated rows are separate documents that travel
together; an empty table gives an empty mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.session import scratch_dir

# Share of the largest possible entropy (all sources equal) that the mix should reach.
ENTROPY_SHARE = 0.98
# No source is seen more often than this.
MAX_PASSES = 4.0
BLOCK_DOCUMENTS = 2_000
SEED = 17
# Each bisection round evaluates this many exponents in one aggregate, halving the interval six times.
_STEPS = 64
_ROUNDS = 5


def n_tokens(text: Column) -> Column:
    """Number of blank-separated tokens."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+", -1), "")).cast("long")


def mixing_exponent(sources: DataFrame, entropy_share: float, max_passes: float) -> float:
    """The largest exponent whose mix has the target entropy and repeats no source too often.

    ``sources`` has a column ``tokens``; the budget is all tokens. Entropy falls
    as the exponent grows, and so does the number of passes over the smallest
    source; where both limits cannot be met, the one on passes counts.
    """
    total, n, least = sources.agg(F.sum("tokens"), F.count("*"), F.min("tokens")).first()
    if not n or n == 1:
        return 1.0
    share = F.col("tokens") / F.lit(float(total))

    def narrowed(low: float, high: float, fits) -> tuple[float, float]:
        """The step of the interval where ``fits`` (true for small exponents only) turns false."""
        grid = [low + (high - low) * k / _STEPS for k in range(_STEPS + 1)]
        rows = (sources.select(share.alias("p"), F.explode(F.array(*map(F.lit, grid))).alias("a"))
                .groupBy("a").agg(F.sum(F.pow("p", "a")).alias("z"), F.sum(F.pow("p", "a") * F.log("p")).alias("s")).collect())
        good = [r["a"] for r in rows if fits(r["a"], r["z"], r["s"])]
        low = max(good, default=low)
        return low, min([a for a in grid if a > low], default=low)

    def entropy(a, z, s):
        return math.log(z) - a * s / z >= entropy_share * math.log(n)

    def repeats(a, z, s):
        return (least / total) ** (a - 1) / z > max_passes

    def bisected(fits) -> tuple[float, float]:
        low, high = 0.0, 1.0
        for _ in range(_ROUNDS):
            low, high = narrowed(low, high, fits)
        return low, high

    return max(bisected(entropy)[0], bisected(repeats)[1] if max_passes * least * n < total else 0.0)


def plan_mix(documents: DataFrame, entropy_share: float = ENTROPY_SHARE, max_passes: float = MAX_PASSES,
             seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """The budget as a table of blocks, and the documents' places (doc_id, source, block, place, n_tokens).

    The block table has the number of whole passes and the places that a further,
    partial pass still takes (``place <= last_place``).
    """
    spark = documents.sparkSession
    folder = scratch_dir(spark, "mixing")
    placed = documents.select("doc_id", "source", n_tokens(F.col("text")).alias("n_tokens"), place(seed).alias("place"))
    placed.write.parquet(f"{folder}/documents")
    placed = spark.read.parquet(f"{folder}/documents")
    n_blocks = max(1, math.ceil(placed.count() / BLOCK_DOCUMENTS))
    placed = placed.withColumn("block", block(n_blocks))

    blocks = placed.groupBy("source", "block").agg(F.sum("n_tokens").alias("tokens"))
    blocks.write.parquet(f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    sources = blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).filter("tokens > 0")
    exponent = mixing_exponent(sources, entropy_share, max_passes)
    total, norm = sources.agg(F.sum("tokens"), F.sum(F.pow("tokens", F.lit(exponent)))).first()
    quota = sources.select(F.col("source").alias("quota_source"), F.col("tokens").alias("source_tokens"),
                           (F.pow("tokens", F.lit(exponent)) / F.lit(norm or 1.0) * F.lit(float(total or 0))).alias("quota"))
    passes = F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    ordered = Window.partitionBy("source").orderBy(F.xxhash64("block", "passes", F.lit(seed)), "block")
    before = F.coalesce(F.sum("tokens").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.col("quota") - F.col("passes") * F.col("source_tokens") - F.col("before")
    blocks = (blocks.join(quota, F.col("source").eqNullSafe(F.col("quota_source")))
              .withColumn("passes", passes).withColumn("before", before).withColumn("rest", rest))
    # Blocks before the end of the budget are taken whole, later ones not at all; one is taken in part.
    whole, none = F.lit(2**63 - 1), F.lit(-(2**63))
    blocks = blocks.select("source", "block", "passes", "rest", "source_tokens", "quota",
                           ((F.col("rest") > 0) & (F.col("rest") < F.col("tokens"))).alias("partial"),
                           F.when(F.col("rest") >= F.col("tokens"), whole).otherwise(none).alias("last_place"))
    blocks.write.parquet(f"{folder}/plan")
    blocks = spark.read.parquet(f"{folder}/plan")
    partial = blocks.filter("partial").select(F.col("source").alias("s"), F.col("block").alias("b"), "rest")
    inside = placed.join(F.broadcast(partial) if partial.count() <= 100_000 else partial,
                         F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b")))
    upto = Window.partitionBy("s", "b").orderBy("place")  # documents with one place are taken together
    cut = (inside.withColumn("upto", F.sum("n_tokens").over(upto)).filter("upto <= rest")
           .groupBy("s", "b").agg(F.max("place").alias("cut")))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))
    blocks.join(cut, same, "left").select(
        "source", "block", "passes", "source_tokens", "quota", F.coalesce("cut", "last_place").alias("last_place")
    ).write.parquet(f"{folder}/mix")
    return spark.read.parquet(f"{folder}/mix"), placed


def place(seed: int = SEED, row: str = "") -> Column:
    """A document's place in the order of its block, from its id alone."""
    return F.xxhash64(F.col(f"{row}doc_id"), F.lit(seed))


def block(n_blocks: int, place_column: str = "place") -> Column:
    return F.pmod(F.xxhash64(place_column), F.lit(n_blocks)).cast("int")


def _taken(rows: DataFrame, mix: DataFrame) -> DataFrame:
    """Each document once per pass that takes it, with the pass and its position key within it."""
    mix = mix.select(F.col("source").alias("mix_source"), F.col("block").alias("mix_block"), "passes", "last_place")
    same = F.col("source").eqNullSafe(F.col("mix_source")) & (F.col("block") == F.col("mix_block"))
    times = F.col("passes") + F.when(F.col("place") <= F.col("last_place"), 1).otherwise(0)
    return (rows.join(mix, same).withColumn("times", times).filter("times > 0")
            .withColumn("pass", F.explode(F.sequence(F.lit(1), "times"))))


def mix_documents(documents: DataFrame, entropy_share: float = ENTROPY_SHARE, max_passes: float = MAX_PASSES,
                  seed: int = SEED) -> DataFrame:
    """The mix as a reading list: doc_id, source, pass, block, position, n_tokens and the source's target weight.

    Reading by (pass, block_order, position) gives every pass a block order and a document order of its own.
    """
    mix, placed = plan_mix(documents, entropy_share, max_passes, seed)
    total = mix.select("source", "quota").distinct().agg(F.sum("quota")).first()[0]
    weights = mix.select(F.col("source").alias("w_source"), (F.col("quota") / F.lit(total or 1.0)).alias("weight")).distinct()
    taken = _taken(placed, mix).join(weights, F.col("source").eqNullSafe(F.col("w_source")))
    return taken.select("doc_id", "source", "pass", "block",
                        F.xxhash64("block", F.col("pass") - 1, F.lit(seed)).alias("block_order"),
                        F.xxhash64("place", "pass").alias("position"), "n_tokens", "weight")


def mixed_documents(documents: DataFrame, entropy_share: float = ENTROPY_SHARE, max_passes: float = MAX_PASSES,
                    seed: int = SEED) -> DataFrame:
    """The mix as documents: all their columns, once for each pass that takes them, after ``mix_pass``.

    A column of that name in ``documents``, from an earlier mix, gives way to the new one.
    """
    mix, placed = plan_mix(documents, entropy_share, max_passes, seed)
    n_blocks = max(1, math.ceil(placed.count() / BLOCK_DOCUMENTS))
    rows = documents.select(F.struct("*").alias("row"))
    rows = rows.select("row", F.col("row.source").alias("source"), place(seed, "row.").alias("place"))
    return _taken(rows.withColumn("block", block(n_blocks)), mix).select(
        F.col("pass").alias("mix_pass"), *[F.col("row")[c].alias(c) for c in documents.columns if c.lower() != "mix_pass"])


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The reading list that mixes the sources of the ``documents`` table."""
    return mix_documents(spark.read.parquet(f"{root}/documents.parquet"))
