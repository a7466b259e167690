"""Benchmark decontamination: training texts that contain passages of test items.

The word windows of all items form a hash set that every task gets as the
build side of a join. Each text is cut into the same windows, which meet the
set by their words, so a hit is exact. The hits of a text are combined in the
task that read it; only one small row per text is shuffled.

Edge cases: a null or wordless text has no words and is never contaminated;
a null or wordless item has no windows; items without an id mark words but are
not listed; repeated rows give repeated results; empty tables give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW_WORDS = 10
# Above this many distinct windows (some 100 bytes each) the set is shuffled instead of broadcast.
MAX_BROADCAST_WINDOWS = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Words of ASCII letters and digits and all non-ASCII characters; only A to Z are lower-cased."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")


def _windows(words: str, length: int) -> Column:
    """Every run of ``length`` consecutive words of the array column, with the index of its first word."""
    def window(i):
        run = [F.get(F.col(words), i + k) for k in range(length)]
        return F.struct(i.alias("start"), F.concat_ws(" ", *run).alias("window"))

    starts = F.when(F.size(words) >= length, F.sequence(F.lit(0), F.size(words) - length))
    return F.coalesce(F.transform(starts, window), F.array().cast("array<struct<start:int,window:string>>"))


def benchmark_windows(benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the items: window, its number of words, and the ids of the items that hold it."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("words"))
    short = F.array(F.struct(F.lit(0).alias("start"), F.array_join("words", " ").alias("window")))
    runs = (items.filter(F.size("words") > 0)
            .select("item_id", F.least(F.size("words"), F.lit(length)).alias("length"),
                    F.explode(F.when(F.size("words") < length, short).otherwise(_windows("words", length))).alias("run")))
    return (runs.groupBy(F.col("run.window").alias("window"))
            .agg(F.first("length").alias("length"), F.collect_set("item_id").alias("item_ids")))


def find_contamination(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: word count, words inside occurrences of item windows, and the items found."""
    windows = benchmark_windows(benchmark, length)
    sizes = {r["length"]: r["n"] for r in windows.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if sum(sizes.values()) <= MAX_BROADCAST_WINDOWS:
        windows = F.broadcast(windows)
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), normal_words(F.col("text")).alias("words"))
    # The first entry stands for the text itself; its key starts with a blank, as no window does.
    whole = F.array(F.struct(F.lit(-1).alias("start"),
                             F.concat(F.lit(" "), F.col("text_key").cast("string")).alias("window")))
    runs = texts.select("doc_id", "text_key", F.size("words").cast("long").alias("n_words"),
                        F.explode(F.concat(whole, *[_windows("words", n) for n in sorted(sizes)])).alias("run"))
    found = (runs.select("doc_id", "text_key", "n_words", "run.start", "run.window").join(windows, "window", "left")
             .filter((F.col("start") < 0) | F.col("length").isNotNull()))
    hit = F.when(F.col("start") >= 0, F.struct("start", (F.col("start") + F.col("length")).alias("stop"), "item_ids"))
    per_text = found.groupBy("doc_id", "text_key", "n_words").agg(
        F.count(F.when(F.col("start") < 0, 1)).cast("int").alias("copies"), F.collect_list(hit).alias("hits"))

    def cover(state, h):
        new = F.greatest(h["stop"] - F.greatest(h["start"], state["stop"]), F.lit(0))
        return F.struct((state["n"] + new).alias("n"), F.greatest(state["stop"], h["stop"]).alias("stop"))

    n_hit = F.aggregate(F.array_sort("hits"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("stop")), cover,
                        lambda s: s["n"].cast("long"))
    items = F.array_sort(F.array_distinct(F.flatten("hits.item_ids")))
    per_text = per_text.select("doc_id", "text_key", "n_words", n_hit.alias("n_hit"), items.alias("items"),
                               F.explode(F.array_repeat(F.lit(0), F.col("copies"))).alias("copy"))
    return per_text.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                           F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                           (F.col("n_hit") > 0).alias("contaminated"), "items", "text_key")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    found = (find_contamination(documents, benchmark, length).filter("contaminated")
             .select(F.col("doc_id").alias("found_id"), "text_key").distinct())
    rows = documents.select(F.struct("*").alias("row"))
    same = F.col("row.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("row.text") == F.col("text_key"))
    return rows.join(found, same, "left_anti").select("row.*")


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the ``benchmark`` items in every text of ``documents``."""
    documents, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return find_contamination(documents, benchmark).drop("items", "text_key")
