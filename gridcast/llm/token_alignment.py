"""How the tokens of two tokenizers lie on each other in the same texts.

Tokens are rows of a matrix with a column for each byte of the text, a one where
the token covers the byte. The product of one tokenizer's matrix with the other's
transposed links every two tokens that overlap and counts their common bytes.
Where tokens of both end, the text is cut into groups; the product of the two
matrices of tokens and groups links the tokens that share one.

How many documents link two ids is counted over the whole corpus. Documents are
taken in chunks, and a chunk's pairs of ids are shuffled once each however often
they occur. The counts return to the chunk in the same way. Links of single
documents never leave their chunk, which is stored in the shared scratch folder.

Edge cases: a text that is null or empty, or that one of the tokenizers changes
(the sentence pieces of some characters are those of others), has no tokens: its
numbers are 0 and its groups ''; special strings are ordinary text; rows
without an id and repeated rows are kept and counted; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridcast.llm.sparse_rows import SparseRows, multiply, product_sizes
from gridcast.llm.text_arrays import text_chunks
from gridcast.session import scratch_dir

#: Texts aligned at once, and texts whose pairs of ids are counted before they are shuffled.
ALIGNED_BYTES = 1_000_000
CHUNK_BYTES = 8_000_000
#: A chunk is one large row. Files are written and read a row group at a time, so a group is closed after a few chunks
#: instead of the usual hundred rows at least.
FEW_CHUNKS = {"parquet.block.size": 16_000_000, "parquet.page.size.row.check.min": 1, "parquet.block.size.row.check.min": 1}

#: How byte-level vocabularies split texts before merging.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CHUNKS = ("chunk long, doc_ids array<long>, n_a array<int>, n_b array<int>, n_groups array<int>, n_links array<int>, "
          "n_group_links array<long>, groups array<string>, pair_ends array<int>, pair_index array<int>, times array<int>, "
          "pairs array<long>, documents array<int>")
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string, "
           "n_group_links long")
LINKS = "doc_id long, links array<struct<a_token: int, a_id: int, b_token: int, b_id: int, bytes: int>>"


def _byte_level_values() -> dict[str, int]:
    """The byte for each character of a byte-level vocabulary: printable ones stand for themselves, others follow from 256."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenizerPair:
    """A byte-level BPE (A) and a sentence-piece model (B), with the bytes of all their tokens."""

    def __init__(self, definition: str, model: bytes):
        own, values = json.loads(definition)["model"], _byte_level_values()
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(values[c] for c in token): i for token, i in own["vocab"].items() if token not in special}
        merged = ["".join(m) if isinstance(m, list) else m.replace(" ", "") for m in own["merges"]]
        order = [own["vocab"][m] for m in merged]
        if order != sorted(order):
            raise ValueError("the vocabulary doesn't number its tokens in the order of their merges")
        self.a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i in range(len(self.b)) for piece in [self.b.id_to_piece(i)]]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Ids as text with what may follow them, for listing groups: A ids, then B ids.
        self.labels = [f"{i}{mark}".encode() for n in (len(self.a_bytes), len(self.b_bytes)) for mark in (",", "|", ";")
                       for i in range(n)]

    def encode(self, texts: list[str | None]) -> list[tuple[list[int], list[int]]]:
        """Ids of A and B for each text; none where the bytes of the tokens aren't those of the text after a space."""
        out = []
        for text, b in zip(texts, self.b.encode([t or "" for t in texts], num_threads=1)):
            whole = f" {text}".encode() if text else None
            a = self.a.encode_ordinary(f" {text}") if text else []
            same = whole and all(b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((self.a_bytes, a), (self.b_bytes, b)))
            out.append((a, b) if same else ([], []))
        return out


@lru_cache(maxsize=1)
def _tokenizers(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


@dataclass
class Alignment:
    """Tokens of some texts in a row. ``a_text`` and ``b_text`` number each token's text, ``a_group`` and ``b_group`` its
    group; ``a_link``, ``b_link`` and ``common_bytes`` are the pairs of tokens that overlap."""
    a: np.ndarray
    b: np.ndarray
    a_text: np.ndarray
    b_text: np.ndarray
    a_group: np.ndarray
    b_group: np.ndarray
    a_link: np.ndarray
    b_link: np.ndarray
    common_bytes: np.ndarray

    def group_rows(self) -> tuple[SparseRows, SparseRows]:
        """The tokens of A and of B by the group that holds them."""
        n = int(self.a_group[-1]) + 1 if len(self.a) else 0
        return tuple(SparseRows(np.arange(len(g) + 1), g, n) for g in (self.a_group, self.b_group))

    def shared_groups(self) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of tokens in one group."""
        a, b = self.group_rows()
        return multiply(a, b.transposed())[:2]

    def shared_group_counts(self) -> np.ndarray:
        """For each token of A, the number of B's tokens in its group."""
        a, b = self.group_rows()
        return product_sizes(a, b.transposed())


def align(tokenizers: TokenizerPair, encoded: list[tuple[list[int], list[int]]]) -> Alignment:
    """Lay both kinds of tokens of each text over its bytes."""
    a, b = (np.array([i for ids in side for i in ids], dtype=np.int64) for side in zip(*encoded))
    a_text, b_text = (np.repeat(np.arange(len(encoded)), [len(ids) for ids in side]) for side in zip(*encoded))
    a_ends, b_ends = np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b])
    size = int(a_ends[-1]) if len(a) else 0
    covers = [SparseRows(np.concatenate(([0], ends)), np.arange(size), size) for ends in (a_ends, b_ends)]
    links = multiply(covers[0], covers[1].transposed())
    both_end = np.zeros(size + 1, dtype=np.int64)
    both_end[a_ends] += 1
    both_end[b_ends] += 1
    groups_before = np.cumsum(both_end == 2)
    return Alignment(a, b, a_text, b_text, groups_before[a_ends - 1], groups_before[b_ends - 1], *links)


def listed_groups(tokenizers: TokenizerPair, found: Alignment, n_texts: int) -> list[bytes]:
    """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
    n_a, n_b = len(tokenizers.a_bytes), len(tokenizers.b_bytes)
    a_last, b_last = (np.diff(g, append=-1) != 0 for g in (found.a_group, found.b_group))
    labels = np.concatenate([found.a + n_a * a_last, 3 * n_a + found.b + 2 * n_b * b_last])
    order = np.argsort(np.concatenate([2 * found.a_group, 2 * found.b_group + 1]), kind="stable")
    labels, ends = labels[order].tolist(), np.cumsum(np.bincount(found.a_text, minlength=n_texts) + np.bincount(found.b_text, minlength=n_texts))
    return [b"".join(map(tokenizers.labels.__getitem__, labels[start:end]))[:-1] for start, end in zip([0, *ends[:-1]], ends)]


class _Chunk:
    """Aligned documents, and how many of them link each pair of ids."""

    def __init__(self, number: int):
        self.number, self.bytes, self.columns, self.pairs, self.owners, self.n = number, 0, [], [], [], 0

    def add(self, tokenizers: TokenizerPair, part: pa.RecordBatch) -> None:
        found = align(tokenizers, tokenizers.encode(part["text"].to_pylist()))
        n, linked = len(part), found.a_text[found.a_link]
        groups = [hashlib.sha256(g).hexdigest() if g else "" for g in listed_groups(tokenizers, found, n)]
        group_ends = found.a_text[np.diff(found.a_group, append=-1) != 0]
        group_links = np.bincount(found.a_text, found.shared_group_counts(), n).astype(np.int64)
        counts = [np.bincount(where, minlength=n) for where in (found.a_text, found.b_text, group_ends, linked)]
        self.columns.append([part["doc_id"].to_pylist(), *counts, group_links, groups])
        self.pairs.append(found.a[found.a_link] * len(tokenizers.b_bytes) + found.b[found.b_link])
        self.owners.append(linked + self.n)
        self.n, self.bytes = self.n + n, self.bytes + part["text"].nbytes

    def row(self) -> pa.RecordBatch:
        columns = [[v for part in column for v in part] for column in zip(*self.columns)]
        pairs, index = np.unique(np.concatenate(self.pairs), return_inverse=True)
        by_owner, times = np.unique(np.concatenate(self.owners) * max(1, len(pairs)) + index, return_counts=True)
        owner, index = by_owner // max(1, len(pairs)), by_owner % max(1, len(pairs))
        ends = np.cumsum(np.bincount(owner, minlength=self.n))
        columns += [ends, index, times, pairs, np.bincount(index, minlength=len(pairs))]
        types = [pa.int64(), *[pa.int32()] * 4, pa.int64(), pa.string(), *[pa.int32()] * 3, pa.int64(), pa.int32()]
        return pa.record_batch([pa.array([self.number]), *[pa.array([c], pa.list_(t)) for c, t in zip(columns, types)]],
                               [f.split()[0] for f in CHUNKS.split(", ")])


def aligned_documents(docs: DataFrame, a_file: str, b_file: str, folder: str) -> DataFrame:
    """Numbers of tokens, groups and links for every document, with the corpus-wide counts of its links' pairs of ids.

    ``a_file`` is the JSON file of a byte-level BPE, ``b_file`` a sentence-piece model. Intermediate tables are written
    below ``folder``.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        files = a.read(), b.read()
    spark, n_b = docs.sparkSession, sentencepiece.SentencePieceProcessor(model_proto=files[1]).get_piece_size()

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, first, made, chunk = _tokenizers(*files), TaskContext.get().partitionId() << 32, 0, None
        for part in text_chunks(batches, chunk_bytes=ALIGNED_BYTES):
            chunk = chunk or _Chunk(first + made)
            chunk.add(tokenizers, part)
            if chunk.bytes >= CHUNK_BYTES:
                yield chunk.row()
                made, chunk = made + 1, None
        if chunk:
            yield chunk.row()

    def finish(stored: pa.Table, counts: pa.Table) -> pa.Table:
        """Look up the counts of one chunk's pairs."""
        own = {name: stored[name].combine_chunks().flatten() for name in stored.schema.names if name != "chunk"}
        ends, index, times = (np.asarray(own[c]).astype(np.int64) for c in ("pair_ends", "pair_index", "times"))
        place = np.asarray(counts["place"])
        n, best = (np.zeros(len(place), dtype=np.int64) for _ in range(2))
        n[place], best[place] = counts["n"], counts["best"]
        sums = [np.concatenate(([0], np.cumsum(times * of[index]))) for of in (best, n)]
        totals = [np.diff(s[ends], prepend=0) for s in sums]
        columns = [own[c].cast(pa.int64()) for c in ("doc_ids", "n_a", "n_b", "n_groups", "n_links")]
        return pa.table([*columns, *map(pa.array, totals), own["groups"], own["n_group_links"]],
                        [f.split()[0] for f in ALIGNED.split(", ")])

    docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(chunks, CHUNKS).write.options(
        **FEW_CHUNKS).parquet(f"{folder}/chunks")
    stored = spark.read.parquet(f"{folder}/chunks")
    pairs = stored.select("chunk", F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "p")).select(
        "chunk", "place", F.col("p.pairs").alias("pair"), F.col("p.documents").alias("documents"))
    counts = pairs.groupBy("pair").agg(F.sum("documents").alias("n"))
    # An A id has at most as many partners as B has ids.
    highest = F.max("n").over(Window.partitionBy(F.floor(F.col("pair") / n_b)))
    counts = counts.select("pair", "n", (F.col("n") == highest).cast("int").alias("best"))
    counted = pairs.select("chunk", "place", "pair").join(counts, "pair").select(F.col("chunk").alias("chunk"), "place", "n", "best")
    return stored.drop("pairs", "documents").groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(finish, ALIGNED)


def token_links(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """Every document's overlapping tokens: their places in the document, ids and number of common bytes."""
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        files = a.read(), b.read()

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(*files)
        for part in text_chunks(batches, chunk_bytes=ALIGNED_BYTES):
            found = align(tokenizers, tokenizers.encode(part["text"].to_pylist()))
            a_before, b_before = (np.searchsorted(t, np.arange(len(part))) for t in (found.a_text, found.b_text))
            text = found.a_text[found.a_link]
            columns = (found.a_link - a_before[text], found.a[found.a_link], found.b_link - b_before[text], found.b[found.b_link],
                       found.common_bytes)
            rows = pa.StructArray.from_arrays([pa.array(c, pa.int32()) for c in columns], ["a_token", "a_id", "b_token", "b_id", "bytes"])
            ends = np.cumsum(np.bincount(text, minlength=len(part)))
            yield pa.record_batch([part["doc_id"], pa.ListArray.from_arrays(pa.array([0, *ends], pa.int32()), rows)], ["doc_id", "links"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(links, LINKS)


def document_alignment(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align the two tokenizers over all ``documents``."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizer_dir, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return aligned_documents(spark.read.parquet(f"{root}/documents.parquet"), *files, scratch_dir(spark, "token-alignment"))
