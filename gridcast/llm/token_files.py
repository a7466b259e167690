"""Token ids of a corpus in compact binary files, in the order of document ids.

A text is encoded once and its ids are stored. Their counts over the whole
corpus, as many as the vocabulary has entries, give one Huffman code for all
files. Then the ids, not the texts, are sorted into ranges of document ids, and
each range becomes a file: the code lengths, followed by blocks that can each be
read without the others. A block lists the documents in it with their numbers
of ids, the checkpoints and the packed ids; a long document runs through several
blocks. Files are written under a temporary name and renamed when complete, and
readers open only what the manifest lists, so a task may run again at any time.

Edge cases: a null text is empty and has the end id only; documents without an
id come first and keep none (the smallest 64-bit number stands for it in the
files); repeated rows are all kept; an empty table gives an empty manifest.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridcast.llm.huffman import Codec, code_lengths
from gridcast.llm.shared_files import open_folder
from gridcast.llm.text_arrays import text_chunks
from gridcast.session import scratch_dir

END_ID = 2
FILE_TOKENS = 8_000_000
BLOCK_TOKENS = 250_000
BATCH_BYTES = 16_000_000
#: Distinct words whose ids a worker remembers, about 200 bytes each.
REMEMBERED_WORDS = 1_000_000
NO_ID = -(2**63)

MAGIC = b"TOKENIDS"
FILE_HEAD = struct.Struct("<8sI")
#: Pieces of documents, ids, bytes of the compressed lists, bytes of packed ids, checksum of both.
BLOCK_HEAD = struct.Struct("<IIIII")
PIECE = np.dtype([("doc_id", "<i8"), ("tokens", "<u4"), ("ends", "u1")])
MANIFEST = "shard int, file string, documents long, tokens long, bytes long"
DOCUMENTS = "doc_id long, start long, ids binary"


class WordEncoder:
    """Ids of texts, word by word, for tokenizers that ignore case and join nothing across white space or between letters
    and other characters (contractions and special strings apart)."""

    #: Words of Latin characters that change in no way but case, and their runs of letters and of others.
    plain = regex.compile(r"[!-&(-;=-\u012f\u0131-\u024f]+")
    runs = regex.compile(r"\p{L}+|\P{L}+")

    def __init__(self, definition: str, id_type: str):
        self.tokenizer, self.id_type, self.known = Tokenizer.from_str(definition), id_type, {"": b""}

    def _learn(self, words: list[str]) -> None:
        """Encode words that weren't seen before, each run in them once."""
        parts = [self.runs.findall(word.lower()) if self.plain.fullmatch(word) else [word] for word in words]
        new = list({part for own in parts for part in own} - self.known.keys())
        ids = [code.ids for code in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        data, ends = np.array(list(chain.from_iterable(ids)), dtype=self.id_type), np.cumsum([len(own) for own in ids])
        data, ends = data.tobytes(), (ends * data.itemsize).tolist()
        self.known.update(zip(new, (data[start:end] for start, end in zip([0, *ends], ends))))
        for word, own in zip(words, parts):
            self.known[word] = b"".join(map(self.known.__getitem__, own))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's end."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        found = words.flatten().dictionary_encode()
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {"": b""}
        distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
        codes = list(map(self.known.get, distinct))
        new = [i for i, code in enumerate(codes) if code is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            codes[i] = self.known[distinct[i]]
        sizes = np.fromiter(map(len, codes), dtype=np.int64, count=len(codes)) // np.dtype(self.id_type).itemsize
        ids, firsts, index = np.frombuffer(b"".join(codes), self.id_type), np.cumsum(sizes) - sizes, np.asarray(found.indices)
        ends = np.cumsum(sizes[index])
        taken = np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[index] - ends + sizes[index], sizes[index])
        last_words = np.cumsum(np.asarray(pc.list_value_length(words)))
        return ids[taken], np.concatenate(([0], ends))[last_words]


class TextEncoder:
    """Ids of whole texts, for any tokenizer."""

    def __init__(self, definition: str, id_type: str):
        self.tokenizer, self.id_type = Tokenizer.from_str(definition), id_type

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [code.ids for code in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
        return np.array(list(chain.from_iterable(ids)), dtype=self.id_type), np.cumsum([len(own) for own in ids])


@lru_cache(maxsize=2)
def _encoder(kind: type, definition: str, id_type: str) -> WordEncoder | TextEncoder:
    """One encoder per worker, so that what it remembers lasts for all its tasks."""
    return kind(definition, id_type)


def encoded_documents(docs: DataFrame, tokenizer: Tokenizer, id_type: str, end_id: int = END_ID,
                      by_word: bool = False) -> DataFrame:
    """The ids of every whole text, then ``end_id``, as bytes of numbers of ``id_type``."""
    definition, kind = tokenizer.to_str(), WordEncoder if by_word else TextEncoder

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task for every core
        encoder = _encoder(kind, definition, id_type)
        for chunk in text_chunks(batches, chunk_bytes=4_000_000):
            ids, ends = encoder.encode(pc.fill_null(chunk["text"], ""))
            ids = np.insert(ids, ends, end_id)
            offsets = np.concatenate(([0], ends + np.arange(1, len(ends) + 1))) * ids.itemsize
            column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
            yield pa.record_batch([chunk["doc_id"], column.cast(pa.binary())], ["doc_id", "ids"])

    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        encode, "doc_id long, ids binary")


def id_counts(encoded: DataFrame, id_type: str, size: int) -> np.ndarray:
    """How often each of the ``size`` ids occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                found, times = np.unique(np.frombuffer(ids.as_buffer(), dtype=id_type), return_counts=True)
                total[found] += times
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found), pa.array(total[found])], ["id", "n"])

    counts = np.zeros(size, dtype=np.int64)
    for row in encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row.id] = row.n
    return counts


class _Writer:
    """One file of packed ids under a temporary name until it is complete."""

    def __init__(self, folder: str, shard: int, lengths: np.ndarray, codec: Codec):
        self.fs, self.folder = open_folder(folder)
        self.shard, self.name, self.codec = shard, f"ids-{shard:07d}.bin", codec
        self.temporary = f"{self.folder}/.{self.name}.{uuid.uuid4().hex}.tmp"
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        packed = zlib.compress(lengths.tobytes())
        self.out.write(FILE_HEAD.pack(MAGIC, len(packed)) + packed)
        self.bytes, self.documents, self.tokens = FILE_HEAD.size + len(packed), 0, 0
        self.pieces, self.ids, self.free = [], [], BLOCK_TOKENS

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self.documents, self.tokens = self.documents + 1, self.tokens + len(ids)
        while len(ids):
            part, ids = ids[:self.free], ids[self.free:]
            self.pieces.append((doc_id, len(part), not len(ids)))
            self.ids.append(part)
            self.free -= len(part)
            if not self.free:
                self._end_block()

    def _end_block(self) -> None:
        ids = np.concatenate(self.ids)
        data, checkpoints = self.codec.pack(ids)
        steps = np.diff(checkpoints, prepend=0).astype("<u4")
        lists = zlib.compress(np.array(self.pieces, dtype=PIECE).tobytes() + steps.tobytes(), 1)
        self.out.write(BLOCK_HEAD.pack(len(self.pieces), len(ids), len(lists), len(data), zlib.crc32(data, zlib.crc32(lists))))
        self.out.write(lists)
        self.out.write(data)
        self.bytes += BLOCK_HEAD.size + len(lists) + len(data)
        self.pieces, self.ids, self.free = [], [], BLOCK_TOKENS

    def commit(self) -> pa.RecordBatch:
        if self.pieces:
            self._end_block()
        self.out.close()
        self.fs.move(self.temporary, f"{self.folder}/{self.name}")
        row = self.shard, self.name, self.documents, self.tokens, self.bytes
        return pa.record_batch([pa.array([v], t) for v, t in zip(row, [pa.int32(), pa.string(), *[pa.int64()] * 3])],
                               ["shard", "file", "documents", "tokens", "bytes"])


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID, by_word: bool = False,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Encode all texts into files of about ``file_tokens`` ids below ``folder``, and return their manifest.

    ``by_word``: the tokenizer is of the kind that ``WordEncoder`` describes, so each word needs encoding only once.
    """
    tokenizer = Tokenizer.from_file(tokenizer_file)
    size = max(end_id, *tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    id_type = "<u2" if size <= 1 << 16 else "<u4"
    spark = docs.sparkSession
    encoded_documents(docs, tokenizer, id_type, end_id, by_word).write.parquet(f"{folder}/encoded")
    encoded = spark.read.parquet(f"{folder}/encoded")
    counts = id_counts(encoded, id_type, size)
    lengths = code_lengths(counts)
    fs, path = open_folder(folder)
    fs.create_dir(f"{path}/files", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                writer = writer or _Writer(f"{folder}/files", TaskContext.get().partitionId(), lengths, Codec(lengths))
                writer.add(doc_id, np.frombuffer(ids.as_buffer(), dtype=id_type))
        if writer:
            yield writer.commit()

    files = max(1, -(-int(counts.sum()) // file_tokens))
    # The hash spreads rows that repeat an id over several files.
    keyed = encoded.withColumn("tie", F.xxhash64("ids"))
    ranges = keyed.repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ranges.select("doc_id", "ids").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def with_starts(manifest: DataFrame, group: int = 1000) -> DataFrame:
    """The manifest with the number of ids in all files before each one, summed within groups of files first."""
    grouped = manifest.withColumn("group", F.floor(F.col("shard") / group))
    earlier = Window.unboundedPreceding, -1
    sums = grouped.groupBy("group").agg(F.sum("tokens").alias("tokens")).select(
        "group", F.sum("tokens").over(Window.orderBy("group").rowsBetween(*earlier)).alias("earlier"))
    own = F.sum("tokens").over(Window.partitionBy("group").orderBy("shard").rowsBetween(*earlier))
    return (grouped.withColumn("own", own).join(sums, "group")
            .withColumn("start", F.coalesce("own", F.lit(0)) + F.coalesce("earlier", F.lit(0))).drop("group", "own", "earlier"))


def file_documents(stream) -> Iterator[tuple[int | None, bytes]]:
    """Documents of one file in order, with their ids as little-endian unsigned 32-bit numbers."""
    magic, size = FILE_HEAD.unpack(stream.read(FILE_HEAD.size))
    if magic != MAGIC:
        raise ValueError(f"a file of token ids begins with {magic!r}")
    codec, parts = Codec(np.frombuffer(zlib.decompress(stream.read(size)), dtype=np.uint8)), []
    while head := stream.read(BLOCK_HEAD.size):
        n_pieces, n_ids, list_bytes, data_bytes, checksum = BLOCK_HEAD.unpack(head)
        lists, data = stream.read(list_bytes), stream.read(data_bytes)
        if zlib.crc32(data, zlib.crc32(lists)) != checksum:
            raise ValueError("a block of token ids is damaged")
        lists = zlib.decompress(lists)
        pieces = np.frombuffer(lists, dtype=PIECE, count=n_pieces)
        checkpoints = np.cumsum(np.frombuffer(lists, dtype="<u4", offset=n_pieces * PIECE.itemsize), dtype=np.int64)
        ids, at = codec.unpack(data, checkpoints, n_ids).astype("<u4").tobytes(), 0
        for doc_id, tokens, ends in pieces.tolist():
            parts.append(ids[4 * at:4 * (at + tokens)])
            at += tokens
            if ends:
                yield None if doc_id == NO_ID else doc_id, b"".join(parts)
                parts = []


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """All documents of the listed files: the place of their first id in the whole corpus, and their ids as bytes of
    little-endian unsigned 32-bit numbers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = open_folder(folder)
        for name, start in (row for b in batches for row in zip(b["file"].to_pylist(), b["start"].to_pylist())):
            rows, size = [], 0
            with fs.open_input_stream(f"{path}/files/{name}", compression=None, buffer_size=1 << 20) as stream:
                for doc_id, ids in file_documents(stream):
                    rows.append((doc_id, start, ids))
                    start, size = start + len(ids) // 4, size + len(ids)
                    if size > BATCH_BYTES:
                        yield batch(rows)
                        rows, size = [], 0
            if rows:
                yield batch(rows)

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.int64(), pa.binary()])],
                               ["doc_id", "start", "ids"])

    return with_starts(manifest).select("file", "start").repartition(max(1, manifest.count())).mapInArrow(read, DOCUMENTS)


def document_token_ids(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to files in the shared scratch folder, and describe what they hold."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = scratch_dir(spark, "token-ids")
    manifest = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file, by_word=True)
    return read_token_files(manifest, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
