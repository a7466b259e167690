"""A trigram language model in compressed tries, counted and queried by Spark tasks.

The vocabulary holds the hashes of all words as Elias-Fano codes, with counts; a
word's place in it is its number. A trie holds first words, the words that follow
each, and the words that follow both. Pointers, which never fall and are
Elias-Fano coded too, tell where the followers of each entry begin; a word is
searched only among the followers of its context. Entries carry quantised
logarithms of their share of the probability and of the weight that their
context leaves to shorter ones.

All trigrams of a first word lie in one trie, so one pass over the texts counts
everything; first words above ``HOT_COUNT`` are spread over tries by their
second word. A trie is one file in the shared scratch folder, mapped into
memory where it is searched.

After two words, ``(count + SPREAD * followers * shorter) / (context count + SPREAD * followers)``
is the probability, where ``followers`` counts the different words seen there. After one
word, ``STRENGTH`` stands for ``SPREAD * followers``. The shortest context adds one to
each count. The probabilities over all words and one unknown word add up to 1.

Edge cases: a null or empty text is only the end of a text; repeated rows count
repeatedly; an empty table gives no rows; without training texts every token is
unknown.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import elias_fano
from gridcast.llm.folds import held_out
from gridcast.llm.shared_files import open_folder
from gridcast.llm.text_arrays import NOT_BLANK, column_texts, mixed, text_chunks
from gridcast.session import scratch_dir

STRENGTH = 30.0
SPREAD = 3.0
#: Steps of the quantised logarithms (base 10).
STEPS = 4096
CHUNK_BYTES = 4_000_000
#: Tokens numbered at once; three such numbers fit into 64 bits.
BLOCK = 2_000_000
#: Bytes of text whose trigrams go to one trie, and whose words go to one file of the vocabulary.
TRIE_BYTES = 12_000_000
VOCABULARY_BYTES = 250_000_000
HOT_COUNT = 100_000
END_OF_TEXT = np.uint64(0x656E64)

PARTS = "segment int, data array<binary>"
_BITS = 21


def _codes(share: np.ndarray) -> np.ndarray:
    return np.clip(np.rint(-np.log10(share) * STEPS), 0, 65535).astype(np.uint16)


def _shares(codes: np.ndarray) -> np.ndarray:
    return 10.0 ** (codes / -float(STEPS))


@lru_cache(maxsize=10_000)
def _mapped(folder: str, name: str) -> list[np.ndarray]:
    """The arrays of a segment file, mapped into memory; files of remote stores are copied to disk first."""
    system, path = open_folder(folder)
    if isinstance(system, fs.LocalFileSystem):
        data = np.memmap(f"{path}/{name}", dtype=np.uint8, mode="r")
    else:
        with tempfile.TemporaryFile() as copy, system.open_input_stream(f"{path}/{name}", compression=None) as source:
            while block := source.read(1 << 24):
                copy.write(block)
            copy.flush()
            data = np.memmap(copy, dtype=np.uint8, mode="r")
    count = int(data[:8].view(np.uint64)[0])
    header = data[8:8 + 16 * count].view(np.uint64).reshape(-1, 2).tolist()
    out, start = [], 8 + 16 * count
    for size, width in header:
        out.append(np.asarray(data[start:start + size * width]).view(f"u{width}"))
        start += -(-size * width // 8) * 8
    return out


def _write(folder: str, name: str, arrays: list[np.ndarray]) -> None:
    """Write a segment file under a temporary name and rename it, so that tasks can be run again."""
    system, path = open_folder(folder)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}.tmp"
    with system.open_output_stream(temporary, compression=None) as out:
        out.write(np.array([len(arrays), *(x for a in arrays for x in (len(a), a.itemsize))], dtype=np.uint64).tobytes())
        for a in arrays:
            out.write(a.tobytes() + b"\0" * (-a.nbytes % 8))
    system.move(temporary, f"{path}/{name}")


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and hash of all tokens, and how many follow in the same text; each text closes with an end."""
    texts = column_texts(batch["text"])
    starts, ends, before = texts.words(NOT_BLANK)
    counts = np.diff(before) + 1
    text = np.repeat(np.arange(len(texts)), counts)
    last = np.cumsum(counts) - 1
    words = np.full(len(text), END_OF_TEXT, dtype=np.uint64)
    inner = np.ones(len(text), dtype=bool)
    inner[last] = False
    words[inner] = texts.hashes(starts, ends)
    return text, words, last[text] - np.arange(len(text))


def _packed(values: np.ndarray) -> bytes:
    """Numbers byte by byte, without leading zeros, so that equal high bytes stand together and compress."""
    width = max(1, -(-int(values.max()).bit_length() // 8))
    return bytes([width]) + values.astype(np.uint64).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, dtype=np.uint8, offset=1).reshape(data[0], -1)
    out = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    out[:, :data[0]] = planes.T
    return out.view(np.uint64).ravel()


def _by_segment(segment: np.ndarray, segments: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every segment that occurs with its places, in their order."""
    order = np.argsort(segment.astype(np.uint16) if segments < 65536 else segment, kind="stable")
    cuts = np.searchsorted(segment[order], np.arange(segments + 1))
    for s in np.flatnonzero(np.diff(cuts)).tolist():
        yield s, order[cuts[s]:cuts[s + 1]]


@dataclass
class Vocabulary:
    """Word hashes in files by range, so that a word's number rises with its hash."""

    folder: str
    offsets: np.ndarray
    tokens: int
    #: First words counted more often have their trigrams spread over tries.
    hot_count: int = HOT_COUNT

    @property
    def size(self) -> int:
        return int(self.offsets[-1])

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers (-1: unknown) and counts of words, given by rising hashes."""
        ids, counts = np.full(len(words), -1, dtype=np.int64), np.zeros(len(words), dtype=np.int64)
        cuts = np.searchsorted(_word_segment(words, len(self.offsets) - 1), np.arange(len(self.offsets)))
        for s in np.flatnonzero((np.diff(cuts) > 0) & (np.diff(self.offsets) > 0)).tolist():
            *coded, totals = _mapped(self.folder, f"words-{s:05d}")
            found = elias_fano.find(coded, words[cuts[s]:cuts[s + 1]])
            own = cuts[s] + np.flatnonzero(found >= 0)
            found = found[found >= 0]
            ids[own], counts[own] = found + self.offsets[s], totals[found]
        return ids, counts

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Counts of words, given by rising numbers."""
        out = np.zeros(len(ids), dtype=np.int64)
        cuts = np.searchsorted(ids, self.offsets)
        for s in np.flatnonzero(np.diff(cuts)).tolist():
            own = slice(cuts[s], cuts[s + 1])
            out[own] = _mapped(self.folder, f"words-{s:05d}")[-1][ids[own] - self.offsets[s]]
        return out


def _word_segment(words: np.ndarray, segments: int) -> np.ndarray:
    return (((words >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)).astype(np.int64)


@dataclass
class Trigrams:
    """The different trigrams of a block of tokens, in order: word numbers, the third plus 1 (0: none or unknown)."""

    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    counts: np.ndarray
    first_count: np.ndarray
    #: The tokens that begin a trigram, and which one.
    token: np.ndarray
    place: np.ndarray
    #: Counts of all tokens' words.
    word_counts: np.ndarray

    def segment(self, segments: int, hot_count: int) -> np.ndarray:
        """The trie of every trigram; those that begin with a frequent word are spread by the second word."""
        share = self.second % (1 + self.first_count // hot_count)
        key = self.first.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + share.astype(np.uint64)
        return (mixed(key) >> np.uint64(33)).astype(np.int64) % segments


def _trigrams(words: np.ndarray, left: np.ndarray, vocabulary: Vocabulary) -> Trigrams:
    """Trigrams that begin at the tokens ``left`` is given for; ``words`` may go on by two."""
    known, local = np.unique(words, return_inverse=True)
    ids, counts = vocabulary.find(known)
    token = np.flatnonzero(left > 0)
    third = np.where(left[token] > 1, local[np.minimum(token + 2, len(words) - 1)] + 1, 0)
    keys, place, found = np.unique((local[token] << 2 * _BITS) | (local[token + 1] << _BITS) | third,
                                   return_inverse=True, return_counts=True)
    first, second, third = keys >> 2 * _BITS, (keys >> _BITS) & ((1 << _BITS) - 1), keys & ((1 << _BITS) - 1)
    return Trigrams(ids[first], ids[second], np.append(0, ids + 1)[third], found, counts[first], token, place,
                    counts[local[:len(left)]])


def _follower_shares(trie: list[np.ndarray], size: int, first: np.ndarray, second: np.ndarray, third: np.ndarray):
    """Share of the second word after the first, weight that both leave to shorter contexts, share of the third word.

    The trigrams come in order, so each pair is searched once, and its third words within the pair's followers.
    """
    firsts, after_first, after_second = trie[:4], trie[4:8], trie[8:12]
    seconds, thirds, share_codes, weight_codes, third_codes = trie[12:]
    bits = size.bit_length()
    new = np.flatnonzero((np.diff(first, prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0))
    row = elias_fano.find(firsts, first[new].astype(np.uint64))
    known = np.flatnonzero(row >= 0)
    start, stop = (elias_fano.at(after_first, row[known] + k).astype(np.int64) for k in (0, 1))
    pair = np.full(len(new), -1)
    pair[known] = elias_fano.search(seconds, bits, start, stop, second[new[known]].astype(np.uint64))
    known = np.flatnonzero(pair >= 0)
    begin, end = np.zeros(len(new), dtype=np.int64), np.zeros(len(new), dtype=np.int64)
    begin[known], end[known] = (elias_fano.at(after_second, pair[known] + k).astype(np.int64) for k in (0, 1))
    share, weight = np.zeros(len(new)), np.ones(len(new))
    share[known], weight[known] = _shares(share_codes[pair[known]]), _shares(weight_codes[pair[known]])
    of = np.repeat(np.arange(len(new)), np.diff(np.append(new, len(first))))
    entry = elias_fano.search(thirds, bits, begin[of], np.where(third > 0, end[of], begin[of]),
                              np.maximum(third - 1, 0).astype(np.uint64))
    third_share = np.zeros(len(first))
    third_share[entry >= 0] = _shares(third_codes[entry[entry >= 0]])
    return share[of], weight[of], third_share


@dataclass
class LanguageModel:
    vocabulary: Vocabulary
    #: Number of tries; without training texts there are none.
    segments: int

    @property
    def tokens(self) -> int:
        return self.vocabulary.tokens

    def probabilities(self, words: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per token: its word's count, its probability from that count alone, and the model's."""
        count, share, third_share = (np.zeros(len(words)) for _ in range(3))
        weight = np.ones(len(words))
        for k in range(0, len(words), BLOCK):
            t = _trigrams(words[k:k + BLOCK + 2], left[k:k + BLOCK], self.vocabulary)
            count[k:k + BLOCK] = t.word_counts
            found = np.zeros((3, len(t.first)))
            found[1] = 1
            known = np.flatnonzero((t.first >= 0) & (t.second >= 0)) if self.segments else np.zeros(0, dtype=np.int64)
            segment = t.segment(max(1, self.segments), self.vocabulary.hot_count)
            for s, own in _by_segment(segment[known], max(1, self.segments)):
                own, trie = known[own], _mapped(self.vocabulary.folder, f"trie-{s:05d}")
                if trie:
                    found[:, own] = _follower_shares(trie, self.vocabulary.size, t.first[own], t.second[own], t.third[own])
            share[k + t.token], weight[k + t.token], third_share[k + t.token] = found[:, t.place]
        alone = (count + 1) / (self.tokens + self.vocabulary.size + 1)
        out = alone.copy()
        before = np.flatnonzero(left > 0)
        out[before + 1] = share[before] + STRENGTH / (count[before] + STRENGTH) * alone[before + 1]
        before = np.flatnonzero(left > 1)
        out[before + 2] = third_share[before] + weight[before] * out[before + 2]
        return count, alone, out


def _parts(rows: list[tuple[int, list[bytes]]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()),
                                       pa.array([r[1] for r in rows], pa.list_(pa.binary()))], ["segment", "data"])


def _merge(parts: DataFrame, segments: int, write: Callable[[int, Iterator[np.ndarray]], tuple[int, int]]) -> list:
    """Bring the parts of each segment together and write its file; returns a small row per segment.

    Columns are unpacked only as ``write`` asks for them.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, list[bytes]]]:
        for batch in batches:
            for k in range(len(batch)):
                yield batch["segment"][k].as_py(), batch["data"][k].as_py()
        yield None, []

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held = None, []
        for segment, data in rows(batches):
            if held and segment != current:
                columns = (np.concatenate([_unpacked(d) for d in c]) for c in zip(*held))
                held = []
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (current, *write(current, columns))],
                                                 ["segment", "entries", "total"])
            current = segment
            if data:
                held.append(data)

    dealt = parts.repartitionById(segments, "segment").sortWithinPartitions("segment")
    return dealt.mapInArrow(merge, "segment long, entries long, total long").collect()


def _build_vocabulary(documents: DataFrame, segments: int, folder: str, hot_count: int) -> Vocabulary:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            words, counts = np.unique(_tokens(batch)[1], return_counts=True)
            yield _parts([(s, [_packed(words[own]), _packed(counts[own])])
                          for s, own in _by_segment(_word_segment(words, segments), segments)])

    def write(segment: int, columns: Iterator[np.ndarray]) -> tuple[int, int]:
        words, place = np.unique(next(columns), return_inverse=True)
        totals = np.zeros(len(words), dtype=np.uint64)
        np.add.at(totals, place, next(columns))
        _write(folder, f"words-{segment:05d}", [*elias_fano.encode(words), totals])
        return len(words), int(totals.sum())

    written = _merge(documents.select("text").mapInArrow(count, PARTS), segments, write)
    entries = np.zeros(segments, dtype=np.int64)
    for row in written:
        entries[row["segment"]] = row["entries"]
    return Vocabulary(folder, np.concatenate(([0], np.cumsum(entries))), sum(r["total"] for r in written), hot_count)


def _build_tries(documents: DataFrame, vocabulary: Vocabulary, segments: int) -> None:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            _, words, left = _tokens(batch)
            for k in range(0, len(words), BLOCK):
                t = _trigrams(words[k:k + BLOCK + 2], left[k:k + BLOCK], vocabulary)
                yield _parts([(s, [_packed(c[own]) for c in (t.first, t.second, t.third, t.counts)])
                              for s, own in _by_segment(t.segment(segments, vocabulary.hot_count), segments)])

    def write(segment: int, columns: Iterator[np.ndarray]) -> tuple[int, int]:
        size = np.uint64(vocabulary.size + 1)
        firsts, place = np.unique(next(columns), return_inverse=True)
        pairs, place = np.unique(place.view(np.uint64) * size + next(columns), return_inverse=True)
        keys = place.view(np.uint64) * size + next(columns)
        del place
        order = np.argsort(keys)
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        keys, counts = keys[new], np.add.reduceat(next(columns)[order], new)
        del order, new
        pair = (keys // size).astype(np.int64)
        total = np.bincount(pair, counts)
        inner = keys % size > 0  # the end of a text has no followers
        pair, third, counts = pair[inner], keys[inner] % size - np.uint64(1), counts[inner]
        followers = np.bincount(pair, minlength=len(pairs))
        row = (pairs // size).astype(np.int64)
        bits = vocabulary.size.bit_length()
        _write(vocabulary.folder, f"trie-{segment:05d}", [
            *elias_fano.encode(firsts),
            *elias_fano.encode(np.searchsorted(row, np.arange(len(firsts) + 1)).astype(np.uint64)),
            *elias_fano.encode(np.concatenate(([0], np.cumsum(followers))).astype(np.uint64)),
            elias_fano.pack(pairs % size, bits), elias_fano.pack(third, bits),
            _codes(total / (vocabulary.counts(firsts.astype(np.int64))[row] + STRENGTH)),
            _codes(np.where(followers > 0, SPREAD * followers / (total + SPREAD * followers), 1.0)),
            _codes(counts / (total + SPREAD * followers)[pair])])
        return len(counts), int(total.sum())

    written = {r["segment"] for r in _merge(documents.select("text").mapInArrow(count, PARTS), segments, write)}
    for segment in set(range(segments)) - written:
        _write(vocabulary.folder, f"trie-{segment:05d}", [])


def train(documents: DataFrame, hot_count: int = HOT_COUNT) -> LanguageModel:
    """Count the words of all the texts, then their trigrams."""
    folder = scratch_dir(documents.sparkSession, "language-model")
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    vocabulary = _build_vocabulary(documents, 1 + size // VOCABULARY_BYTES, folder, hot_count)
    segments = 1 + size // TRIE_BYTES if vocabulary.tokens else 0
    if segments:
        _build_tries(documents, vocabulary, segments)
    return LanguageModel(vocabulary, segments)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Log probability of every text under the model and under add-one word counts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, chunk_bytes=CHUNK_BYTES):
            text, words, left = _tokens(batch)
            count, alone, probability = model.probabilities(words, left)

            def total(values=None):
                return np.bincount(text, values, minlength=len(batch))

            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(total()), pa.array(total(count > 0).astype(np.int64)),
                 pa.array(total(np.log10(alone))), pa.array(total(np.log10(probability)))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return documents.select("doc_id", "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double")


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every text of ``documents`` with a model of the texts outside the held-out fold."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    out = held_out(2, 7)
    model = train(documents.filter(~out))
    return score_texts(documents, model).select(
        "doc_id", out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")
