"""Language identification: a bidirectional gated recurrent network over bytes.

The network reads windows of bytes from both ends and gives every position a
probability for each language; the mean over all positions of a text is the
text's probability. It is trained here, by backpropagation through time, on
windows from a bounded sample of labelled texts. Reading many windows side by
side turns each step into a few array operations.

Edge cases: a null text or one without letters is undetermined (``und``, score
0), whatever the model says; without training texts every text is undetermined;
texts of any length are read whole; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.folds import held_out
from gridcast.llm.text_arrays import column_texts, text_chunks

#: The network is fitted on at most so many labelled texts per language, chosen by a hash of their ids.
MAX_TEXTS_PER_LANGUAGE = 500
UNDETERMINED = "und"
WINDOW, HIDDEN = 32, 8
STEPS, BATCH, LEARNING_RATE = 300, 256, 0.02
#: The shares of at most so many languages are sent to all tasks; more are joined by a shuffle.
MAX_SENT_LANGUAGES = 10_000
#: Windows of random characters in each training step, besides the batch.
FOREIGN = 32
#: Windows read side by side when scoring; the arrays of one step then fit a core's cache.
WIDTH = 1024

#: A text of so many letters or more is long enough for a sure answer.
SURE_LETTERS = 100
#: Of each language, this share of the texts kept from training may score less than the limit.
UNSURE_SHARE = 0.002

RESULT = "doc_id long, lang_pred string, score double"


def _gates(x: np.ndarray, h: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated unit from its input part ``x`` (3H x B) and state ``h`` (H x B)."""
    n = len(h)
    u = recurrent @ h
    gate = x[:2 * n] + u[:2 * n]
    gate *= 0.5
    np.tanh(gate, out=gate)
    gate += 1
    gate *= 0.5
    keep, reset = gate[:n], gate[n:]
    new = reset * u[2 * n:]
    new += x[2 * n:]
    np.tanh(new, out=new)
    return keep, reset, new, u[2 * n:], new + keep * (h - new)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Probabilities over the second axis."""
    odds = np.exp(logits - logits.max(axis=1, keepdims=True))
    odds /= odds.sum(axis=1, keepdims=True)
    return odds


@dataclass
class LanguageModel:
    """Weights: per direction the input part of each byte value and the recurrent matrix; then the output layer.

    Windows lie side by side in the last axis, so every operation runs over long rows.
    """

    languages: list[str]
    inputs: np.ndarray      # 2 x 3H x 256
    recurrent: np.ndarray   # 2 x 3H x H
    output: np.ndarray      # L x 2H
    bias: np.ndarray        # L x 1

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.output, self.bias]

    def states(self, windows: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States of both directions at every position: T x 2H x B for ``windows`` of T x B bytes."""
        size, width = windows.shape
        hidden = self.recurrent.shape[2]
        out = np.empty((size, 2 * hidden, width), dtype=self.inputs.dtype)
        for d in (0, 1):
            h = np.zeros((hidden, width), dtype=self.inputs.dtype)
            for t in range(size) if d == 0 else range(size - 1, -1, -1):
                before = h
                *steps, h = _gates(np.take(self.inputs[d], windows[t], axis=1, mode="clip"), h, self.recurrent[d])
                out[t, d * hidden:(d + 1) * hidden] = h
                if trace is not None:
                    trace.append((d, t, before, *steps))
        return out

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: T x L x B."""
        return _softmax(self.output @ self.states(windows) + self.bias)


def _gradients(model: LanguageModel, windows: np.ndarray, labels: np.ndarray, there: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean log loss over all positions, by backpropagation through time."""
    trace: list = []
    hidden = model.recurrent.shape[2]
    states = model.states(windows, trace)
    slope = _softmax(model.output @ states + model.bias)
    known = np.flatnonzero(labels >= 0)
    slope[:, labels[known], known] -= 1
    slope[:, :, labels < 0] -= 1 / len(model.languages)  # in no language: all are equally likely
    slope *= there[:, None, :] / there.sum()
    grads = [np.zeros_like(p) for p in model.parameters()]
    grads[2] += (slope @ states.transpose(0, 2, 1)).sum(axis=0)
    grads[3] += slope.sum(axis=(0, 2))[:, None]
    to_states = model.output.T @ slope
    flow, direction, by_input = None, None, []
    for d, t, before, keep, reset, new, u_new in reversed(trace):
        if d != direction:
            flow, direction = np.zeros_like(before), d
        flow = flow + to_states[t, d * hidden:(d + 1) * hidden]
        d_new = flow * (1 - keep) * (1 - new**2)
        d_keep = flow * (before - new) * keep * (1 - keep)
        d_reset = d_new * u_new * reset * (1 - reset)
        d_u = np.concatenate((d_keep, d_reset, d_new * reset))
        by_input.append((d, t, np.concatenate((d_keep, d_reset, d_new))))
        grads[1][d] += d_u @ before.T
        flow = flow * keep + model.recurrent[d].T @ d_u
    for d in (0, 1):
        values = np.concatenate([g for k, _, g in by_input if k == d], axis=1)
        read = np.concatenate([windows[t] for k, t, _ in by_input if k == d])
        order = np.argsort(read, kind="stable")
        first = np.flatnonzero(np.diff(read[order], prepend=-1))
        grads[0][d][:, read[order][first]] = np.add.reduceat(values[:, order], first, axis=1)
    return grads


def _foreign_windows(rng: np.random.Generator, count: int) -> np.ndarray:
    """Windows of random characters, each from one stretch of Unicode, so that unknown scripts get unsure answers."""
    first = np.where(rng.random(count) < 0.5, rng.integers(0x250, 0x1000, count), rng.integers(0x1000, 0xD700, count))
    codes = first[:, None] + rng.integers(0, 48, (count, WINDOW))
    codes[rng.random(codes.shape) < 0.15] = 32
    return np.stack([np.frombuffer("".join(map(chr, c)).encode()[:WINDOW], np.uint8) for c in codes], axis=1).astype(np.intp)


def fit(texts: pa.Array, labels: list[str]) -> LanguageModel:
    """Train with Adam on random windows of the texts, all languages equally often."""
    languages = sorted(set(labels))
    rng, foreign = (np.random.Generator(np.random.PCG64(seed)) for seed in (11, 12))

    def start(*shape, scale):
        return (rng.standard_normal(shape) * scale).astype(np.float32)

    model = LanguageModel(languages, start(2, 3 * HIDDEN, 256, scale=0.3), start(2, 3 * HIDDEN, HIDDEN, scale=0.3),
                          start(len(languages), 2 * HIDDEN, scale=0.3), start(len(languages), 1, scale=0.0))
    data = column_texts(texts)
    sizes = np.diff(data.offsets)
    members = [np.flatnonzero((np.array(labels) == x) & (sizes > 0)) for x in languages]
    members = [(i, m) for i, m in enumerate(members) if len(m)]
    first, second = ([np.zeros_like(p) for p in model.parameters()] for _ in range(2))
    for step in range(1, STEPS + 1 if len(members) > 1 else 1):
        kind = rng.integers(len(members), size=BATCH)
        text = np.array([members[k][1][rng.integers(len(members[k][1]))] for k in kind])
        begin = (rng.random(BATCH) * np.maximum(sizes[text] - WINDOW + 1, 1)).astype(np.int64)
        place = begin + np.arange(WINDOW)[:, None]
        there = place < sizes[text]
        windows = np.where(there, data.data[np.minimum(data.offsets[text] + place, len(data.data) - 1)], 0).astype(np.intp)
        y = np.array([members[k][0] for k in kind] + [-1] * FOREIGN)
        windows = np.concatenate((windows, _foreign_windows(foreign, FOREIGN)), axis=1)
        there = np.concatenate((there, np.ones((WINDOW, FOREIGN), dtype=bool)), axis=1)
        rate = LEARNING_RATE * (1 - 0.9 * step / STEPS)
        for p, g, m, v in zip(model.parameters(), _gradients(model, windows, y, there.astype(np.float32)), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g**2 - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return model


def _labelled(documents: DataFrame, max_texts: int) -> tuple[DataFrame, int]:
    """About ``max_texts`` texts of every language, chosen by a hash of their ids, and the number of languages."""
    known = documents.filter("lang is not null and text is not null").select("doc_id", "lang", "text")
    picked = known.groupBy("lang").agg(F.count("*").alias("n")).select(
        F.col("lang").alias("known"), (F.lit(float(max_texts)) / F.col("n")).alias("share"))
    lot = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) / 1e6
    languages = picked.count()
    if languages <= MAX_SENT_LANGUAGES:  # so the texts stay where they are
        picked = F.broadcast(picked)
    return known.join(picked, F.col("lang") == F.col("known")).filter(lot < F.col("share")), languages


def train(documents: DataFrame, max_texts: int = MAX_TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on a bounded sample of the texts that have a language."""
    kept, languages = _labelled(documents, max_texts)
    # About max_texts per language pass the hash; the limit makes the bound exact.
    sample = (kept.orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(max(1, 2 * max_texts * languages))
              .select("lang", "text").toArrow())
    return fit(sample["text"].combine_chunks(), sample["lang"].to_pylist())


def window_probabilities(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mean probabilities of each text's positions: texts x languages (0 for empty texts)."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    text = np.repeat(np.arange(len(sizes)), counts)
    order = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    total = np.zeros((len(sizes), len(model.languages)))
    for k in range(0, len(text), WIDTH):
        part = text[k:k + WIDTH]
        place = order[k:k + WIDTH] * WINDOW + np.arange(WINDOW)[:, None]
        there = place < sizes[part]
        windows = np.where(there, data[np.minimum(offsets[part] + place, len(data) - 1)], 0).astype(np.intp)
        scores = (model.probabilities(windows) * there[:, None, :]).sum(axis=0)
        for i, score in enumerate(scores):
            total[:, i] += np.bincount(part, score, minlength=len(sizes))
    return total / np.maximum(sizes, 1)[:, None]


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The likeliest language of every text and its probability."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in text_chunks(batches):
            texts = column_texts(batch["text"])
            scores = window_probabilities(own, texts.data, texts.offsets)
            best = scores.argmax(axis=1)
            sure = np.asarray(batch["letters"], dtype=bool)
            names = [own.languages[b] if ok else UNDETERMINED for b, ok in zip(best, sure)]
            value = np.where(sure, np.minimum(scores[np.arange(len(best)), best], 1.0), 0.0)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(names, pa.string()), pa.array(value)],
                                             ["doc_id", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    return documents.select("doc_id", "text", letters.alias("letters")).mapInArrow(identify, RESULT)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every text of ``documents``, learned from the texts outside the held-out fold."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    out = held_out(0, 5)
    found = identify_language(documents, train(documents.filter(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score")


def _letters() -> Column:
    return F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"\P{L}+", ""))


def least_score(documents: DataFrame, model: LanguageModel) -> float:
    """The score that nearly all long texts of every language reach, by all labelled texts kept from training."""
    long = documents.filter(F.col("lang").isNotNull() & (_letters() >= SURE_LETTERS))
    # The language's number stands in for the id, to tell the scores of each language apart.
    scores = identify_language(long.select(F.xxhash64("lang").alias("doc_id"), "text"), model)
    limits = scores.groupBy("doc_id").agg(F.percentile_approx("score", F.lit(UNSURE_SHARE), F.lit(10_000)).alias("limit"))
    return limits.agg(F.min("limit")).first()[0] or 0.0


def drop_undetermined(documents: DataFrame, model: LanguageModel, limit: float) -> DataFrame:
    """The documents whose language can be told, with all their columns; ``lang`` is not changed.

    Texts without letters are dropped, and long ones that score less than ``limit``. Short texts stay, as their score
    says little.
    """
    kept = documents.filter(_letters() > 0)
    if not model.languages:  # without labelled texts no score can tell anything
        return kept
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays([batch["row"], batch["row"].field("text"), batch["letters"]],
                                               ["row", "text", "letters"])
            for part in text_chunks([batch]):
                long = np.flatnonzero(np.asarray(part["letters"]) >= SURE_LETTERS)
                texts = column_texts(part["text"].take(pa.array(long)))
                stays = np.ones(len(part), dtype=bool)
                stays[long] = window_probabilities(shared.value, texts.data, texts.offsets).max(axis=1) >= limit
                yield part.select(["row"]).filter(pa.array(stays))

    rows = kept.select(F.struct("*").alias("row"), _letters().alias("letters"))
    return rows.mapInArrow(sure, rows.select("row").schema).select("row.*")
