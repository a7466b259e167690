"""Toxicity by multiple-instance learning: documents are labelled, sentences are scored.

A sentence's logit is the sum of learned weights of its words and their
beginnings, and a document is toxic if any sentence is: the sentence
probabilities are combined by noisy-or. Gradients flow from the document label
to the sentences, so the model also says which sentences offend.

Edge cases: a null, empty or wordless text scores 0; labels that contradict each
other for one document count as toxic; without any usable label every text gets
the prior of an untrained model near 0; repeated rows give repeated results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.folds import held_out
from gridcast.llm.text_arrays import ALPHANUMERIC, Texts, column_texts, text_chunks

#: The model is fitted on at most so many labelled documents, chosen by a hash of their ids.
MAX_TRAINING_DOCUMENTS = 8_000
THRESHOLD = 0.3
WEIGHT_BITS = 20
PREFIX_BYTES = (4, 5, 6)
UPDATES, BATCH_DOCUMENTS, LEARNING_RATE, L2 = 300, 250, 0.3, 1e-3
MIN_LIKELIHOOD_RATIO = 20.0
START_BIAS = -7.0

_SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])

RESULT = "doc_id long, score double, sentences array<struct<text:string,score:double>>"
SENTENCES = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))


def sentence_features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Weight indices (words x features), each word's sentence, and each sentence's text and first word."""
    starts, ends, before = texts.words(ALPHANUMERIC)
    stops = [ends, *(np.minimum(starts + n, ends) for n in PREFIX_BYTES)]
    shift = np.uint64(64 - WEIGHT_BITS)
    found = np.stack([(texts.hashes(starts, stop) ^ np.uint64(k * 0x9E3779B97F4A7C15 % 2**64)) >> shift
                      for k, stop in enumerate(stops)], axis=1).astype(np.int32)
    text = np.repeat(np.arange(len(texts)), np.diff(before))
    marks = np.concatenate(([0], np.cumsum(_SENTENCE_END[texts.data])))[starts]
    new = np.ones(len(starts), dtype=bool)
    new[1:] = (np.diff(marks) > 0) | (np.diff(text) > 0)
    return found, np.cumsum(new) - 1, text[new], np.flatnonzero(new)


@dataclass
class ToxicityModel:
    """Sentence logits are the bias plus the weights of the features; nearly all weights are 0."""

    weights: np.ndarray
    bias: float

    def sentence_scores(self, features: np.ndarray, sentence: np.ndarray, count: int) -> np.ndarray:
        """``features`` holds weight indices, ``sentence`` the sentence of each of its rows."""
        added = self.weights[features]
        logits = np.bincount(sentence, added.sum(axis=1) if added.ndim > 1 else added, minlength=count) + self.bias
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _telling_features(documents_with: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Features found in toxic documents far more often than by chance (likelihood ratio of the counts)."""
    share = np.array([np.mean(labels == 0), np.mean(labels > 0)])[:, None]
    expected = documents_with.sum(axis=0) * share
    ratio = np.log(np.maximum(documents_with, 1e-9) / np.maximum(expected, 1e-9))
    return (2 * (documents_with * ratio).sum(axis=0) >= MIN_LIKELIHOOD_RATIO) & (ratio[1] > 0)


def fit(texts: pa.Array, labels: np.ndarray) -> ToxicityModel:
    """Select telling features, then fit their weights by AdaGrad on the documents' log loss under noisy-or."""
    size = 1 << WEIGHT_BITS
    model = ToxicityModel(np.zeros(size), START_BIAS)
    if not len(labels):
        return model
    order = np.random.Generator(np.random.PCG64(3)).permutation(len(labels))
    documents_with, batches = np.zeros((2, size)), []
    for part in np.array_split(order, -(-len(order) // BATCH_DOCUMENTS)):
        features, sentence, document, _ = sentence_features(column_texts(texts.take(pa.array(part))))
        there = np.unique(document[sentence].astype(np.int64)[:, None] * size + features)
        for label in (0, 1):
            of_label = (labels[part] > 0)[there // size] == label
            documents_with[label] += np.bincount(there[of_label] % size, minlength=size)
        batches.append((features, sentence, document, labels[part]))
    telling = _telling_features(documents_with, labels)
    for i, (features, sentence, document, y) in enumerate(batches):
        row, column = np.nonzero(telling[features])
        batches[i] = features[row, column], sentence[row], document, y
    squares, bias_square = np.full(size, 1e-3), 1e-3
    for _ in range(-(-UPDATES // len(batches))):
        for features, sentence, document, y in batches:
            s = model.sentence_scores(features, sentence, len(document))
            clean = np.exp(np.bincount(document, np.log1p(-s), minlength=len(y)))[document]
            slope = np.where(y[document] > 0, -s * clean / np.maximum(1 - clean, 1e-9), s) / len(y)
            used, place = np.unique(features, return_inverse=True)
            gradient = np.bincount(place, slope[sentence], minlength=len(used)) + L2 * model.weights[used] / len(y)
            squares[used] += gradient**2
            model.weights[used] -= LEARNING_RATE * gradient / np.sqrt(squares[used])
            bias_square += slope.sum()**2
            model.bias -= LEARNING_RATE * slope.sum() / np.sqrt(bias_square)
    return model


def train(documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS) -> ToxicityModel:
    """Fit on a bounded sample of the documents that have a toxicity label."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic").toArrow()
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # the order must not depend on the tasks
    return fit(sample["text"].combine_chunks(), np.asarray(sample["toxic"], dtype=np.int64))


def score_toxicity(documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """Score of every text, and its sentences that reach the threshold by themselves."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            texts = column_texts(batch["text"])
            original = column_texts(batch["text"], lower=False)
            features, sentence, document, first = sentence_features(texts)
            s = shared.value.sentence_scores(features, sentence, len(document))
            clean = np.bincount(document, np.log1p(-s), minlength=len(texts))
            offending = [[] for _ in range(len(texts))]
            starts, ends, _ = texts.words(ALPHANUMERIC)
            last = np.append(first[1:], len(starts)) - 1
            for i in np.flatnonzero(s >= threshold):
                piece = original.data[starts[first[i]]:ends[last[i]]].tobytes().decode("utf-8", "replace")
                offending[document[i]].append({"text": piece, "score": float(s[i])})
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(-np.expm1(clean)), pa.array(offending, SENTENCES)], ["doc_id", "score", "sentences"])

    return documents.select("doc_id", "text").mapInArrow(score, RESULT)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from the labels outside the held-out fold."""
    documents, labels = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels"))
    out = held_out(2, 4)
    scored = score_toxicity(documents, train(documents.filter(~out), labels.filter(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
