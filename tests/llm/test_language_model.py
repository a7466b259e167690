import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from gridcast.llm import elias_fano, language_model
from gridcast.llm.language_model import score_texts, train

SCHEMA = "doc_id long, text string, score string"


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered) + [None]


def plain_model(texts):
    grams = Counter(tuple(t[i:i + n]) for t in map(tokens, texts) for n in (1, 2, 3) for i in range(len(t) - n + 1))
    followers = Counter(g[:2] for g in grams if len(g) == 3)
    words = [g for g in grams if len(g) == 1]
    total = sum(grams[w] for w in words)

    def probability(context, word):
        if not context:
            return (grams[(word,)] + 1) / (total + len(words) + 1)
        shorter = probability(context[1:], word)
        held = language_model.STRENGTH if len(context) == 1 else language_model.SPREAD * followers[context]
        return (grams[(*context, word)] + held * shorter) / (grams[context] + held) if grams[context] else shorter

    def score(text):
        t = tokens(text)
        return sum(math.log10(probability(tuple(t[max(0, i - 2):i]), w)) for i, w in enumerate(t))

    return grams, total, len(words), score, probability


def corpus():
    rng = random.Random(2)
    words = [f"Wö{i}" for i in range(60)]
    texts = [" ".join(rng.choices(words, weights=range(1, 61), k=rng.randint(1, 60))) for _ in range(120)]
    return texts + texts[:10] + [None, "", "  ", "A\tb c\n"]


@pytest.mark.parametrize("small", [False, True])
def test_scores_equal_plain_counts(spark, monkeypatch, small):
    if small:  # many tries and vocabulary files, trigrams counted in many parts
        for name, value in (("TRIE_BYTES", 500), ("VOCABULARY_BYTES", 3000), ("BLOCK", 70), ("CHUNK_BYTES", 900)):
            monkeypatch.setattr(language_model, name, value)
    texts = corpus()
    new = texts + ["unseen words here", "Wö1 Wö59 Wö58 unseen Wö57"]
    grams, total, size, score, probability = plain_model(texts)
    model = train(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA),
                  hot_count=20 if small else language_model.HOT_COUNT)
    assert (model.tokens, model.vocabulary.size) == (total, size)
    got = {r.doc_id: r for r in score_texts(spark.createDataFrame([(i, t, "x") for i, t in enumerate(new)], SCHEMA), model).collect()}
    for i, text in enumerate(new):
        t = tokens(text)
        assert (got[i].n_tokens, got[i].n_known) == (len(t), sum(grams[(w,)] > 0 for w in t))
        assert got[i].base_score == pytest.approx(sum(math.log10((grams[(w,)] + 1) / (total + size + 1)) for w in t))
        assert got[i].score == pytest.approx(score(text), abs=0.001 * len(t))
    _, words, left = language_model._tokens(pa.RecordBatch.from_pydict({"text": new}))
    whole = model.probabilities(words, left)
    monkeypatch.setattr(language_model, "BLOCK", 7)
    assert np.array_equal(whole, model.probabilities(words, left))
    context = ("wö59", "wö58")
    assert sum(probability(context, g[0]) for g in grams if len(g) == 1) + probability(context, "?") == pytest.approx(1)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = train(empty)
    assert score_texts(empty, model).count() == 0
    row = score_texts(spark.createDataFrame([(1, "a b", None)], SCHEMA), model).first()
    assert (row.n_tokens, row.n_known, row.score) == (3, 0, 0)


def test_search_in_coded_numbers():
    rng = np.random.default_rng(1)
    for top in (10, 1000, 10**6, 2**62):
        values = np.unique(rng.integers(0, top, 500, dtype=np.uint64))
        wanted = np.unique(np.concatenate((values, rng.integers(0, top, 500, dtype=np.uint64), [2**63])).astype(np.uint64))
        place = {v: i for i, v in enumerate(values.tolist())}
        coded = elias_fano.encode(values)
        assert elias_fano.find(coded, wanted).tolist() == [place.get(w, -1) for w in wanted.tolist()]
        assert elias_fano.at(coded, np.arange(len(values))).tolist() == values.tolist()
