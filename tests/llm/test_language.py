import random

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from gridcast.llm import language
from gridcast.llm.language import identify_language, train

# Invented syllables stand in for languages.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ré"], "bb": ["sch", "ung", "ber", "öt", "heit"], "cc": ["the", "wh", "ing", "ou", "st"]}


def text(lang, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(4)
    rows = [(i, lang, text(lang, rng, rng.randint(5, 80)), 0.5) for i, lang in enumerate(["aa", "bb", "cc", None] * 150)
            if lang]
    schema = "doc_id long, lang string, text string, score double"
    model = train(spark.createDataFrame(rows, schema))
    new = [(i, lang, text(lang, rng, 20), 0.5) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    odd = [(900, None, None, None), (901, None, "", None), (902, None, "12 %%", None), (None, None, "the", None),
           (903, None, "ung " * 100_000, None), (903, None, "ung " * 100_000, None)]
    got = identify_language(spark.createDataFrame(new + odd, schema), model).collect()
    truth = {r[0]: r[1] for r in new}
    assert len(got) == len(new) + len(odd)
    assert sum(truth[r.doc_id] == r.lang_pred for r in got if r.doc_id in truth) >= 175
    assert all(r.lang_pred == "und" and r.score == 0 for r in got if r.doc_id in (900, 901, 902))
    assert [r.lang_pred for r in got if r.doc_id == 903] == ["bb", "bb"]
    none = train(spark.createDataFrame(rows, schema).withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_language(spark.createDataFrame(odd, schema), none).collect()} == {"und"}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    shapes = (2, 9, 256), (2, 9, 3), (3, 6), (3, 1)
    model = language.LanguageModel(["a", "b", "c"], *(rng.standard_normal(s) * 0.5 for s in shapes))
    windows, labels, there = rng.integers(0, 256, (5, 4)), np.array([0, 1, 2, 1]), np.ones((5, 4))
    there[4, 0] = 0

    def loss():
        return -(np.log(model.probabilities(windows))[:, labels, np.arange(4)] * there).sum() / there.sum()

    gradients = language._gradients(model, windows, labels, there)
    for k, place in ((0, (0, 1, windows[1, 2])), (0, (1, 7, windows[3, 1])), (1, (0, 4, 1)), (1, (1, 8, 2)), (2, (1, 1))):
        p, kept = model.parameters()[k], model.parameters()[k][place]
        p[place] = kept + 1e-5
        more = loss()
        p[place] = kept - 1e-5
        less = loss()
        p[place] = kept
        assert abs((more - less) / 2e-5 - gradients[k][place]) < 1e-7


def test_stage_drops_long_texts_in_no_learned_language(spark):
    rng = random.Random(6)
    rows = [(i, lang, text(lang, rng, 60)) for i, lang in enumerate(["aa", "bb", "cc"] * 200)]
    # Made-up garbled texts: random letters in no language.
    garbled = [(1000 + i, None, "".join(rng.choices("абвгдежзиклмнопрст  ", k=400))) for i in range(20)]
    short = [(2000, None, "абв"), (2001, "aa", "ka"), (2002, None, "12 %%"), (2003, None, None)]
    docs = spark.createDataFrame(rows + garbled + short, "doc_id long, lang string, text string")
    kept = keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert len(ids & set(range(600))) >= 594
    assert len(ids & set(range(1000, 1020))) <= 2
    assert ids & set(range(2000, 2004)) == {2000, 2001}


def test_stage_keeps_texts_of_an_unlabelled_corpus(spark):
    rng = random.Random(7)
    rows = [(i, None, text("aa", rng, 60)) for i in range(20)] + [(20, None, "12 %%"), (21, None, None), (22, None, "ka")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert {r.doc_id for r in keep_known_languages(spark, docs, "").collect()} == {*range(20), 22}


def test_limit_is_read_from_all_texts(spark):
    rng = random.Random(9)
    schema = "doc_id long, lang string, text string"
    model = train(spark.createDataFrame([(i, lang, text(lang, rng, 40)) for i, lang in enumerate(["aa", "bb", "cc"] * 100)], schema))
    # Texts partly in another language, so that their scores differ widely.
    rows = [(i, "aa", text("aa", rng, 40) + text("bb", rng, rng.randint(0, 40))) for i in range(6000)]
    docs = spark.createDataFrame(rows, schema).repartition(4).cache()
    scores = np.sort([r.score for r in identify_language(docs, model).collect()])
    assert abs(np.searchsorted(scores, language.least_score(docs, model)) - language.UNSURE_SHARE * len(rows)) <= 1
