import random

from gridcast.llm.toxicity import score_toxicity, train

WORDS = [f"{a}{b}{c}" for a in "bdgkm" for b in "aeiou" for c in "lnrst"]
INSULTS = ["zwoxer", "quvving", "xypod"]  # invented for the test


def make(n, seed):
    rng, docs, labels = random.Random(seed), [], []
    for i in range(n):
        sentences = [" ".join(rng.choices(WORDS, k=9)) for _ in range(rng.randint(1, 12))]
        toxic = int(rng.random() < 0.2)
        if toxic:
            k = rng.randrange(len(sentences))
            sentences[k] += f" you {rng.choice(INSULTS)}"
        docs.append((i, ". ".join(sentences) + ".", "x"))
        labels.append((i, toxic))
    return docs, labels


def test_held_out_accuracy_and_location(spark):
    docs, labels = make(600, 1)
    model = train(spark.createDataFrame(docs, "doc_id long, text string, score string"),
                  spark.createDataFrame(labels, "doc_id long, toxic int"))
    new, truth = make(300, 2)
    scored = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string, score string"),
                                                  model).collect()}
    right = sum((scored[i].score >= 0.3) == bool(t) for i, t in truth)
    assert right >= 290
    for i, t in truth:
        if t and scored[i].sentences:
            assert any(w in s.text for s in scored[i].sentences for w in INSULTS)


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    rows = [(1, None), (2, ""), (3, "?!"), (None, "a b"), (4, "a b"), (4, "a b"), (5, "word " * 400_000)]
    df = spark.createDataFrame(rows, schema)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    out = score_toxicity(df, train(df, none)).collect()
    assert len(out) == len(rows)
    assert all(r.score == 0 for r in out if r.doc_id in (1, 2, 3))
    assert score_toxicity(df.limit(0), train(df, spark.createDataFrame([(4, 1), (4, 0)], none.schema))).count() == 0
