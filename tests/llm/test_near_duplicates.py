import random
import re

import numpy as np
import pyarrow as pa

from gridcast.llm import near_duplicates
from gridcast.llm.components import connected_components
from gridcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from gridcast.llm.text_arrays import column_texts
from gridcast.session import scratch_dir

SCHEMA = "doc_id long, text string, text_key string"


def jaccard(a, b):
    sets = []
    for t in (a, b):
        w = re.findall(r"[a-z0-9]+", t.lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))})
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def corpus():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(3000)]
    bases = [rng.choices(words, k=rng.randint(60, 300)) for _ in range(60)]
    texts = []
    for i, base in enumerate(bases):
        for _ in range(40 if i == 0 else rng.randint(1, 4)):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append((i, " ".join(copy)))
    rng.shuffle(texts)
    return texts


def test_classes_follow_brute_force(spark):
    texts = corpus()
    df = spark.createDataFrame([(i, t, "x") for i, (_, t) in enumerate(texts)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    parent = list(range(len(texts)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, (_, a) in enumerate(texts):
        for j in range(i):
            if jaccard(a, texts[j][1]) >= 0.85:
                parent[find(i)] = find(j)
    want = {}
    for i in range(len(texts)):
        want.setdefault(find(i), []).append(i)
    together = sum(len({got[i] for i in group}) == 1 for group in want.values())
    assert together >= 0.98 * len(want)
    assert all(len({texts[i][0] for i in got if got[i] == c}) == 1 for c in set(got.values()))


def test_odd_rows(spark):
    same = "one two three four five six seven"
    rows = [(5, same, "a"), (3, same, None), (3, same, None), (7, None, None), (8, None, None), (9, "", "c"), (9, "", "c"),
            (10, "...", "d"), (11, "two words", "e"), (12, "two words", "f"), (None, same, "g"), (None, "no id here", "h")]
    df = spark.createDataFrame(rows, SCHEMA)
    assert len(near_duplicate_classes(df).collect()) == len(rows)
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((str(r.doc_id) for r in kept.collect())) == sorted(["3", "7", "8", "9", "10", "11", "None"])
    assert drop_near_duplicates(df.limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 180)] + [(300, 299), (299, 300), (5, 5)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "x long, y long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 180)}, 299: 299, 300: 299}


def test_chains_in_a_large_group_hold_together(spark):
    # Made-up words: copies of one text, and copies of those that are too far from the first text to link to it.
    rng = random.Random(3)
    words = [f"w{i}" for i in range(100_000)]
    base = rng.choices(words, k=200)
    texts = [base]
    for _ in range(60):
        near = base[:-5] + rng.choices(words, k=5)
        start = rng.randrange(10, 170)
        far = near[:start] + rng.choices(words, k=14) + near[start + 14:]
        texts += [near, far]
    texts = [" ".join(t) for t in texts]
    assert all(jaccard(texts[0], t) < 0.8 <= jaccard(t, n) for n, t in zip(texts[1::2], texts[2::2]))
    others = [" ".join(rng.choices(words, k=50)) for _ in range(2000)]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts + others)], SCHEMA)
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(df).collect()}
    assert sum(got[i] == 0 for i in range(len(texts))) == len(texts)


def test_blocks_compare_like_sets():
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{w}" for w in np.repeat(rng.integers(0, 3, 40), rng.integers(1, 9, 40))) for _ in range(60)]
    a, b = (column_texts(pa.array(t)) for t in (texts[:25], texts[25:] + [texts[3] + " end"]))
    idf = rng.random(1 << near_duplicates.FREQUENCY_BITS).astype(np.float32) + 0.1
    for limit in (0.3, 0.5, 0.8):
        near_duplicates.MIN_SIMILARITY, kept = limit, near_duplicates.MIN_SIMILARITY
        try:
            found = near_duplicates._first_similar(a, b, idf)
        finally:
            near_duplicates.MIN_SIMILARITY = kept
        scores = [near_duplicates._similarities(a, np.full(len(b), i), b, idf).max(axis=0) for i in range(len(a))]
        want = np.array(scores) >= limit
        assert found.tolist() == np.where(want.any(axis=0), want.argmax(axis=0), -1).tolist()
    assert found[-1] == 3


def test_copies_of_frequent_texts_share_a_bucket():
    # Made-up words; the shingles of the first text weigh a fifth of all others, as if it had been copied many times.
    rng = random.Random(8)
    words = [f"w{i}" for i in range(100_000)]
    base = rng.choices(words, k=150)
    copies = []
    for _ in range(400):
        start = rng.randrange(10, 120)
        copies.append(" ".join(base[:start] + rng.choices(words, k=12) + base[start + 12:]))
    texts = column_texts(pa.array([" ".join(base), *copies]))
    assert all(0.8 <= jaccard(" ".join(base), c) < 0.81 for c in copies)
    idf = np.ones(1 << near_duplicates.FREQUENCY_BITS, dtype=np.float32)
    found, _, before = near_duplicates.weighted_shingles(texts)
    idf[near_duplicates._cells(found[:before[1]])] = 0.2
    buckets, _, _ = near_duplicates.signatures(texts, idf, near_duplicates._tables())
    assert (buckets[1:] == buckets[0]).any(axis=1).sum() >= 398


def crowded(count, groups, shared):
    """Made-up texts that share a passage: ``groups`` groups of ``count`` texts alike, and one text like no other for each."""
    rng = random.Random(12)
    words = [f"w{i}" for i in range(100_000)]
    passage, texts = rng.choices(words, k=shared), []
    for _ in range(groups):
        own = rng.choices(words, k=200 - shared)
        texts += [passage + own[:-12] + rng.choices(words, k=12) for _ in range(count)]
        texts.append(passage + rng.choices(words, k=200 - shared))
    return [" ".join(t) for t in texts]


def groups_of(links):
    found = {}
    for r in connected_components(links).collect():
        found.setdefault(r.component, set()).add(r.node)
    return sorted(map(sorted, found.values()))


def test_a_crowded_bucket_loses_no_link(spark):
    texts = crowded(count=2, groups=40, shared=100)
    assert all(jaccard(a, b) >= 0.8 for a, b in zip(texts[::3], texts[1::3]))
    documents = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, text_key long")
    signed = documents.selectExpr("doc_id", "text_key", "array(1L) buckets")
    idf = spark.sparkContext.broadcast(near_duplicates.shingle_weights(documents))
    folder = scratch_dir(spark, "test-links")
    near_duplicates._links(documents, signed, folder, idf)
    assert groups_of(spark.read.parquet(f"{folder}/links")) == [[i, i + 1] for i in range(0, 120, 3)]


def test_texts_left_by_all_leaders_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_BYTES", 8_000)
    texts = crowded(count=3, groups=8, shared=100)
    left = spark.createDataFrame([(i, 1) for i in range(len(texts))] + [(0, 2)], "text_key long, bucket long")
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "text_key long, text string, size long")
    idf = spark.sparkContext.broadcast(near_duplicates.shingle_weights(documents))
    links = near_duplicates._links_among(left, documents, idf).filter("a != b")
    assert groups_of(links) == [[i, i + 1, i + 2] for i in range(0, 32, 4)]


def test_texts_of_leaders_are_put_together_once(spark, capsys):
    texts = crowded(count=2, groups=1, shared=100)
    documents = spark.createDataFrame([(i, t, len(t)) for i, t in enumerate(texts)], "text_key long, text string, size long")
    scores = spark.createDataFrame([(0, 1, True, False, 0.9, 0.9), (0, 2, True, False, 0.7, 0.7)],
                                   "a long, b long, a_leads boolean, b_leads boolean, weighted double, plain double")
    idf = spark.sparkContext.broadcast(near_duplicates.shingle_weights(documents))
    links = near_duplicates._links_past_leaders(scores, documents, idf)
    capsys.readouterr()
    links.explain()
    assert capsys.readouterr().out.count("Join") == 4  # each side with its blocks and texts
    assert links.count() == 0
