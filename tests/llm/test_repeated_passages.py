import hashlib
import random
from collections import Counter

import pytest

from gridcast.llm import repeated_passages
from gridcast.llm.repeated_passages import remove_repeats

SCHEMA = "doc_id long, text string, start string"


def expected(rows):
    texts = [(t or "").encode() for _, t, _ in rows]
    seen = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    out = []
    for (i, _, _), t in zip(rows, texts):
        gone = bytearray(len(t))
        for k in range(len(t) - 199):
            if seen[t[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(t, gone) if not g)
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(t)))
        out.append((i, len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def corpus():
    rng = random.Random(5)
    words = ["the", "größe", "wh", "ing", "élan", "st", "on", "re", "tion"]

    def text(n):
        return " ".join("".join(rng.choices(words, k=3)) for _ in range(n))

    passage, base = text(40), text(150)
    texts = [None, "", "short", "a" * 199, "b" * 200, "c" * 260, "xy" * 300, base, base, "\0" * 230]
    texts += [text(rng.randint(1, 60)) + passage + text(rng.randint(1, 60)) for _ in range(30)]
    for _ in range(20):
        k = rng.randrange(len(base) - 5)
        texts.append(base[:k] + text(1) + base[k + 5:])
    texts += [text(80) for _ in range(20)] + [passage[:150] + text(30), passage[20:230]]
    return [(i, t, "x") for i, t in enumerate(texts)] + [(3, base, None), (None, base[:300], None), (None, base[:300], None)]


@pytest.mark.parametrize("most", [2000, 3])
def test_equals_brute_force(spark, monkeypatch, most):
    monkeypatch.setattr(repeated_passages, "MAX_CONTEXTS", most)
    rows = corpus()
    got = remove_repeats(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got), key=str) == expected(rows)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
