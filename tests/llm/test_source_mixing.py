import math

import pytest

from gridcast.llm.source_mixing import mix_documents, mixed_documents

SCHEMA = "doc_id long, source string, text string, pass string"


def rows(sizes):
    made, i = [], 0
    for source, n in sizes.items():
        for _ in range(n):
            made.append((i, source, "a b  c d e " * (1 + i % 3), "clash"))
            i += 1
    return made


def tokens(text):
    return len((text or "").split())


@pytest.mark.parametrize("limits", [(0.9, 100.0), (0.999, 2.0)])
def test_budget_follows_the_target_weights(spark, limits):
    data = rows({"hot": 4000, None: 900, "b": 500, "c": 100})
    own = {s: sum(tokens(r[2]) for r in data if r[1] == s) for s in ("hot", None, "b", "c")}
    total = sum(own.values())
    mix = [r.asDict() for r in mix_documents(spark.createDataFrame(data, SCHEMA), *limits).collect()]
    got = {s: sum(r["n_tokens"] for r in mix if r["source"] == s) for s in own}

    def weights(a):
        z = sum((n / total) ** a for n in own.values())
        return {s: (n / total) ** a / z for s, n in own.items()}

    def good(a):
        w = weights(a)
        return -sum(x * math.log(x) for x in w.values()) >= limits[0] * math.log(4)

    fine = [a / 2000 for a in range(2001)]
    least = min(a for a in fine if max(weights(a)[s] * total / own[s] for s in own) <= limits[1])
    exponent = max(least, max(a for a in fine if good(a)))
    for s, w in weights(exponent).items():
        assert abs(got[s] - w * total) <= 0.002 * total + 15, s
        seen = {}
        for r in mix:
            if r["source"] == s:
                seen[r["doc_id"]] = seen.get(r["doc_id"], 0) + 1
        assert max(seen.values()) - (min(seen.values()) if len(seen) == sum(x[1] == s for x in data) else 0) <= 1
    orders = {p: [r["doc_id"] for r in sorted(mix, key=lambda r: (r["block_order"], r["position"]))
                  if r["source"] == "c" and r["pass"] == p] for p in (1, 2)}
    assert orders[1] != orders[2][:len(orders[1])]


def test_documents_keep_columns_and_odd_rows(spark):
    data = [(1, "a", None, None), (2, "a", "x y", "p"), (2, "a", "x y", "p"), (None, None, "z", None), (3, "b", "", "q")]
    df = spark.createDataFrame(data, SCHEMA)
    out = mixed_documents(df)
    assert out.columns == ["mix_pass", *df.columns]
    assert {r.source for r in out.collect()} <= {"a", None}
    assert mixed_documents(df.limit(0)).count() == 0
    again = mixed_documents(out)
    assert again.columns == out.columns and again.count() > 0
    assert mix_documents(df.limit(0)).count() == 0
