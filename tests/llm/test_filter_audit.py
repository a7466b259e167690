import re
from itertools import permutations

import numpy as np
import pytest

from gridcast.llm import filter_audit

WORDS = [f"w{i}" for i in range(60)]
# Made-up texts, each with its own mix of failures; some repeat.
TEXTS = ["", None, " ".join(WORDS), " ".join(WORDS), " ".join(WORDS) + " #", "a b c", "A B C", "a b c", " \t\n",
         " ".join(WORDS[:10] * 6), " ".join(WORDS[:10] * 6) + " 5%", "AB " + " ".join(WORDS), "É" * 40, "Word word WORD *",
         " ".join(w.upper() for w in WORDS), "x" * 100_000, " ".join(WORDS)]


def brute_force(rows, labels):
    """The whole report from the definitions of the filters."""
    facts = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and j < i for j, t, _ in rows)}
        facts.append((source or "", fails, labels.get(i, (0, 0))))
    out = {}
    for part in {f[0] for f in facts}:
        own, shapley = [f for f in facts if f[0] == part], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(d[1][f] for d in own) - len(gone),
                    sum(d[1][f] and sum(d[1].values()) == 1 for d in own),
                    sum(d[2][0] == 1 for d in gone), sum(d[2][1] == 1 for d in gone)]
        for (p, order, step), row in out.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return out


def test_report_equals_brute_force(spark):
    rows = [(3 * i + j, text, [None, "", "one", "two"][(i + j) % 4]) for i, text in enumerate(TEXTS) for j in range(2)]
    labels = {i: ((i // 2) % 3, i % 2) for i, _, _ in rows if i % 5}
    docs = spark.createDataFrame([(i, t, s, 0.5) for i, t, s in rows], "doc_id long, text string, source string, mask double")
    marks = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_orders(filter_audit.failure_cells(docs, marks)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == brute_force(rows, labels)
    assert len(got) == 3 * 120 * 5


def test_survivors_of_every_set():
    rng = np.random.default_rng(1)
    masks, counts = rng.integers(0, 16, 40), rng.integers(0, 9, (40, 2))
    states = filter_audit.survivors(masks, counts, 4)
    for chosen in range(16):
        assert (states[chosen] == counts[(masks & chosen) == 0].sum(axis=0)).all()


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "same", "s"), (1, "same", "s"), (None, "same", "s"), (None, "other", "s"), (None, "other", "s")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    cells = {r["mask"]: (r.n, r.good, r.toxic) for r in filter_audit.failure_cells(docs, labels).collect()}
    assert cells == {1: (2, 1, 1), 17: (3, 1, 1)}
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs.limit(0), labels)).count() == 0
    assert filter_audit.audit_orders(filter_audit.failure_cells(docs, labels.limit(0))).count() == 600


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_all_steps_add_up(spark, request, folder):
    root = request.getfixturevalue(folder)
    total = spark.read.parquet(f"{root}/documents.parquet").count()
    report = filter_audit.document_filter_audit(spark, root).toPandas()
    assert (report[report.step == 1].groupby("filter_order")[["kept", "removed"]].sum().sum(axis=1) == total).all()
    last = report[report.step == 5].groupby("part")["kept"]
    assert (last.min() == last.max()).all()
