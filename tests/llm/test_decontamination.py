import hashlib
import re

from gridcast.llm.decontamination import drop_contaminated, find_contamination

DOCS, ITEMS = "doc_id long, text string, n_words string", "item_id long, text string"


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, t in items:
        w = words(t)
        for k in range(max(1, len(w) - 9)) if w else ():
            run = w[k:k + 10]
            for i in range(len(own) - len(run) + 1):
                if own[i:i + len(run)] == run:
                    hit.update(range(i, i + len(run)))
                    found.add(str(item))
    return len(own), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


LONG = " ".join(f"w{i}" for i in range(25))
ITEM_ROWS = [(2, LONG), (10, LONG.upper()), (3, "Élan vital, 7"), (4, None), (5, "  !"), (6, LONG[20:])]
TEXTS = [None, "", "...", LONG, f"x {LONG[3:60]} y", "élan vital 7", "Élan-vital 7 Élan vital 7",
         " ".join(f"w{i}" for i in range(9)), f"{LONG} and {LONG}" * 40, LONG]


def test_equals_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, LONG, "x"), (3, "other", "x")], DOCS)
    items = spark.createDataFrame(ITEM_ROWS, ITEMS)
    got = sorted(tuple(r)[:6] for r in find_contamination(docs, items).collect())
    want = [(i, *expected(t, ITEM_ROWS)) for i, t in [*enumerate(TEXTS), (3, LONG), (3, "other")]]
    assert got == sorted(want)


def test_stage_keeps_clean_rows_and_columns(spark):
    rows = [(1, LONG, "a"), (1, "clean", "b"), (None, None, None), (None, LONG, "c"), (2, "clean", "d"), (2, "clean", "d")]
    docs, items = spark.createDataFrame(rows, DOCS), spark.createDataFrame(ITEM_ROWS, ITEMS)
    kept = drop_contaminated(docs, items)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], *rows[4:]], key=str)
    assert drop_contaminated(docs, items.limit(0)).count() == len(rows)
    assert drop_contaminated(docs.limit(0), items).count() == 0
