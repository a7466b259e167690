from gridcast.plans import day_lengths
from gridcast.sources.tables import DAY_LENGTHS_SCHEMA
from tests.compare import rows_of

# Day lengths invented for the test: longest in June, shortest in December.
MINUTES = [500 + 80 * min(m, 12 - m) + 3 * (m == 5) for m in range(1, 13)]


def _table(spark):
    texts = [f"{m // 60}:{m % 60:02d}" for m in MINUTES]
    rows = [("XA", i + 1, f"m{i + 1}", t) for i, t in enumerate(texts)]
    rows += [("XB", 1, "Januar", "8:52"), ("XB", 2, "Februar", "8"), ("XB", 3, "März", "a:10"),
             ("XB", 4, "April", None), ("XB", 5, "Mai", " 9:30"), ("XB", 6, "Juni", "8:52")]
    return spark.createDataFrame(rows, DAY_LENGTHS_SCHEMA)


def test_minutes_parse(spark):
    got = {(r["country"], r["month_index"]): (r["minutes"], r["parsed"], r["plausible"])
           for r in rows_of(day_lengths.day_length_minutes(_table(spark)))}
    assert got[("XB", 1)] == (532, True, True)
    assert got[("XB", 2)] == (None, False, False)
    assert got[("XB", 3)] == (None, False, False)
    assert got[("XB", 4)] == (None, False, False)
    assert got[("XB", 5)] == (570, True, True)


def test_extremes_and_ties(spark):
    got = {(r["country"], r["extreme"]): (r["month_index"], r["minutes"])
           for r in rows_of(day_lengths.day_length_extremes(_table(spark)))}
    assert got[("XA", "max")] == (6, 980) and got[("XA", "min")] == (12, 500)
    assert got[("XB", "max")] == (5, 570) and got[("XB", "min")] == (1, 532)


def test_trend_matches_brute_force(spark):
    import numpy as np
    got = {r["country"]: r["corr"] for r in rows_of(day_lengths.day_length_trend(_table(spark)))}
    expected = np.corrcoef(np.arange(1, 13), MINUTES)[0, 1]
    assert abs(got["XA"] - expected) < 1e-12


def test_profile_sections(spark):
    prof = day_lengths.profile_day_lengths(_table(spark))
    sections = {r["section"] for r in rows_of(prof)}
    assert sections == {"missing", "rows", "invalid", "describe", "extremes", "trend"}
    inv = {r["statistic"]: r["value"] for r in rows_of(prof.filter("scope = 'XB' and section = 'invalid'"))}
    assert inv == {"n_unparsed": 3.0, "n_implausible": 3.0}
