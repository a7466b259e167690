"""Result comparison helpers: Spark result against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

RAW_TABLES = ["market_areas", "energy_raw", "weather_raw", "weather_payloads", "place_docs",
              "holiday_pages", "day_lengths"]


def duckdb_result(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in RAW_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in sorted(v.items())}
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _eq(a, b, rel, abs_tol):
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_eq(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_eq(a[k], b[k], rel, abs_tol) for k in a)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if len(str(a)) == 10 or len(str(b)) == 10:
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of(df) -> list[dict]:
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same_rows(spark_rows: list[dict], expected: pd.DataFrame, keys: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9, columns: list[str] | None = None):
    exp_rows = [{k: _norm(v) for k, v in r.items()} for r in expected.to_dict("records")]
    got_rows = [{k: _norm(v) for k, v in r.items()} for r in spark_rows]
    columns = columns or list(expected.columns)

    def key(r):
        return tuple((x is None, str(x)) for x in (r[k] for k in keys))

    exp_sorted = sorted(exp_rows, key=key)
    got_sorted = sorted(got_rows, key=key)
    assert len(got_sorted) == len(exp_sorted), f"row count {len(got_sorted)} != {len(exp_sorted)}"
    for g, e in zip(got_sorted, exp_sorted):
        for c in columns:
            assert _eq(g[c], e[c], rel, abs_tol), f"column {c}: got {g[c]!r}, expected {e[c]!r} in {e}"
