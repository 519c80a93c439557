"""Comparison of Spark results with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ("assignments", "boq_norms", "projects", "export_files", "project_norms")


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_canon(x) for x in v)
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return float(v)
    return v


def rows_of(df: pd.DataFrame) -> Counter:
    df = df.astype(object).where(pd.notna(df), None)
    return Counter(tuple(_canon(v) for v in r) for r in df.itertuples(index=False, name=None))


def _close(a: tuple, b: tuple) -> bool:
    return all(math.isclose(x, y, rel_tol=1e-8) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b))


def _unmatched(left: Counter, right: Counter) -> tuple[list, list]:
    """Rows of each side without a partner on the other; sums may round to different last digits."""
    def order(row: tuple) -> tuple:
        return tuple(str(v) for v in row if not isinstance(v, float)), tuple(v for v in row if isinstance(v, float))

    a, b = (sorted(d.elements(), key=order) for d in (left - right, right - left))
    if len(a) == len(b) and all(map(_close, a, b)):
        return [], []
    return a, b


def assert_same(got: pd.DataFrame, expected: pd.DataFrame, show: int = 5) -> None:
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = rows_of(got), rows_of(expected)
    extra, missing = _unmatched(g, e)
    if extra or missing:
        raise AssertionError(
            f"rows differ: got {sum(g.values())}, expected {sum(e.values())}\n"
            f"unexpected: {extra[:show]}\nmissing: {missing[:show]}"
        )
