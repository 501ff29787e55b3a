"""Compare a Spark DataFrame with SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _plain(v):
    if hasattr(v, "item") and not isinstance(v, (str, bytes, list, tuple)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def _key(v):
    v = _plain(v)
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (list, tuple)):
        return (3, tuple(_key(x) for x in v))
    return (4, str(v))


def _close(a, b) -> bool:
    a, b = _plain(a), _plain(b)
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_rows_match(got, expected):
    """Same multiset of rows; floats equal to a relative 1e-9."""
    assert len(got) == len(expected), f"{len(got)} rows against {len(expected)}"
    a = sorted(got, key=lambda r: tuple(_key(v) for v in r))
    b = sorted(expected, key=lambda r: tuple(_key(v) for v in r))
    for x, y in zip(a, b):
        if not all(_close(u, v) for u, v in zip(x, y)):
            raise AssertionError(f"row differs: {x} against {y}")


def assert_matches(df, folder: str, sql: str):
    """The DataFrame has the SQL's column names and rows."""
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    assert_rows_match([tuple(r) for r in df.collect()], expected)
