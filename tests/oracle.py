"""Comparing a Spark result with DuckDB running a query's reference SQL over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _sort_key(row) -> str:
    """Rows are aligned by their values with floats shortened, so float noise cannot reorder them."""
    def short(v):
        if isinstance(v, float):
            return f"{v:.6g}"
        if isinstance(v, tuple):
            return tuple(short(x) for x in v)
        return v
    return repr(short(row))


def rows(values) -> list:
    return sorted((tuple(norm(x) for x in r) for r in values), key=_sort_key)


def same_value(a, b) -> bool:
    """Equal, with floats compared to a relative and absolute tolerance of 1e-9."""
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same_value(x, y) for x, y in zip(a, b))
    return a == b


def assert_same(df, con, sql: str) -> None:
    got = rows(df.collect())
    rel = con.sql(sql)
    want = rows(rel.fetchall())
    assert list(df.columns) == list(rel.columns), (df.columns, rel.columns)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not same_value(g, w)]
    assert not bad, bad[:5]
