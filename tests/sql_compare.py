"""Helpers comparing a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from loadpanel.sources.tables import RAW_TABLES, table_path


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = table_path(data_dir, name)
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(t):
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in t)


def normalise(rows, cols: list[str]) -> list[tuple]:
    out = [tuple(_norm(r[i]) for i in range(len(cols))) for r in rows]
    return sorted(out, key=_key)


def _close(x, y, tol):
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= tol * max(1.0, abs(x))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return x == y


def assert_same(spark_df, data_dir: str, sql: str, float_tol: float = 1e-6) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    got = spark_df.select(*cols).collect()
    e = normalise(expected, cols)
    g = normalise([tuple(r) for r in got], cols)
    assert len(e) == len(g), f"row counts differ: duckdb {len(e)} spark {len(g)}"
    for a, b in zip(e, g):
        for x, y, c in zip(a, b, cols):
            assert _close(x, y, float_tol), f"{c}: {x!r} != {y!r} in {a} vs {b}"
