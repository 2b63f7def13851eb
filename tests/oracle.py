"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb

TABLES = ["text_lines", "books", "dated_works", "links", "movies", "ratings", "points",
          "search_requests", "serve_requests"]


def _norm(v, places=6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def assert_same(df, sql: str, base_dir: str, places: int = 6) -> int:
    con = duck(base_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = sorted((_norm(r, places) for r in res.fetchall()), key=_key)
    got = sorted((_norm(tuple(r), places) for r in df.collect()), key=_key)
    assert df.columns == cols
    assert got == want
    return len(got)
