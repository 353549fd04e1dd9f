"""Comparison helpers for tests."""

import math

import duckdb


def duck(folder, sql, tables=("text_lines", "record_feed", "table_decls", "catalog_options")):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x) for x in (norm(v) for v in row))


def as_multiset(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows), key=key)


def assert_same_rows(spark_df, duck_rows):
    got = as_multiset(tuple(r) for r in spark_df.collect())
    want = as_multiset(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file functions can use the path."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path
