"""Comparison helpers: Spark results against DuckDB statements over the same tables."""

from __future__ import annotations

import math

import duckdb

GAME_TABLES = ("heroes", "lobbies", "cluster_regions", "matches")


def duck_rows(sql: str, folder: str, tables=GAME_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, [tuple(r) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same(spark_df, sql: str, folder: str, ordered: bool = False, tables=GAME_TABLES) -> None:
    cols, expected = duck_rows(sql, folder, tables)
    got = [tuple(r) for r in spark_df.collect()]
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    else:
        assert normalise(got) == normalise(expected)
