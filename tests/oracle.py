"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["ratings", "viewers", "movies", "friends", "weather_obs", "purchases", "book_lines", "hero_links", "hero_names"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, float(f"{v:.9g}"))
    if isinstance(v, bool):
        return (3, int(v))
    if isinstance(v, int):
        return (2, float(v)) if abs(v) < 2**53 else (4, str(v))
    if isinstance(v, decimal.Decimal):
        return (2, float(v)) if abs(v) < 2**50 else (4, str(v.normalize()))
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    if isinstance(v, datetime.datetime):
        return (6, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (6, v.isoformat())
    return (7, str(v))


def canon(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> list:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> list:
    return con.execute(sql).fetchall()


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
        assert g == w
    else:
        cg, cw = canon(got), canon(want)
        if cg != cw:
            diff = [(a, b) for a, b in zip(cg, cw) if a != b][:5]
            raise AssertionError(f"results differ, first differences: {diff}")
