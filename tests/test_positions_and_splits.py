"""File-order positions and splits: exact against plain Python on the same rows,
with group limits small enough that the bucketed (heavy-key) path runs."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from countwise.operators.positions import global_position, prior_running_max, row_sequence, sorted_position
from countwise.sources.tables import read_table

SMALL = [
    (0, 1, 10, 5, 109), (1, 2, 10, 3, 108), (2, 1, 20, 4, 107), (3, 3, 30, 3, 106), (4, 1, 30, 1, 105),
    (5, 2, 20, 5, 104), (6, 3, 10, 3, 103), (7, 2, 30, 4, 102), (8, 1, 40, 2, 101), (9, 4, 10, 5, 100),
]
SCHEMA = "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint"


@pytest.fixture(scope="module")
def ratings01(spark, sf001):
    return read_table(spark, sf001, "ratings")


@pytest.fixture(scope="module")
def python_rows(ratings01):
    return sorted(tuple(r) for r in ratings01.select("line_no", "user_id", "rated_at").collect())


@pytest.mark.parametrize("limit", [700, 1_000_000])
def test_row_sequence_matches_python(ratings01, python_rows, limit):
    seq = row_sequence(ratings01.select("line_no", "user_id"), "line_no", ["user_id"], "seq", 1, max_group_rows=limit)
    got = {r[0]: r[1] for r in seq.select("line_no", "seq").collect()}
    counter = defaultdict(int)
    for line_no, user, _ in python_rows:
        counter[user] += 1
        assert got[line_no] == counter[user]


@pytest.mark.parametrize("limit", [5_000, 1_000_000])
def test_global_position_matches_python(ratings01, python_rows, limit):
    pos = global_position(ratings01.select("line_no"), "line_no", "pos", max_group_rows=limit)
    got = {r[0]: r[1] for r in pos.collect()}
    assert [got[line_no] for line_no, _, _ in python_rows] == list(range(len(python_rows)))


@pytest.mark.parametrize("limit", [5_000, 1_000_000])
def test_prior_running_max_matches_python(ratings01, python_rows, limit):
    out = prior_running_max(ratings01.select("line_no", "rated_at"), "line_no", "rated_at", "m", max_group_rows=limit)
    got = {r[0]: r[1] for r in out.select("line_no", "m").collect()}
    best = None
    for line_no, _, t in python_rows:
        assert got[line_no] == best
        if t is not None:
            best = t if best is None else max(best, t)


def test_sorted_position_composite_order(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(200)], "a int, b int").repartition(5)
    out = sorted_position(df, [F.desc("a"), F.asc("b")], "p", start=2).collect()
    want = sorted(((r["a"], r["b"]) for r in out), key=lambda t: (-t[0], t[1]))
    got = sorted(out, key=lambda r: r["p"])
    assert [(r["a"], r["b"]) for r in got] == want
    assert [r["p"] for r in got] == list(range(2, 202))
