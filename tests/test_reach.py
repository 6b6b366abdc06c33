"""Estimates of how many nodes are reached, on sets of many sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from countwise.operators import reach


def test_estimates_are_close_at_every_size():
    ids = np.arange(400_000, dtype=np.int64) * 7
    batch = pa.RecordBatch.from_arrays([pa.array(ids)], names=["id"])
    merged, n = np.zeros(reach.REGISTERS, np.uint8), 0
    for one in reach._sketches_of_one([batch]):
        for sketch in one.column(1):
            merged = np.maximum(merged, np.frombuffer(sketch.as_buffer(), np.uint8))
            n += 1
            if n > reach.FEW and n % 1000 in (0, 100):
                assert abs(reach._estimates(merged[None])[0] - n) < 0.1 * n
    assert n == len(ids)


def test_a_sketch_is_sent_once_to_a_block(spark):
    near = spark.range(100).selectExpr("id AS src").crossJoin(spark.range(100).selectExpr("id AS dst"))
    routes = reach._routes(near, 4).collect()
    assert len(routes) == 400  # 10,000 links
    assert sorted((x, r["id"]) for r in routes for x in r["takers"]) == [(x, y) for x in range(100) for y in range(100)]


def test_sets_of_few_nodes_are_exact(spark):
    pairs = [(i, i + 1) for i in range(0, 3000) if i % 7]  # paths of seven nodes
    edges = spark.createDataFrame(pairs + [(b, a) for a, b in pairs], "src long, dst long")
    nodes = spark.range(1, 3001).where("id % 7 <> 0 OR id < 3000")
    got = {(r["id"], r["distance"]): r["reached"] for r in reach.reached_nodes(nodes, edges, 3).collect()}
    for i in range(1, 2990):
        first = (i - 1) // 7 * 7 + 1
        for d in (1, 2, 3):
            assert got[i, d] == min(i + d, first + 6) - max(i - d, first) + 1


def test_neighbourhoods_of_up_to_192_nodes_are_exact(spark):
    n = 150
    edges = spark.range(n).selectExpr("id AS src").crossJoin(spark.range(n).selectExpr("id AS dst")).where("src <> dst")
    assert {r["reached"] for r in reach.reached_nodes(spark.range(n), edges, 2).collect()} == {float(n)}
