"""Whitening and clustering of embeddings against plain numpy versions."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from countwise.llm import clustering, eigen
from countwise.llm.clustering import cluster_vectors
from countwise.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component string, id string, cluster string"
NAN, INF = float("nan"), float("inf")


def _rows(n: int, d: int, seed: int = 0) -> list[tuple]:
    rng = np.random.default_rng(seed)
    values = rng.normal(size=(n, d)) @ np.diag(1 / np.arange(1, d + 1)) @ rng.normal(size=(d, d)) / 9
    return [(k, [float(x) for x in row.astype(np.float32)], "", "", "") for k, row in enumerate(values)]


def _odd(d: int) -> list[tuple]:
    ones = [0.5] * (d - 1)
    return [
        (900, None, "", "", ""), (901, [], "", "", ""), (902, [*ones, None], "", "", ""), (903, [*ones, NAN], "", "", ""),
        (904, [*ones, INF], "", "", ""), (905, [*ones, -INF], "", "", ""), (906, ones, "", "", ""), (907, [*ones, 3e38], "", "", ""),
    ]


@pytest.mark.parametrize("kind", ["random", "equal", "blocks", "one", "rank", "zero"])
def test_leading_eigenvectors(kind):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(40, 40))
    a = {
        "random": a + a.T, "equal": 3.0 * np.eye(40), "blocks": np.kron(np.eye(10), np.ones((4, 4))), "one": np.eye(1),
        "rank": np.outer(a[0], a[0]), "zero": np.zeros((5, 5)),
    }[kind]
    values, axes = eigen.leading(a, 8)
    k = min(8, len(a))
    assert np.allclose(values, np.sort(np.linalg.eigvalsh(a))[::-1][:k], atol=1e-12 * max(1, np.abs(a).max() * len(a)))
    assert np.allclose(axes @ axes.T, np.eye(k), atol=1e-12)
    assert np.allclose(a @ axes.T, axes.T * values, atol=1e-12 * max(1, np.abs(a).max() * len(a)))


def test_whitened_components(spark):
    d, rows = 20, _rows(700, 20)
    table = spark.createDataFrame(rows + _odd(d), SCHEMA).repartition(5)
    got = whiten(table).collect()
    x = np.floor(1024 * np.array([r[1] for r in rows], np.float64)).astype(int) + 100_000
    n, total = len(x), x.sum(0)
    centred = x - total / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 8 * n
    white = np.zeros((n, 8))
    for r in got:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["deviation"] == ((n * x[r["vec_id"]] - total) ** 2).sum()
        assert math.isclose(r["explained"], values[-r["component"]] / values.sum(), rel_tol=1e-9)
    for k in range(8):
        want = centred @ axes[:, -1 - k] / math.sqrt(values[-1 - k])
        assert np.allclose(white[:, k], want * np.sign(want @ white[:, k]), atol=1e-8)


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(k, [0.25, 1.0], "", "", "") for k in range(4)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.where("false")).count() == 0
    line = spark.createDataFrame([(k % 3, [float(k), 1.0], "", "", "") for k in range(5)], SCHEMA)
    assert {r["component"] for r in whiten(line).collect()} == {1}


def test_clusters_match_a_plain_version(spark):
    rows = _rows(500, 64, 4)
    rows += [(1000 + k, rows[7][1], "", "", "") for k in range(300)]  # one vector many times
    table = spark.createDataFrame(rows + _odd(64) + [(None, rows[0][1], "", "", "")], SCHEMA).repartition(6)
    got = {r["vec_id"]: r for r in cluster_vectors(table).collect()}
    x = {r[0]: np.floor(256 * np.array(r[1], np.float64)).astype(int) for r in rows}
    centres = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]]

    def assign():
        out = {}
        for i, v in x.items():
            apart = [int(((v - c) ** 2).sum()) for c in centres]
            out[i] = (apart.index(min(apart)), min(apart))
        return out

    for _ in range(5):
        where = assign()
        for c in range(40):
            members = [x[i] for i in x if where[i][0] == c]
            if members:
                centres[c] = sum(members) // len(members)
    where = assign()
    assert set(got) == set(x)
    for i, (c, apart) in where.items():
        name = hashlib.sha256(",".join(str(v) for v in centres[c]).encode()).hexdigest()
        inertia = sum(a for k, a in where.values() if k == c)
        assert tuple(got[i]) == (i, c, apart, inertia, sum(a for _, a in where.values()), name)


def test_few_vectors_and_wide_blocks(spark):
    few = spark.createDataFrame([(k, [float(k % 2)] * 64, "", "", "") for k in range(5)], SCHEMA)
    assert {r["distance"] for r in cluster_vectors(few).collect()} == {0}
    assert cluster_vectors(few.where("false")).count() == 0
    matrix = np.array([[1, 2, 3], [1, 2, 3], [4, 2, 3]])
    (block,) = clustering._encode(matrix)
    assert len(block.entries) == 2 and (block.entries[block.codes] == matrix).all()
