"""Graph jobs against plain Python versions over the same co-appearance table."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pytest

from countwise.operators import graph
from countwise.operators.graph import connected_components
from countwise.plans import heroes
from countwise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def links(request, spark, data_root):
    import os

    df = read_table(spark, os.path.join(data_root, request.param), "hero_links")
    rows = [(r[0], list(r[1])) for r in df.collect()]
    return df, rows


def _undirected(rows):
    adj = defaultdict(set)
    for h, xs in rows:
        for x in xs:
            if x != h:
                adj[h].add(x)
                adj[x].add(h)
    return adj


def _nodes(rows):
    ids = set()
    for h, xs in rows:
        ids.add(h)
        ids.update(xs)
    return ids


def test_separation_degrees(links):
    df, rows = links
    adj = _undirected(rows)
    dist, queue = {3: 0}, deque([3])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    got = {r[0]: r[1] for r in heroes.hero_separation_degrees(df).collect()}
    assert got == dist


def test_separation_from_absent_hero(links):
    df, _ = links
    assert [tuple(r) for r in heroes.hero_separation_degrees(df, start=-99).collect()] == [(-99, 0)]


def test_connected_components(links):
    df, rows = links
    parent = {n: n for n in _nodes(rows)}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for h, xs in rows:
        for x in xs:
            a, b = find(h), find(x)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for n in parent:
        members[find(n)].append(n)
    want = {n: min(group) for group in members.values() for n in group}
    got = {r[0]: r[1] for r in heroes.hero_connected_components(df).collect()}
    assert got == want


def test_pagerank_solves_the_linear_system(links):
    df, rows = links
    nodes = sorted(_nodes(rows))
    index = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    out = defaultdict(set)
    for h, xs in rows:
        out[h].update(x for x in xs if x != h)
    m = np.zeros((n, n))
    dangling = np.zeros(n)
    for u in nodes:
        if out[u]:
            for v in out[u]:
                m[index[v], index[u]] = 1.0 / len(out[u])
        else:
            dangling[index[u]] = 1.0
    # rank = (1-d)/N + d (M rank + (dangling . rank)/N); solve exactly.
    a = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    exact = exact / exact.sum()
    got = {r[0]: r[1] for r in heroes.hero_pagerank(df).collect()}
    assert set(got) == set(nodes)
    rel = max(abs(got[u] - exact[index[u]]) / exact[index[u]] for u in nodes)
    assert rel < 1e-4


def test_components_on_chains_and_isolated_ids(spark):
    # Made-up links: a long chain in shuffled id order, a self-link, an id with
    # an empty list and a small separate pair.
    import random

    ids = list(range(1000, 1300))
    random.Random(5).shuffle(ids)
    rows = [(ids[i], [ids[i + 1]]) for i in range(len(ids) - 1)]
    rows += [(7, [7]), (8, []), (20, [21]), (21, [20, 20])]
    df = spark.createDataFrame(rows, "hero_id bigint, co_heroes array<bigint>")
    got = {r[0]: r[1] for r in heroes.hero_connected_components(df).collect()}
    want = {i: 1000 for i in ids}
    want.update({7: 7, 8: 8, 20: 20, 21: 20})
    assert got == want


def test_hub_paths_give_the_same_results(spark, sf001, monkeypatch):
    # Force the shuffle join with hubs split out (no broadcast, tiny hub limit).
    from countwise.operators import graph

    df = read_table(spark, sf001, "hero_links")
    want_bfs = sorted(tuple(r) for r in heroes.hero_separation_degrees(df).collect())
    want_pr = {r[0]: r[1] for r in heroes.hero_pagerank(df).collect()}
    monkeypatch.setattr(graph, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graph, "DEFAULT_HOT_KEY_ROWS", 5)
    assert sorted(tuple(r) for r in heroes.hero_separation_degrees(df).collect()) == want_bfs
    got_pr = {r[0]: r[1] for r in heroes.hero_pagerank(df).collect()}
    assert set(got_pr) == set(want_pr)
    assert max(abs(got_pr[k] - want_pr[k]) / want_pr[k] for k in want_pr) < 1e-6


def _smallest_reachable(n, edges):
    label = list(range(n))
    for _ in range(n):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_of_many_small_graphs(spark):
    """One table holds 300 random graphs side by side, and a path whose middle node
    keeps two centres for a round."""
    rng = random.Random(5)
    edges, want = [(2, 5), (5, 4), (4, 3), (3, 1)], dict.fromkeys(range(1, 6), 1)
    for g in range(1, 301):
        own = [(rng.randrange(10), rng.randrange(10)) for _ in range(rng.randrange(14))]
        edges += [(g * 100 + a, g * 100 + b) for a, b in own]
        want |= {g * 100 + i: g * 100 + x for i, x in enumerate(_smallest_reachable(10, own))}
    nodes = spark.createDataFrame([(i,) for i in want], "id bigint")
    got = connected_components(nodes, spark.createDataFrame(edges, "src bigint, dst bigint")).collect()
    assert len(got) == len(want)
    assert {r["id"]: r["label"] for r in got} == want


def test_core_numbers_with_and_without_broadcast(spark, monkeypatch):
    """A ring of six with a full group of four hanging on it and a hub linked to all ten."""
    pairs = {(i, i % 6 + 1) for i in range(1, 7)} | {(a, b) for a in range(7, 11) for b in range(a + 1, 11)}
    pairs |= {(6, 7)} | {(i, 11) for i in range(1, 11)} | {(11, 12)}
    edges = spark.createDataFrame([*pairs, *((b, a) for a, b in pairs)], "src long, dst long")
    want = dict.fromkeys(range(1, 7), 3) | dict.fromkeys(range(7, 12), 4) | {12: 1}
    assert {r["id"]: r["core"] for r in graph.core_numbers(edges).collect()} == want
    monkeypatch.setattr(graph, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(graph, "DEFAULT_HOT_KEY_ROWS", 5)
    assert {r["id"]: r["core"] for r in graph.core_numbers(edges).collect()} == want
    assert graph.core_numbers(edges.limit(0)).isEmpty()


def test_small_graphs_take_few_tasks(spark):
    # Every task leaves shuffle files, however few edges it has.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    edges = spark.range(4).selectExpr("id AS src", "id + 1 AS dst")
    nodes = spark.range(6)
    tracker = spark.sparkContext.statusTracker()
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.sparkContext.setJobGroup("components", "")
    try:
        got = {r["id"]: r["label"] for r in connected_components(nodes, edges).collect()}
        stages = {s for j in tracker.getJobIdsForGroup("components") for s in tracker.getJobInfo(j).stageIds}
        tasks = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert got == {k: 0 if k <= 4 else k for k in range(6)}
    assert sum(n >= 64 for n in tasks) < len(tasks) / 4
