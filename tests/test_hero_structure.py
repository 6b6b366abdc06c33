"""Core numbers, backbone and reach against plain Python versions."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from countwise.plans import hero_structure
from countwise.sources.tables import read_table

MADE_UP = [(1, [2, 3, 4, 4]), (2, [3, 4, 1]), (3, [4, None]), (5, [5]), (6, []), (7, [8]), (8, [9, 4]), (10, [11]), (None, [1])]


@pytest.fixture(scope="module", params=["sf0.01", "odd", "made up"])
def links(request, spark, data_root):
    if request.param == "made up":
        table = spark.createDataFrame(MADE_UP, "hero_id long, co_heroes array<long>")
    else:
        table = read_table(spark, os.path.join(data_root, request.param), "hero_links")
    pairs, ids = Counter(), set()
    for hero, others in table.collect():
        ids |= {hero, *others} - {None}
        pairs.update((min(hero, x), max(hero, x)) for x in others if None not in (hero, x) and x != hero)
    near = {i: set() for i in ids}
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    return table, pairs, near


def test_core_numbers(links):
    table, _, near = links
    left, core, k = {i: set(x) for i, x in near.items()}, {}, 0
    while left:  # take away heroes with few links, least first
        hero = min(left, key=lambda i: len(left[i]))
        k = max(k, len(left[hero]))
        core[hero] = k
        for x in left.pop(hero):
            left[x].discard(hero)
    assert {r[0]: r[1] for r in hero_structure.hero_core_numbers(table).collect()} == core


def test_backbone(links):
    table, pairs, near = links
    group, want = {i: i for i in near}, set()
    for (a, b), n in sorted(pairs.items(), key=lambda p: (-p[1], p[0])):
        if group[a] != group[b]:
            want.add((a, b, n))
            old, new = group[a], group[b]
            group = {i: new if g == old else g for i, g in group.items()}
    assert {tuple(r) for r in hero_structure.hero_backbone(table).collect()} == want


def test_reach(links):
    table, _, near = links
    got = {(r["hero_id"], r["distance"]): r["est_heroes"] for r in hero_structure.hero_reach(table).collect()}
    assert len(got) == 3 * len(near)
    for hero in near:
        reached = {hero}
        for distance in (1, 2, 3):
            reached |= {y for x in reached for y in near[x]}
            assert abs(got[hero, distance] - len(reached)) <= 0.15 * len(reached)
        assert got[hero, 1] <= got[hero, 2] <= got[hero, 3]
