"""Iterative graph operators on edge tables ``(src, dst)``.

Each iteration is one join plus one aggregate; the loop on the Spark driver
only reads a scalar per round (is anything left to do?). Lineage is cut with
``checkpoint()`` into the shared checkpoint folder (every round, or every few
PageRank rounds), so a lost executor recomputes at most those rounds and plans
stay small.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.lookup import (
    DEFAULT_BROADCAST_BYTES,
    DEFAULT_BROADCAST_ROWS,
    DEFAULT_HOT_KEY_ROWS,
    broadcast_if_small,
    enrich,
    split_skew_join,
)
from countwise.session import checkpoint_root


# PageRank rounds between checkpoints, each with a test of convergence (other
# loops checkpoint every round).
ROUNDS_PER_CHECK = 5
# Edges that a task takes before the rounds of connected_components use more tasks than cores.
EDGES_PER_TASK = 250_000


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _heavy_sources(edges: DataFrame) -> DataFrame | None:
    """Sources with more than ``DEFAULT_HOT_KEY_ROWS`` edges (at most
    edges / that many), written once; None when there are none."""
    heavy = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg")).where(F.col("_deg") > DEFAULT_HOT_KEY_ROWS)
    heavy = _cut(heavy.select("src"))
    return None if heavy.isEmpty() else heavy


def _edges_from(edges: DataFrame, table: DataFrame, heavy: DataFrame | None, small: bool) -> DataFrame:
    """``edges`` joined to ``table`` (unique on ``src``): by broadcast when the
    table is known to be small, else by a shuffle join with heavy sources split
    out, so a hub's edges never fill one shuffle partition."""
    if small:
        return edges.join(F.broadcast(table), "src")
    if heavy is None:
        return edges.join(table, "src")
    return split_skew_join(edges, table, "src", "inner", hot_keys=heavy)


def adjacency_entries(links: DataFrame, node: str = "hero_id", neighbors: str = "co_heroes") -> DataFrame:
    """One row ``(src, dst)`` per list entry, repeats and self-links kept."""
    return links.select(F.col(node).alias("src"), F.explode(neighbors).alias("dst"))


def undirected_edges(links: DataFrame, node: str = "hero_id", neighbors: str = "co_heroes") -> DataFrame:
    """Distinct undirected edges in both directions, self-links dropped."""
    e = adjacency_entries(links, node, neighbors).where(F.col("src") != F.col("dst"))
    both = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def all_nodes(links: DataFrame, node: str = "hero_id", neighbors: str = "co_heroes") -> DataFrame:
    """Every id that occurs as a node or inside a neighbour list, once."""
    ids = links.select(F.col(node).alias("id")).unionByName(
        links.select(F.explode(neighbors).alias("id"))
    )
    return ids.distinct()


def bfs_distances(edges: DataFrame, start: int) -> DataFrame:
    """Fewest edges from ``start`` to every reachable node (``start`` itself 0).

    One round per distance: the newest frontier is joined to the edges, ids
    already reached are removed with an anti-join, and the grown table is
    checkpointed; the loop stops when a round adds nothing."""
    spark = edges.sparkSession
    visited = _cut(spark.createDataFrame([(start, 0)], "id bigint, distance int"))
    edges = _cut(edges.select("src", "dst"))  # read once per round from the checkpoint
    heavy = _heavy_sources(edges)
    reached, depth, frontier_size = 1, 0, 1
    while True:
        depth += 1
        frontier = visited.where(F.col("distance") == depth - 1).select(F.col("id").alias("src"))
        small = frontier_size <= DEFAULT_BROADCAST_ROWS and frontier_size * 8 <= DEFAULT_BROADCAST_BYTES
        step = _edges_from(edges, frontier, heavy, small).select(F.col("dst").alias("id")).distinct()
        fresh = step.join(visited.select("id"), "id", "left_anti").withColumn("distance", F.lit(depth))
        visited = _cut(visited.unionByName(fresh))
        now = visited.count()
        if now == reached:
            return visited
        reached, frontier_size = now, now - reached


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``label`` = smallest node id of each node's connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", SoCC 2014) rewire the edges, keeping
    every component connected and its minimum inside it, until the edges form
    one star per component centred on its minimum. The number of rounds grows
    with the logarithm of the component size, not with its diameter.

    ``edges`` are ``(src, dst)`` pairs read as undirected; ``nodes`` are all ids
    (``id``), including those without edges.

    No round adds edges, so their first number tells how many tasks are worth
    their shuffle files and whether a row per node may be broadcast.
    """
    # Orient every edge from the larger id to the smaller one.
    e = edges.where(F.col("src") != F.col("dst")).select(
        F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    ).distinct()
    e = _cut(e)
    n, spark = e.count(), e.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(n / EDGES_PER_TASK))
    few = tasks < int(spark.conf.get("spark.sql.shuffle.partitions"))
    small = 2 * n <= DEFAULT_BROADCAST_ROWS and 2 * n * 16 <= DEFAULT_BROADCAST_BYTES

    def packed(df: DataFrame) -> DataFrame:
        return df.coalesce(tasks) if few else df

    def with_lowest(edges: DataFrame, low: DataFrame) -> DataFrame:
        return edges.join(F.broadcast(low), "a") if small else enrich(edges, low, "a", "inner")

    e = packed(e)
    while True:
        # Large star: each node links its larger neighbours to the smallest id
        # of its closed neighbourhood.
        both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m"))
        low = packed(low.select("a", F.least("a", "m").alias("m")))
        e = packed(with_lowest(both, low).where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("m").alias("b")
        ).distinct())
        # Small star: each node links itself and its smaller neighbours to the
        # smallest of them.
        low = packed(e.groupBy("a").agg(F.min("b").alias("m")))
        with_low = with_lowest(e, low)
        e = with_low.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")).unionByName(
            low.select("a", F.col("m").alias("b"))
        ).distinct()
        e = _cut(packed(e))
        # Stars: no id is both a leaf (larger end) and a centre (smaller end), and
        # every leaf has one centre.
        ends = e.select(F.col("a").alias("x"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            e.select(F.col("b").alias("x"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        )
        roles = ends.groupBy("x").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if roles.where((F.col("up") > 1) | ((F.col("up") > 0) & (F.col("down") > 0))).isEmpty():
            break
    centre = e.select(F.col("a").alias("id"), F.col("b").alias("label"))
    return nodes.join(centre, "id", "left").select("id", F.coalesce(F.col("label"), F.col("id")).alias("label"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """``core`` of each node ``id`` with edges: the largest k for which some group of nodes
    contains it and links each of its members to at least k others in the group.

    ``edges`` are distinct and stand in both directions. Every node starts from its number of
    edges. In each round a node takes the largest h for which h of its neighbours have at
    least h. Values only fall, so they are final once their sum stays. Neighbours are counted
    by value where the edges lie, so a hub is never gathered whole.
    """
    edges = _cut(edges.select("src", "dst").repartitionByRange("dst", "src"))
    cores = _cut(edges.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("core")))
    n, total = cores.agg(F.count(F.lit(1)), F.sum("core")).first()
    small = n <= DEFAULT_BROADCAST_ROWS and n * 16 <= DEFAULT_BROADCAST_BYTES
    heavy = None if small else _heavy_sources(edges)
    at_least = F.sum("n").over(Window.partitionBy("dst").orderBy(F.desc("core")))
    while n:
        known = _edges_from(edges, cores.select(F.col("id").alias("src"), "core"), heavy, small)
        counts = known.groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select(F.col("dst").alias("id"), F.least("core", at_least).alias("h"))
        cores = _cut(reached.groupBy("id").agg(F.max("h").alias("core")))
        before, total = total, cores.agg(F.sum("core")).first()[0]
        if total == before:
            break
    return cores


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 5e-6
) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly.

    ``edges`` are distinct directed ``(src, dst)`` without self-links. What dangling
    nodes give to all others only scales the ranks, so the rounds solve
    ``x = 1 + damping * sum(x / out)`` and the result is scaled to sum to 1.
    Rounds go on until the largest relative change of any rank is below ``tol``,
    which leaves an error of at most ``tol * damping / (1 - damping)`` before scaling.
    """
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id"), F.lit(None).cast("double").alias("rank"))
    # The rank table has exactly n rows, so whether it may be broadcast to the
    # edge side is known once, without a check per round.
    small = n <= DEFAULT_BROADCAST_ROWS and n * 24 <= DEFAULT_BROADCAST_BYTES
    edges = _cut(edges.select("src", "dst"))
    heavy = None if small else _heavy_sources(edges)
    out_deg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out"))
    weighted = _cut(
        _edges_from(edges, out_deg, heavy, small).select("src", "dst", (F.lit(damping) / F.col("out")).alias("w"))
    )
    nodes = _cut(nodes.select("id"))
    teleport = nodes.select("id", F.lit(1.0).alias("c"))
    ranks = nodes.select("id", F.lit(1.0 / (1.0 - damping)).alias("rank"))

    def sent(ranks: DataFrame) -> DataFrame:
        by_src = ranks.select(F.col("id").alias("src"), "rank")
        moved = _edges_from(weighted, by_src, heavy, small)
        return moved.select(F.col("dst").alias("id"), (F.col("rank") * F.col("w")).alias("c")).unionByName(teleport)

    while True:
        for _ in range(ROUNDS_PER_CHECK - 1):
            ranks = sent(ranks).groupBy("id").agg(F.sum("c").alias("rank"))
        # The last round of a block also carries the rank before it.
        old = ranks.select("id", F.lit(0.0).alias("c"), F.col("rank").alias("old"))
        both = sent(ranks).withColumn("old", F.lit(None).cast("double")).unionByName(old)
        ranks = _cut(both.groupBy("id").agg(F.sum("c").alias("rank"), F.max("old").alias("old")))
        change = F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
        stats = ranks.agg(change.alias("change"), F.sum("rank").alias("total")).first()
        if stats["change"] < tol:
            return ranks.select("id", (F.col("rank") / stats["total"]).alias("rank"))
