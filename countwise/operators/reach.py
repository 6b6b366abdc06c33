"""About how many nodes of a graph each node reaches within a few links.

A node's sketch (HyperLogLog) has 2,048 registers of a byte, however many nodes it stands for.
A node takes over the registers of its neighbours where these are higher. A sketch is sent once to
each block of nodes that holds neighbours, not once along each link, so what is moved grows
with the nodes rather than with the links. Sets too small for an estimate are counted exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.session import checkpoint_root

REGISTERS = 2048  # for a standard error of 2.3 %
NODES_PER_BLOCK = 65_536  # a task keeps their sketches in memory, 128 MB
ROWS = 1024  # sketches that are changed or returned at once
FEW = 192  # up to so many registers in use, the nodes behind them are counted


def _packed(sketches: np.ndarray) -> pa.Array:
    return pa.array([x.tobytes() for x in sketches], pa.binary())


def _sketches_of_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sketch of each node alone."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            ids = batch.column(0)[start : start + ROWS]
            h = ids.to_numpy().astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
            h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            h ^= h >> np.uint64(31)
            sketches = np.zeros((len(ids), REGISTERS), np.uint8)
            # One more than the zeros that lead the 53 bits left of the register's number.
            leading = 54 - np.frexp((h >> np.uint64(11)).astype(np.float64))[1]
            sketches[np.arange(len(ids)), (h % np.uint64(REGISTERS)).astype(np.int64)] = leading
            yield pa.RecordBatch.from_arrays([ids, _packed(sketches)], names=["id", "sketch"])


def _estimates(sketches: np.ndarray) -> np.ndarray:
    """Ertl's estimate, without a bias for any size ("New cardinality estimation algorithms for
    HyperLogLog sketches", 2017)."""
    empty = (sketches == 0).mean(axis=1)
    total, power, weight = empty.copy(), empty, 1.0
    while power.max(initial=0.0) > 1e-300:
        power = power * power
        total += power * weight
        weight *= 2
    used = np.where(sketches > 0, np.ldexp(1.0, -sketches.astype(np.int32)), 0.0).sum(axis=1)
    return REGISTERS**2 / (2 * math.log(2)) / (used + REGISTERS * total)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows hold a sketch and the nodes that take it over; returns each node's merged sketch."""
    ids, slots = np.zeros(0, np.int64), np.zeros(0, np.int64)
    merged = np.zeros((ROWS, REGISTERS), np.uint8)
    for batch in batches:
        takers, sketches = batch.column(0), batch.column(1)
        flat = takers.flatten().to_numpy()
        fresh = np.setdiff1d(flat, ids)
        at = np.searchsorted(ids, fresh)
        slots = np.insert(slots, at, np.arange(len(ids), len(ids) + len(fresh)))
        ids = np.insert(ids, at, fresh)
        if len(ids) > len(merged):
            more = max(len(ids), len(merged) * 3 // 2) - len(merged)
            merged = np.concatenate([merged, np.zeros((more, REGISTERS), np.uint8)])
        where = slots[np.searchsorted(ids, flat)]
        ends = np.cumsum(takers.value_lengths().to_numpy())
        for sketch, start, end in zip(sketches, np.append(0, ends[:-1]), ends):
            registers = np.frombuffer(sketch.as_buffer(), np.uint8)
            for first in range(start, end, ROWS):
                rows = where[first : min(end, first + ROWS)]
                merged[rows] = np.maximum(merged[rows], registers)
    for start in range(0, len(ids), ROWS):
        found = merged[slots[start : start + ROWS]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[start : start + ROWS]), _packed(found), pa.array(_estimates(found)),
             pa.array((found > 0).sum(axis=1) <= FEW)],
            names=["id", "sketch", "estimate", "few"],
        )


def _routes(near: DataFrame, n_blocks: int) -> DataFrame:
    """For each node ``id`` and ``block``, the ``takers``: its neighbours in that block."""
    block = F.pmod(F.xxhash64("src"), F.lit(n_blocks)).cast("int").alias("block")
    return near.groupBy(F.col("dst").alias("id"), block).agg(F.collect_list("src").alias("takers"))


def reached_nodes(nodes: DataFrame, edges: DataFrame, distance: int) -> DataFrame:
    """``reached`` for each ``id`` and ``distance`` 1, 2, ...: about how many nodes a path of at most
    that many links connects to it, itself included. It never falls as the distance grows.

    ``nodes`` are all ids, each once; ``edges`` are distinct ``(src, dst)`` in both directions."""
    checkpoint_root(nodes.sparkSession)
    nodes = nodes.select(F.col("id").cast("long"))
    near = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).unionByName(
        nodes.select(F.col("id").alias("src"), F.col("id").alias("dst"))
    ).checkpoint()
    n_blocks = max(
        nodes.sparkSession.sparkContext.defaultParallelism, math.ceil(nodes.count() / NODES_PER_BLOCK)
    )
    routes = _routes(near, n_blocks).checkpoint()
    sketches = nodes.mapInArrow(_sketches_of_one, "id long, sketch binary")
    members = nodes.select("id", F.col("id").alias("member"))
    found = None
    for step in range(1, distance + 1):
        sent = routes.join(sketches, "id").repartitionById(n_blocks, F.col("block")).select("takers", "sketch")
        sketches = sent.mapInArrow(_merged, "id long, sketch binary, estimate double, few boolean").checkpoint()
        # Whoever reaches few nodes has only neighbours that reached few a link before.
        few = near.join(sketches.where("few").select(F.col("id").alias("src")), "src", "left_semi")
        members = few.join(members.withColumnRenamed("id", "dst"), "dst").select(
            F.col("src").alias("id"), "member").distinct().checkpoint()
        exact = members.groupBy("id").agg(F.count(F.lit(1)).cast("double").alias("exact"))
        now = sketches.select("id", "estimate").join(exact, "id", "left").select(
            "id", F.lit(step).alias("distance"), F.coalesce("exact", "estimate").alias("reached"))
        if found is not None:
            before = found.where(F.col("distance") == step - 1).select("id", F.col("reached").alias("before"))
            now = now.join(before, "id").select("id", "distance", F.greatest("reached", "before").alias("reached"))
        now = now.checkpoint()
        found = now if found is None else found.unionByName(now)
        sketches = sketches.select("id", "sketch")
    return found
