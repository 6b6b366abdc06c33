"""The best products of a factor model for each user, leaving out those the user knows.

A score is the product of a user's and an item's factors, so it can't exceed what the parts of
both along one common axis and the lengths of what is left of them allow. Items are visited in
small pieces, long factors first, and a piece is scored only for users for whom that limit
reaches their k-th best score so far. The more items there are, the fewer of them qualify.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What one task holds at most, about: users, their known items, and items.
USERS_PER_PART = 65_536
SEEN_PER_PART = 8_000_000
ITEMS_PER_SLICE = 1_000_000
# Users and items that are scored together, and items of similar length that pieces are cut from.
TILE, PIECE, LAYER = 4096, 256, 16_384


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per batch of items, with their ids and factors as binary."""
    for batch in batches:
        if batch.num_rows:
            ids, factors = batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy()
            yield pa.RecordBatch.from_pydict({"ids": [ids.tobytes()], "factors": [factors.tobytes()]})


class _Pieces:
    """Items in the order of their visit, and what limits the scores in each piece."""

    def __init__(self, ids: np.ndarray, factors: np.ndarray) -> None:
        mean = factors.mean(axis=0, dtype=np.float64)
        self.axis = (mean / (np.linalg.norm(mean) or 1.0)).astype(np.float32)
        along, aside = self.split(factors)
        length = np.hypot(along, aside)
        layer = np.empty(len(ids), np.int64)
        layer[np.lexsort((ids, -length))] = np.arange(len(ids)) // LAYER
        order = np.lexsort((ids, -along, layer))
        self.ids, self.factors, self.longest = ids[order], factors[order], length.max()
        # The first pieces are small: until a user has k scores, all items qualify.
        start = np.append([0, 32, 96], np.arange(224, max(len(ids), 225), PIECE))
        start = start[start < len(ids)]
        self.bounds = np.append(start, len(ids))
        self.low = np.minimum.reduceat(along[order], start)
        self.high = np.maximum.reduceat(along[order], start)
        self.aside = np.maximum.reduceat(aside[order], start)

    def split(self, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The part of each row along the axis, and the length of the rest."""
        along = factors @ self.axis
        return along, np.linalg.norm(factors - along[:, None] * self.axis, axis=1)


def _best_of_tile(users: np.ndarray, seen: np.ndarray, items: _Pieces, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best items of each user, best first; -inf where there are fewer.
    ``seen`` holds row * 2^32 + item, sorted."""
    best = np.full((len(users), k), -np.inf, np.float32)
    found = np.full((len(users), k), np.iinfo(np.int32).max, np.int32)
    along, aside = items.split(users)
    slack = 1e-5 * np.hypot(along, aside) * items.longest  # far above the rounding of a score
    for p, (start, stop) in enumerate(zip(items.bounds[:-1], items.bounds[1:])):
        limit = np.maximum(along * items.high[p], along * items.low[p]) + aside * items.aside[p]
        floor = best[:, -1] - slack
        open_ = np.flatnonzero(limit >= floor)
        if not len(open_):
            continue
        scores = users[open_] @ items.factors[start:stop].T
        hit = np.flatnonzero(scores >= floor[open_, None])
        row, item = open_[hit // (stop - start)], start + hit % (stop - start)
        if len(seen):
            key = row * 2**32 + items.ids[item]
            new = seen[np.minimum(np.searchsorted(seen, key), len(seen) - 1)] != key
            row, item = row[new], item[new]
        if not len(row):
            continue
        # Summed anew in one order, so that equal factors have equal scores, as Spark's model gives them.
        score = np.zeros(len(row), np.float32)
        for x, y in zip(users[row].T, items.factors[item].T):
            score = x * y + score
        touched = np.unique(row)
        row = np.append(row, np.repeat(touched, k))
        item = np.append(items.ids[item], found[touched])
        score = np.append(score, best[touched])
        order = np.lexsort((item, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < k
        best[row[top], place[top]] = score[order][top]
        found[row[top], place[top]] = item[order][top]
    return found, best


def _best_of_part(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(users: pa.Table, items: pa.Table) -> pa.Table:
        out = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.float32)]
        if users.num_rows and items.num_rows:
            ids = np.frombuffer(b"".join(items["ids"].to_pylist()), np.int32)
            factors = np.frombuffer(b"".join(items["factors"].to_pylist()), np.float32)
            pieces = _Pieces(ids, factors.reshape(len(ids), -1))
            for tile in users.to_batches(max_chunksize=TILE):
                who, known = tile["user"].to_numpy(), tile["seen"]
                row = np.repeat(np.arange(len(who)), known.value_lengths().to_numpy())
                seen = np.sort(row * 2**32 + known.flatten().to_numpy())
                factors = tile["features"].flatten().to_numpy().reshape(len(who), -1)
                found, best = _best_of_tile(factors, seen, pieces, k)
                row, place = np.nonzero(best > -np.inf)
                for column, values in zip(out, (who[row], found[row, place], best[row, place])):
                    column.append(values)
        return pa.table([np.concatenate(x) for x in out], names=["user", "item", "score"])

    return find


def top_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, k: int) -> DataFrame:
    """The ``k`` items with the highest scores for each user, without those in ``seen``.

    ``users`` and ``items`` hold an int ``id`` and float ``features``, ``seen`` pairs of ``user`` and
    ``item``. Returns ``user``, ``item``, ``score`` and ``rank`` from 1; equal scores go by item.
    Users are dealt into parts and items into slices, and each part meets each slice in a task
    that holds just these two."""
    n_parts = max(
        users.sparkSession.sparkContext.defaultParallelism,
        math.ceil(users.count() / USERS_PER_PART),
        math.ceil(seen.count() / SEEN_PER_PART),
    )
    n_slices = max(1, math.ceil(items.count() / ITEMS_PER_SLICE))
    known = seen.groupBy(F.col("user").alias("id")).agg(F.collect_set("item").alias("seen"))
    left = users.join(known, "id", "left").select(
        F.col("id").alias("user"), "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"),
        F.pmod(F.xxhash64("id"), F.lit(n_parts)).alias("part"),
        F.explode(F.sequence(F.lit(0), F.lit(n_slices - 1))).alias("slice"),
    )
    right = items.select("id", "features").mapInArrow(_packed, "ids binary, factors binary").select(
        "ids", "factors", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))).alias("part"),
        F.pmod(F.xxhash64("ids"), F.lit(n_slices)).cast("int").alias("slice"),
    )
    best = left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice")).applyInArrow(
        _best_of_part(k), "user int, item int, score float"
    )
    order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
