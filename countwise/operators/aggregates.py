"""Grouped statistics and top-k.

Every grouped aggregate here is a built-in aggregate, so Spark plans it as a
partial aggregate before the shuffle and a final one after: a key holding a
third of all rows still sends one partial row per map task, not its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def count_by(df: DataFrame, keys: str | Sequence[str], name: str = "n") -> DataFrame:
    """Rows per distinct key (NULL keys form one group)."""
    return df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias(name))


def top_one(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The first row in ``order``; no rows for empty input.

    Planned as ``TakeOrderedAndProject``: each task keeps its best row and only
    those meet, so there is no full sort.
    """
    return df.orderBy(*order).limit(1)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (ties broken by ``order``), numbered 1..k."""
    w = Window.orderBy(*order)
    # The limit comes first, so the window sees at most k rows in one partition.
    return df.orderBy(*order).limit(k).withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(
    df: DataFrame,
    groups: str | Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (``order`` must break ties).

    The rank filter lets Spark add a partial ``WindowGroupLimit`` before the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*_cols(groups)).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)
