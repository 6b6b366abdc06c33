"""Row positions and running values in file order, at any scale.

``row_number()`` over a window puts every row of one partition key into one
task: fine for small groups, fatal for a global position (one key: everything)
or for a key holding a third of all rows. ``row_sequence`` numbers rows the
same way but splits every large group into ordered buckets:

1. count rows per key (a partial aggregate) and find the keys whose groups are
   larger than ``max_group_rows``; there are at most ``rows / max_group_rows``
   of them, so that list has a proven size bound and is broadcast;
2. cut the order column of those rows at approximate quantiles into buckets of
   roughly ``max_group_rows / 2`` rows (the cut points are a short list);
3. count rows per (key, bucket), and turn the counts into running offsets with
   a window over each key's buckets (a key has only as many rows as buckets);
4. number rows within each (key, bucket) and add the bucket's offset.

The result is exact whatever the quantiles look like; they only balance load.
The cut points are shared by all heavy keys, so a heavy key whose rows crowd
into one narrow stretch of the order fills fewer, larger buckets than one
whose rows are spread out. Small groups skip steps 2-4 and are numbered by a
plain window per key.
``prior_running_max`` uses the same buckets for a running maximum.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwise.operators.lookup import broadcast_if_small

# Largest group numbered by one task as a whole.
DEFAULT_MAX_GROUP_ROWS = 1_000_000
# Upper bound on the number of buckets (and so on the cut points collected).
MAX_BUCKETS = 100_000


def quantile_cuts(df: DataFrame, order: str, n_buckets: int) -> list[float]:
    """Approximate cut points splitting ``order`` into ``n_buckets`` ranges."""
    n_buckets = max(1, min(n_buckets, MAX_BUCKETS))
    probes = [i / n_buckets for i in range(1, n_buckets)]
    cuts = df.approxQuantile(order, probes, 1.0 / (4 * n_buckets)) if probes else []
    return sorted(set(float(c) for c in cuts if c is not None))


def bucket_by_cuts(df: DataFrame, order: str, cuts: list[float], name: str) -> DataFrame:
    """Add ``name``: the 0-based index of the cut range holding ``order``."""
    splits = [-math.inf, *cuts, math.inf]
    out = Bucketizer(splits=splits, inputCol="_order_d", outputCol="_bucket_d").transform(
        df.withColumn("_order_d", F.col(order).cast("double"))
    )
    return out.withColumn(name, F.col("_bucket_d").cast("int")).drop("_order_d", "_bucket_d")


def _null_safe_on(left: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def row_sequence(
    df: DataFrame,
    order: str,
    keys: Sequence[str] = (),
    name: str = "seq",
    start: int = 1,
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    total: int | None = None,
) -> DataFrame:
    """Add ``name``: ``start`` + the number of rows of the same ``keys`` group with a
    smaller ``order``. ``order`` must be numeric and unique within a group;
    with no ``keys`` this is a dense global position (``total``, the row count,
    may be passed when the caller already knows it)."""
    keys = list(keys)
    if keys:
        sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_group_rows"))
        hot = sizes.where(F.col("_group_rows") > max_group_rows)
        stats = hot.agg(F.count(F.lit(1)).alias("k"), F.max("_group_rows").alias("m")).first()
        n_hot, largest = stats["k"], stats["m"]
    else:
        total = df.count() if total is None else total
        n_hot, largest = (1, total) if total > max_group_rows else (0, total)

    if not n_hot:
        w = Window.partitionBy(*keys).orderBy(order) if keys else Window.orderBy(order)
        return df.withColumn(name, F.row_number().over(w).cast("long") + F.lit(start - 1))

    if keys:
        hot_keys = hot.select(*[F.col(k).alias(f"_h_{k}") for k in keys]).withColumn("_hot", F.lit(True))
        # At most rows / max_group_rows keys: a broadcast of proven size.
        flagged = df.join(F.broadcast(hot_keys), _null_safe_on(df, keys, "_h_"), "left")
        flagged = flagged.drop(*[f"_h_{k}" for k in keys]).withColumn(
            "_hot", F.coalesce(F.col("_hot"), F.lit(False))
        )
    else:
        flagged = df.withColumn("_hot", F.lit(True))

    n_buckets = max(2, math.ceil(largest / max(1, max_group_rows // 2)))
    cuts = quantile_cuts(flagged.where("_hot"), order, n_buckets)
    bucketed = bucket_by_cuts(flagged, order, cuts, "_b")
    bucketed = bucketed.withColumn("_bucket", F.when(F.col("_hot"), F.col("_b")).otherwise(F.lit(0))).drop("_b")

    counts = bucketed.where("_hot").groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_offset"))

    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(w).cast("long"))
    if keys:
        oc = offsets.select(*[F.col(k).alias(f"_o_{k}") for k in keys], F.col("_bucket").alias("_o_b"), "_offset")
        cond = _null_safe_on(numbered, keys, "_o_") & (numbered["_bucket"] == F.col("_o_b"))
        joined = numbered.join(broadcast_if_small(oc), cond, "left").drop(*[f"_o_{k}" for k in keys], "_o_b")
    else:
        # One row per bucket: a broadcast of proven size.
        joined = numbered.join(F.broadcast(offsets), ["_bucket"], "left")
    out = joined.withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_rn") + F.lit(start - 1))
    return out.drop("_hot", "_bucket", "_rn", "_offset")


def global_position(
    df: DataFrame,
    order: str,
    name: str = "pos",
    max_group_rows: int = DEFAULT_MAX_GROUP_ROWS,
    total: int | None = None,
) -> DataFrame:
    """Dense 0-based position of every row by ``order`` (unique), computed without
    gathering the table into one task."""
    return row_sequence(df, order, keys=(), name=name, start=0, max_group_rows=max_group_rows, total=total)


def prior_running_max(
    df: DataFrame, order: str, value: str, name: str, max_group_rows: int = DEFAULT_MAX_GROUP_ROWS
) -> DataFrame:
    """Add ``name``: the largest non-null ``value`` among rows with a smaller
    ``order`` (NULL when there is none), over the whole table.

    Large inputs are cut into ordered buckets: each bucket's maximum feeds a
    running maximum over the (few) buckets, broadcast back, and rows combine it
    with the running maximum inside their own bucket.
    """
    total = df.count()
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    if total <= max_group_rows:
        return df.withColumn(name, F.max(value).over(earlier))
    n_buckets = math.ceil(total / max(1, max_group_rows // 2))
    bucketed = bucket_by_cuts(df, order, quantile_cuts(df, order, n_buckets), "_bucket")
    per_bucket = bucketed.groupBy("_bucket").agg(F.max(value).alias("_bmax"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_bucket.select("_bucket", F.max("_bmax").over(before).alias("_carry"))
    inside = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = bucketed.withColumn("_inside", F.max(value).over(inside)).join(
        F.broadcast(carried), ["_bucket"], "left"
    )
    return out.withColumn(name, F.greatest(F.col("_carry"), F.col("_inside"))).drop("_bucket", "_carry", "_inside")


def sorted_position(df: DataFrame, order: Sequence[Column], name: str = "pos", start: int = 0) -> DataFrame:
    """Add ``name``: ``start`` + the row's index in ``order`` (a total order),
    for any number of sort columns.

    The sort is a distributed range-partitioned sort. Its result is
    checkpointed to the shared checkpoint folder, which fixes the partitions,
    so partition ids and in-partition row ids are stable; per-partition row
    counts (one row per partition) then become offsets.
    """
    from countwise.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    staged = df.orderBy(*order).checkpoint(eager=True)
    tagged = staged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    # monotonically_increasing_id puts the partition id in the upper 31 bits.
    tagged = tagged.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_pid", "left")
    out = out.withColumn(name, F.col("_off") + F.col("_idx") + F.lit(start))
    return out.drop("_pid", "_mid", "_idx", "_off")
