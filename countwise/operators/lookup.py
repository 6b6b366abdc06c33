"""Dimension lookups: one value per key from revisable lines, and enrichment joins
that broadcast a side only after its size has been checked."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwise.session import checkpoint_root

# Largest dimension that is shipped whole to every executor, in rows and in
# estimated bytes (rows times the schema's default field sizes). Above either,
# the join shuffles both sides and adaptive execution splits skewed partitions.
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def _cols(cols: str | Sequence[str]) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def pick_per_key(
    df: DataFrame,
    keys: str | Sequence[str],
    order: str | Column,
    values: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: the ``values`` of the row with the largest (``latest``) or
    smallest ``order``. ``order`` must be unique within a key.

    ``max_by``/``min_by`` are ordinary aggregates with a partial phase, so a hot
    key is reduced map-side before the shuffle.
    """
    pick = F.max_by if latest else F.min_by
    o = F.col(order) if isinstance(order, str) else order
    # One max_by/min_by per value (the order is unique within a key, so all pick
    # the same row). Fixed-width values then keep hash aggregation; a single
    # struct-valued aggregate would force a sort-based one.
    picks = [pick(F.col(v), o).alias(v) for v in values]
    return df.groupBy(*_cols(keys)).agg(*picks).select(*_cols(keys), *values)


def _value_bytes(t: T.DataType) -> int:
    """Rough in-memory size of one value, in the spirit of Spark's size estimates
    (strings and collections counted at a typical length)."""
    if isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, (T.ShortType, T.ByteType, T.BooleanType)):
        return 2
    if isinstance(t, T.DecimalType):
        return 8 if t.precision <= 18 else 16
    if isinstance(t, T.StructType):
        return sum(_value_bytes(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return 8 * _value_bytes(t.elementType)
    if isinstance(t, T.MapType):
        return 8 * (_value_bytes(t.keyType) + _value_bytes(t.valueType))
    return 32


def broadcast_if_small(
    dim: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """``broadcast(dim)`` when ``dim`` has at most ``max_rows`` rows of at most
    ``max_bytes`` together, else ``dim``.

    One aggregation counts the rows and measures their strings, so only a side of
    proven size is ever sent whole to the executors.
    """
    texts = [f.name for f in dim.schema.fields if isinstance(f.dataType, (T.StringType, T.BinaryType))]
    row_bytes = sum(_value_bytes(f.dataType) for f in dim.schema.fields if f.name not in texts)
    text_bytes = [F.coalesce(F.sum(F.octet_length(F.col(f"`{c}`"))), F.lit(0)) for c in texts]
    n, *measured = dim.agg(F.count(F.lit(1)), *text_bytes).first()
    size = n * (row_bytes + 16 * len(texts)) + sum(measured)
    return F.broadcast(dim) if n <= max_rows and size <= max_bytes else dim


# A key with more fact rows than this is joined on its own, by broadcast.
DEFAULT_HOT_KEY_ROWS = 1_000_000
MAX_HOT_KEYS = 10_000  # the largest of them, when there are more


# A key with more rows than this is kept apart where one task would otherwise take all rows of
# a key, to sort them or to run a window over them.
BUSY_KEY_ROWS = 10_000


def busy_keys(df: DataFrame, keys: str | Sequence[str], max_rows: int = BUSY_KEY_ROWS) -> DataFrame:
    """The ``keys`` with more than ``max_rows`` rows, the ``MAX_HOT_KEYS`` largest of them when
    there are more: always short enough for a broadcast. Written once."""
    checkpoint_root(df.sparkSession)
    sizes = df.groupBy(*_cols(keys)).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > max_rows)
    return sizes.orderBy(F.desc("_rows"), *_cols(keys)).limit(MAX_HOT_KEYS).select(*_cols(keys)).checkpoint()


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"{prefix}{k}"])
        cond = c if cond is None else cond & c
    return cond


def split_skew_join(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    null_safe: bool = False,
    hot_keys: DataFrame | None = None,
    skip_when_none: bool = True,
) -> DataFrame:
    """Join ``dim`` (unique on ``on``) onto a large ``fact``, keys compared with
    ``=`` (or ``<=>`` when ``null_safe``), splitting out heavy keys.

    Keys with more than ``hot_key_rows`` fact rows - at most
    ``rows / hot_key_rows`` of them, a proven bound - are joined to their few
    ``dim`` rows by broadcast, so a key holding a third of the table never
    lands in one shuffle partition. The remaining keys take an ordinary
    shuffle join. The union is the same as ``fact.join(dim, on, how)`` for
    ``how`` in ``inner``/``left``. ``hot_keys`` may give the heavy keys when the
    caller has already counted them. With ``skip_when_none`` a quick check
    falls back to one plain join when there are no heavy keys; without it the
    split plan is always used, which saves that extra job when ``hot_keys``
    shares its aggregation with ``dim`` (Spark then computes it once).
    """
    keys = _cols(on)
    if hot_keys is None:
        counts = fact.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
        hot_keys = counts.where(F.col("_rows") > hot_key_rows).orderBy(F.desc("_rows"), *keys).limit(MAX_HOT_KEYS)
    hot = hot_keys.select(*[F.col(k).alias(f"_h_{k}") for k in keys])
    if skip_when_none and hot.isEmpty():
        return _join(fact, dim, keys, how, null_safe)
    hot = F.broadcast(hot)
    fact_hot = fact.join(hot, _null_safe(fact, hot, keys, "_h_"), "left_semi")
    fact_cold = fact.join(hot, _null_safe(fact, hot, keys, "_h_"), "left_anti")
    dim_hot = F.broadcast(dim.join(hot, _null_safe(dim, hot, keys, "_h_"), "left_semi"))
    return _join(fact_hot, dim_hot, keys, how, null_safe).unionByName(_join(fact_cold, dim, keys, how, null_safe))


def _join(fact: DataFrame, dim: DataFrame, keys: list[str], how: str, null_safe: bool) -> DataFrame:
    if not null_safe:
        return fact.join(dim, on=keys, how=how)
    renamed = dim.select(*[F.col(c).alias(f"_d_{c}") if c in keys else F.col(c) for c in dim.columns])
    return fact.join(renamed, _null_safe(fact, renamed, keys, "_d_"), how).drop(*[f"_d_{k}" for k in keys])


def enrich(
    fact: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
) -> DataFrame:
    """Join ``dim`` (unique on ``on``) onto ``fact`` without dropping or repeating
    fact rows (``how='left'``): by broadcast when ``dim`` is small, otherwise
    by a shuffle join with heavy keys split out (``split_skew_join``)."""
    sized = broadcast_if_small(dim, max_broadcast_rows)
    if sized is not dim:
        return fact.join(sized, on=_cols(on), how=how)
    return split_skew_join(fact, dim, on, how, hot_key_rows)


def require_present(value: Column, message: str) -> Column:
    """``value``, or a job failure with ``message`` where it is NULL."""
    return F.coalesce(value, F.raise_error(F.lit(message)).cast("string"))
