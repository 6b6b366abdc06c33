"""Whiten embeddings: centre them and scale their main directions to variance 1.

Tasks sum the vectors, then their centred products; Spark adds up one small matrix. Its
leading eigenvectors go to all tasks, which project their own vectors.

Components become whole numbers, floor(1024 * c) + 100000, before anything is summed, so the
means don't depend on how the rows are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import eigen, vectors
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

STEPS, OFFSET = 1024, 100_000
COMPONENTS = 8
LARGEST = 2.0**30  # components beyond it aren't numbers an embedding has
LEAST_SHARE = 1e-11  # of the largest variance; directions below it are rounding errors


def _whole(matrix: np.ndarray) -> np.ndarray:
    return np.floor(STEPS * matrix).astype(np.int64) + OFFSET


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums for each dimension."""
    total = sum(_whole(matrix).sum(0) for _, matrix in vectors.matrices(batches))
    if np.ndim(total):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["i", "total"])


def _products(middle: np.ndarray):
    """Sums of the products of centred components, for each pair of dimensions."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(middle), len(middle)))
        for _, matrix in vectors.matrices(batches):
            centred = (_whole(matrix) - middle).astype(np.float64)
            total += centred.T @ centred
        i, j = np.triu_indices(len(middle))
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], names=["i", "j", "total"])

    return rows


def _project(n: int, sums: np.ndarray, axes: np.ndarray):
    """Deviation from the mean and whitened components of each vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, matrix in vectors.matrices(batches):
            apart = n * _whole(matrix) - sums
            size = (apart.astype(np.float64) ** 2).sum(1)
            exact = pa.array((apart * apart).sum(1), mask=size >= 2.0**63 * (1 - 1e-9))
            white = (apart / n) @ axes.T
            lists = pa.FixedSizeListArray.from_arrays(pa.array(white.ravel()), len(axes)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([ids, exact, lists], names=["id", "deviation", "white"])

    return rows


def _identity_error(whitened: DataFrame, k: int) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    pairs = list(combinations_with_replacement(range(k), 2))
    w = [F.col("white")[i] for i in range(k)]
    covariances = [F.avg(w[i] * w[j]) - F.avg(w[i]) * F.avg(w[j]) for i, j in pairs]
    found = whitened.agg(*(c.alias(f"c{m}") for m, c in enumerate(covariances))).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs, strict=True))


def whiten(
    embeddings: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Project all vectors on their main directions, scaled to variance 1.

    Returns a row per vector and component (from 1, by falling variance): the id, component,
    n (vectors), deviation (squared distance from the mean times n**2; null where a long
    can't hold it), whitened, explained (the component's share of all variance) and
    identity_error. Vectors that are null, empty or hold null, NaN, infinite or huge entries are
    left out, and so are those that don't have the commonest length (of equally common ones
    the largest). Directions without variance are no components, so equal vectors give no rows.
    Repeated rows and ids each count.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = embeddings.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    rows = rows.where(vectors.usable("vector", LARGEST) & (F.size("vector") > 0))
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    kind = rows.schema["id"].dataType.simpleString()
    n, size = (common["n"], common["length"]) if common else (1, 0)
    rows = rows.where(F.size("vector") == size)

    found = rows.mapInArrow(_sums, "i long, total long").groupBy("i").agg(F.sum("total").alias("total"))
    sums = np.array([r["total"] for r in found.orderBy("i").collect()], np.int64)
    middle = np.round(sums / n).astype(np.int64)
    products = rows.mapInArrow(_products(middle), "i long, j long, total double")
    matrix = np.zeros((size, size))
    for r in products.groupBy("i", "j").agg(F.sum("total").alias("total")).collect() if size else []:
        matrix[r["i"], r["j"]] = matrix[r["j"], r["i"]] = r["total"]
    rest = (sums - n * middle) / n  # what rounding the mean left
    covariance = matrix / n - np.outer(rest, rest)
    values, axes = eigen.leading(covariance, components)
    real = values > LEAST_SHARE * max(values.max(initial=0.0), 0.0)
    values, axes = values[real], axes[real]
    if not len(values):
        rows, values, axes, sums = rows.limit(0), np.ones(1), np.ones((1, 1)), np.zeros(1, np.int64)

    whitened = rows.mapInArrow(
        _project(n, sums, axes / np.sqrt(values)[:, None]), f"id {kind}, deviation long, white array<double>"
    ).checkpoint()
    error = _identity_error(whitened, len(values)) if real.any() else None
    shares = F.array(*(F.lit(float(v)) for v in values / max(np.trace(covariance), np.finfo(float).tiny)))
    return whitened.select("id", "deviation", F.posexplode("white").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
        "whitened", shares[F.col("at")].alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def whitened_embeddings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of each embedding."""
    return whiten(read_table(spark, data_dir, "embeddings"))
