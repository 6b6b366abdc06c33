"""Group embeddings around centroids, in exact whole numbers.

Vectors are kept as codes. Their dimensions are cut into blocks, and a block's distinct
subvectors make its dictionary. In each round a dictionary's entries are measured against the
centroids once, and a vector's distance is the sum of what its codes look up. Tasks make
dictionaries for their own slices of rows, so none grows with the collection.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import vectors
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

DIMENSIONS = 64
CENTROIDS, ROUNDS, SEED = 40, 5, 2
STEPS = 256
LARGEST = 2.0**18  # components beyond it would overflow exact distances
ENTRIES = 1024  # a block takes in another dimension while its dictionary stays this small

_ENCODED = "ids array<long>, widths array<int>, sizes array<int>, entries array<long>, codes array<int>"


@dataclass(frozen=True)
class Block:
    """Dimensions `low` to `low + width`: distinct subvectors, and each row's code."""

    low: int
    entries: np.ndarray
    codes: np.ndarray


def _encode(matrix: np.ndarray) -> list[Block]:
    """Cut the columns into blocks, each as wide as its dictionary allows."""
    blocks, low = [], 0
    while low < matrix.shape[1]:
        codes = np.unique(matrix[:, low], return_inverse=True)[1]
        high = low + 1
        while high < matrix.shape[1]:
            values, column = np.unique(matrix[:, high], return_inverse=True)
            wider = np.unique(codes * len(values) + column, return_inverse=True)[1]
            if wider.max() >= ENTRIES:
                break
            codes, high = wider, high + 1
        first = np.unique(codes, return_index=True)[1]
        blocks.append(Block(low, matrix[first, low:high], codes))
        low = high
    return blocks


def _encoded_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, matrix in vectors.matrices(batches):
        blocks = _encode(np.floor(STEPS * matrix).astype(np.int64))
        columns = [
            ids.to_numpy(zero_copy_only=False),
            np.array([b.entries.shape[1] for b in blocks], np.int32),
            np.array([len(b.entries) for b in blocks], np.int32),
            np.concatenate([b.entries.ravel() for b in blocks]),
            np.concatenate([b.codes for b in blocks]).astype(np.int32),
        ]
        names = ["ids", "widths", "sizes", "entries", "codes"]
        yield pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], names=names)


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[Block]]]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids, widths, sizes, entries, codes = (c[k].values.to_numpy() for c in batch.columns)
            blocks, low, used = [], 0, 0
            for m, (width, size) in enumerate(zip(widths, sizes, strict=True)):
                part = entries[used : used + width * size].reshape(size, width)
                blocks.append(Block(low, part, codes[m * len(ids) : (m + 1) * len(ids)]))
                low, used = low + width, used + width * size
            yield ids, blocks


def _nearest(blocks: list[Block], centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of each row (the first of equally near ones) and its squared distance."""
    total = np.zeros((len(blocks[0].codes), len(centroids)), np.int64)
    for b in blocks:
        centre = centroids[:, b.low : b.low + b.entries.shape[1]]
        apart = np.zeros((len(b.entries), len(centroids)), np.int64)
        for k in range(centre.shape[1]):
            apart += (b.entries[:, k, None] - centre[None, :, k]) ** 2
        total += apart[b.codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(len(total)), cluster]


def _moves(centroids: np.ndarray):
    """Sums of a task's vectors for each cluster and dimension."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = centroids.shape
        total, n = np.zeros((k, dimensions), np.int64), np.zeros(k, np.int64)
        for _, blocks in _decoded(batches):
            cluster, _ = _nearest(blocks, centroids)
            n += np.bincount(cluster, minlength=k)
            for b in blocks:
                size = len(b.entries)
                used = np.bincount(cluster * size + b.codes, minlength=k * size).reshape(k, size)
                total[:, b.low : b.low + b.entries.shape[1]] += used @ b.entries
        cluster, at = np.divmod(np.arange(k * dimensions), dimensions)
        columns = [cluster, at, total.ravel(), n[cluster]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cluster", "at", "total", "n"])

    return rows


def _assignments(centroids: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, blocks in _decoded(batches):
            cluster, distance = _nearest(blocks, centroids)
            columns = [pa.array(ids), pa.array(cluster.astype(np.int32)), pa.array(distance)]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "cluster", "distance"])

    return rows


def cluster_vectors(
    embeddings: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED,
    dimensions: int = DIMENSIONS, id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """Assign every vector to the nearest of k centroids.

    Components x count as floor(256 * x). The first centroids are the vectors with the smallest
    SHA-256 of "seed:id"; `rounds` times all vectors are assigned and non-empty centroids move
    to the floor of their mean. Ties go to the smaller number. Returns a row per vector: the id,
    cluster, distance (squared), cluster_inertia and inertia (distances summed over the cluster
    and over all) and centroid_sha256. Left out are rows without an id, and vectors that don't
    have `dimensions` components or hold null, NaN, infinite or huge ones. With fewer than k
    vectors, each is a centroid. Repeated rows each count. Other columns are ignored.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    rows = embeddings.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & (F.size("vector") == dimensions) & vectors.usable("vector", LARGEST)
    )
    encoded = rows.mapInArrow(_encoded_rows, _ENCODED).checkpoint()
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order, "vector").limit(k).select("vector").collect()
    centroids = np.floor(STEPS * np.array([r["vector"] for r in first], float).reshape(-1, dimensions)).astype(np.int64)
    for _ in range(rounds if len(centroids) else 0):
        moves = encoded.mapInArrow(_moves(centroids), "cluster long, at long, total long, n long")
        for r in moves.groupBy("cluster", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
            if r["n"]:
                centroids[r["cluster"], r["at"]] = r["total"] // r["n"]
    assigned = encoded.mapInArrow(_assignments(centroids.copy()), "id long, cluster int, distance long").checkpoint()
    sums = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    about = [
        (c, sums[c], sum(sums.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
        for c, row in enumerate(centroids.tolist()) if c in sums
    ]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    about = F.broadcast(spark.createDataFrame(about, schema))  # k rows at most
    return assigned.join(about, "cluster").select(
        F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def embedding_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding, of 40."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
