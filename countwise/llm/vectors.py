"""Embedding columns as numpy matrices inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_ROWS = 16_384


def usable(vector: str, limit: float) -> Column:
    """Whether a vector is there and all its components are numbers within +-`limit`."""
    return F.col(vector).isNotNull() & F.forall(
        F.col(vector), lambda x: F.coalesce(F.abs(x) <= limit, F.lit(False))  # NaN is above any limit
    )


def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """First columns, and second ones (vectors of one length) as rows of a matrix."""
    for batch in batches:
        for low in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(low, SLICE_ROWS)
            flat = part.column(1).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            yield part.column(0), flat.reshape(part.num_rows, -1)
