"""Remove every byte string of 400 bytes that stands more than once.

Suffixes are thinned out first: those that start where the text turns from falling to rising
are kept, what lies between two of them becomes one symbol of the next level, and so on.
After three levels one suffix in about thirty is left. Each of these is named twice, by its
next bytes and by all bytes up to a full window past the next kept suffix. Spark brings equal
names together. Suffixes that share both names repeat, with all suffixes between them; where
only the first is shared, those in between are named and compared one by one (`repeats`).
Names are fingerprints, so there is no alphabetical order of suffixes and no length of common
prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import repeats
from countwise.llm import text_arrays as ta
from countwise.sources.tables import read_table

WINDOW_BYTES = 400
LEVELS = 3
LEFT, RIGHT = 16, 64  # bytes around a kept suffix's start that may decide it
STEP = 8  # suffixes between kept ones that are compared together before one by one


def _byte_items(data: np.ndarray, bounds: np.ndarray) -> tuple[repeats.Items, np.ndarray]:
    codes = ta.byte_codes(data)
    return repeats.Items(ta.prefix_hash(codes), bounds), codes


def kept_suffixes(items: repeats.Items, codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes left after all levels. `low` and `high` bound the bytes
    that decided a symbol; a start counts only where these are close to it."""
    n, names = len(codes), codes
    start = low = np.arange(n)
    high = low + 1
    for _ in range(LEVELS):
        run = np.flatnonzero(ta.run_starts(names))
        if len(run) < 3:
            return np.zeros(0, np.int64)
        value = names[run]
        turn = np.flatnonzero((value[1:-1] < value[:-2]) & (value[1:-1] < value[2:])) + 1
        if not len(turn):
            return np.zeros(0, np.int64)
        low, decided = low[run[turn] - 1], high[run[turn + 1]]
        start = start[run[turn]]
        end = np.append(start[1:], n)
        names = ta.range_hash(items.prefix, start, end)
        high = np.append(decided[1:], n + 1)  # a symbol ends where the next one starts
    return start[(start - low <= LEFT) & (decided - start <= RIGHT)]


RULE = repeats.Rule(
    window=WINDOW_BYTES, left=LEFT, reach=RIGHT, items=_byte_items, anchors=kept_suffixes,
    keep_first=False, step=STEP,
)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in ta.slices(batches):
        gone = repeats.covered(
            batch.column(batch.schema.get_field_index("spans")), bounds, WINDOW_BYTES
        )
        total = np.append(0, np.cumsum(gone))
        opening = gone & ~np.append(False, gone[:-1])
        edges = bounds[:-1][np.diff(bounds) > 0]
        opening[edges] = gone[edges]
        runs = np.append(0, np.cumsum(opening))
        left = bounds - total[bounds]
        kept = pa.Array.from_buffers(
            pa.large_binary(), batch.num_rows,
            [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(data[~gone].tobytes())],
        )
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds])),
             pa.array(np.diff(runs[bounds])), kept.cast(pa.binary())],
            names=["doc", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every byte covered by a 400-byte string that also starts anywhere else.

    All copies go, the first one too; strings may overlap, also with themselves, and
    never cross documents. Returns a row per input row: the id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept, the remaining bytes as binary, since a
    cut may fall inside a character. A null text is empty. Rows that repeat id and
    text count as one document.
    """
    keyed = repeats.keyed(docs, id_col, text_col)
    found = repeats.repeated_starts(keyed, RULE)
    return (
        keyed.join(found, ["doc", "part"], "left")
        .mapInArrow(
            _without_repeats, "doc long, n_bytes long, n_removed long, n_spans long, kept binary"
        )
        .withColumn("doc", F.when(F.col("doc") != repeats.NO_ID, F.col("doc")))
        .withColumnRenamed("doc", id_col)
    )


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as counts and a digest of the kept bytes."""
    kept = remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    return kept.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
