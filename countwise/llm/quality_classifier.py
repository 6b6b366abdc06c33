"""Score documents for quality with boosted trees over statistics of their form."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import boosting, document_stats
from countwise.llm import text_arrays as ta
from countwise.llm.lattice_scoring import held_out
from countwise.session import checkpoint_root
from countwise.sources.tables import read_table

TRAINING_ROWS = 40_000  # labelled documents the trees are fitted on, at most
THRESHOLD = 0.3


def _features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of statistics per document; all are shares or sizes, 0 if empty."""
    s = document_stats.text_counts(data, bounds)
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["n_chars"], 1)
    lines = np.maximum(s["n_lines"], 1)
    mean = s["word_chars"] / words
    return np.stack(
        [
            np.log1p(s["n_words"]),
            mean,
            np.sqrt(np.maximum(s["word_squares"] / words - mean**2, 0)),
            *(s[k] / chars for k in ("n_symbols", "n_stops", "n_digits", "n_upper", "n_lower", "n_foreign")),
            s["n_bare_words"] / words,
            s["n_distinct_words"] / words,
            s["n_repeat_words"] / words,
            s["n_dup_lines"] / lines,
            s["n_words"] / lines,
        ],
        axis=1,
    ).astype(np.float32)


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in ta.slices(batches):
        rows = _features(data, bounds)
        flat = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), flat.cast(pa.list_(pa.float32()))], names=["doc", "features"]
        )


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 1), np.float32)
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def classify_quality(
    docs: DataFrame, labels: DataFrame, training: Column, id_col: str = "doc_id",
    text_col: str = "text", label_col: str = "quality",
) -> DataFrame:
    """Probability that a document is of good quality, as `labels` marks it (0 or 1).

    `training` is a condition on the id: labels of other rows aren't looked at. The
    trees are fitted on at most TRAINING_ROWS labelled documents, chosen by a hash of
    their id. Returns a row per input row: the id, score and predicted (1 from a score
    of 0.3). Null and blank texts are scored as texts without words. Labels other than
    0 and 1 are left out; without any label all scores are 0.5.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    rows = (
        docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
        .mapInArrow(_feature_rows, "doc long, features array<float>")
        .checkpoint()
    )
    known = (
        labels.where(training & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).cast("long").alias("doc")).agg(F.max(label_col).alias("label"))
    )
    sample = (
        rows.join(known, "doc").orderBy(F.xxhash64("doc"), "features").limit(TRAINING_ROWS).toArrow()
    )
    forest = boosting.train(_matrix(sample["features"]), sample["label"].to_numpy().astype(float))
    shared = spark.sparkContext.broadcast(forest)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.predict(_matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(score)], names=["doc", "score"]
            )

    return rows.mapInArrow(scores, "doc long, score double").select(
        F.col("doc").alias(id_col), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"),
    )


def document_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from four of five folds."""
    held = held_out("doc_id", 5, 0)
    scores = classify_quality(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held
    )
    return scores.select("doc_id", held.alias("held_out"), "score", "predicted")
