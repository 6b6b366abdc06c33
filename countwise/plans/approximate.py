"""Approximate answers for dashboards at scale: distinct counts (HyperLogLog
sketches, ``hll_sketch_agg``),
quantiles (Greenwald-Khanna via ``percentile_approx``), a reproducible sample,
and heavy hitters from mergeable Misra-Gries summaries.

All of them run in bounded memory per task and merge partial states, so their
cost does not grow with the size of any one group.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.plans.text import words_of_lines
from countwise.sources.tables import read_table

# HyperLogLog sketch sizes (log2 of the register count). Relative standard
# error is about 1.04 / sqrt(2**lg): 0.8% at 14 keeps per-movie counts within
# 5%, 0.4% at 16 keeps a vocabulary size within 2%. Small sets are counted
# exactly (the sketch keeps a list until it fills). The sketches are compact
# binary buffers, so a task holding many groups stays small.
RATERS_LG_K = 14
VOCABULARY_LG_K = 16
# percentile_approx accuracy: the rank error is at most 1/accuracy of the rows.
QUANTILE_ACCURACY = 10_000
# Counters per Misra-Gries summary: a count is under-estimated by at most
# (occurrences seen) / (counters + 1).
HEAVY_HITTER_COUNTERS = 4_000


def approx_distinct_raters_per_movie(ratings: DataFrame) -> DataFrame:
    """Estimated distinct users per movie (repeats do not raise it)."""
    sketch = F.hll_sketch_agg("user_id", RATERS_LG_K)
    return ratings.groupBy("movie_id").agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_users"))


def approx_spend_quantiles(purchases: DataFrame, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of customers' non-null total spend, one row per p."""
    totals = purchases.groupBy("customer_id").agg(F.sum("amount").alias("t")).where(F.col("t").isNotNull())
    qs = totals.agg(
        F.percentile_approx(F.col("t").cast("double"), list(probabilities), QUANTILE_ACCURACY).alias("q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(p)) for p in probabilities]).alias("p"), F.col("q").alias("value"))
    return qs.select(F.explode(pairs).alias("z")).select(
        F.col("z.p").alias("p"), F.col("z.value").cast("double").alias("value")
    )


def approx_distinct_words(book_lines: DataFrame) -> DataFrame:
    """Estimated number of distinct words (empty word included)."""
    words = words_of_lines(book_lines)
    sketch = F.hll_sketch_agg("word", VOCABULARY_LG_K)
    return words.agg(F.hll_sketch_estimate(sketch).cast("double").alias("est_words"))


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a
    seeded hash of ``key``: the same rows for the same seed and input, however
    the table is partitioned."""
    scale = 1 << 30
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(scale))
    return df.where(draw < F.lit(int(fraction * scale)))


def sampled_ratings_histogram(ratings: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rating histogram estimated from a reproducible sample: sampled count / fraction."""
    sample = bernoulli_sample(ratings, "line_no", fraction, seed)
    return sample.groupBy("rating").agg((F.count(F.lit(1)) / F.lit(fraction)).alias("est_n"))


def approx_top_words(book_lines: DataFrame, k: int = 100, counters: int = HEAVY_HITTER_COUNTERS) -> DataFrame:
    """The ``k`` words with the largest estimated counts and those estimates.

    Each partition keeps a Misra-Gries summary of at most ``counters`` words;
    the summaries are summed per word (a partial aggregate) and the top ``k``
    kept. Every estimate is at most ``occurrences / (counters + 1)`` below the
    true count, and never above it.
    """
    def misra_gries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One mergeable summary per partition: add the batch's counts, and when
        # more than `counters` words are held, subtract the (counters+1)-th
        # largest count from all and keep what stays positive.
        summary = pd.Series(dtype="int64")
        for batch in batches:
            summary = summary.add(batch["word"].value_counts(), fill_value=0).astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary[summary > cut] - cut
        yield pd.DataFrame({"word": summary.index.astype(str), "est_n": summary.to_numpy(dtype="int64")})

    words = words_of_lines(book_lines).select("word")
    summaries = words.mapInPandas(misra_gries, "word string, est_n bigint")
    merged = summaries.groupBy("word").agg(F.sum("est_n").alias("est_n"))
    return merged.orderBy(F.desc("est_n"), F.asc("word")).limit(k)


def approx_distinct_raters_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_raters_per_movie(read_table(spark, data_dir, "ratings"))


def approx_spend_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_spend_quantiles(read_table(spark, data_dir, "purchases"))


def approx_distinct_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_words(read_table(spark, data_dir, "book_lines"))


def sampled_ratings_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampled_ratings_histogram(read_table(spark, data_dir, "ratings"))


def approx_top_words_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_words(read_table(spark, data_dir, "book_lines"))
