"""Keyed upsert of ratings: later lines overwrite earlier ones per (user, movie)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.plans.ratings import RATING_COLUMNS
from countwise.session import scratch_path
from countwise.sinks.writers import read_upsert_table, upsert_latest
from countwise.sources.tables import read_table

RATING_KEYS = ["user_id", "movie_id"]
UPSERT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "line_no"]


def upsert_ratings(spark: SparkSession, target: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of ratings into the table at ``target``: per (user, movie)
    the row with the largest line_no wins, NULL rating or time included.
    Batches may arrive in any grouping and be re-applied safely."""
    rows = batch.select(*RATING_COLUMNS).select(*UPSERT_COLUMNS)
    return upsert_latest(spark, target, rows, RATING_KEYS, "line_no").select(*UPSERT_COLUMNS)


def current_ratings(spark: SparkSession, target: str) -> DataFrame | None:
    """The current upserted ratings table at ``target`` (None before the first merge)."""
    return read_upsert_table(spark, target)


def latest_rating_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all ratings into a new target table and return the table."""
    target = scratch_path(spark, "ratings-upsert")
    return upsert_ratings(spark, target, read_table(spark, data_dir, "ratings"))
