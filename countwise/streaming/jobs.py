"""Streaming jobs over arriving Parquet files of the rating, text, purchase and
weather tables.

Each ``streaming_*`` function reads ``<source_dir>/<table>.parquet`` (a file or
a folder that keeps receiving part files) as a stream, brings the result up to
date with everything that has arrived, and returns the current result table.
``work_dir`` holds the query's checkpoint and its result; calling the function
again with the same ``work_dir`` resumes where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from countwise.plans.behaviour import SESSION_GAP
from countwise.session import scratch_path
from countwise.sources.tables import stream_table
from countwise.streaming import counters


def _run(spark: SparkSession, updates: DataFrame, work_dir: str, keys: list[str], schema: str,
         output_mode: str = "update", snapshot_every: int = counters.SNAPSHOT_EVERY) -> DataFrame:
    result, checkpoint = f"{work_dir}/result", f"{work_dir}/checkpoint"
    counters.run_until_caught_up(updates, result, checkpoint, keys, schema, output_mode, snapshot_every)
    return counters.current_result(spark, result, keys, schema)


def streaming_ratings_histogram(spark: SparkSession, source_dir: str, work_dir: str,
                                max_files_per_trigger: int | None = None,
                                snapshot_every: int = counters.SNAPSHOT_EVERY) -> DataFrame:
    """Rows per rating value (NULL included), kept up to date."""
    stream = stream_table(spark, source_dir, "ratings", max_files_per_trigger)
    return _run(spark, counters.rating_histogram_updates(stream), work_dir, ["rating"], "rating int, n bigint",
                snapshot_every=snapshot_every)


def streaming_popular_movies(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows per movie id, kept up to date."""
    stream = stream_table(spark, source_dir, "ratings", max_files_per_trigger)
    return _run(spark, counters.movie_count_updates(stream), work_dir, ["movie_id"], "movie_id bigint, n bigint")


def streaming_word_count(spark: SparkSession, source_dir: str, work_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Occurrences per lower-cased word, kept up to date."""
    stream = stream_table(spark, source_dir, "book_lines", max_files_per_trigger)
    return _run(spark, counters.word_count_updates(stream), work_dir, ["word"], "word string, n bigint")


def streaming_customer_spend(spark: SparkSession, source_dir: str, work_dir: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Exact decimal spend per customer, kept up to date."""
    stream = stream_table(spark, source_dir, "purchases", max_files_per_trigger)
    return _run(spark, counters.customer_spend_updates(stream), work_dir, ["customer_id"],
                "customer_id bigint, total_spent decimal(28,2)")


def streaming_station_extremes(spark: SparkSession, source_dir: str, work_dir: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per station, lowest TMIN and highest TMAX in degrees, kept up to date."""
    stream = stream_table(spark, source_dir, "weather_obs", max_files_per_trigger)
    return _run(spark, counters.station_extreme_updates(stream), work_dir, ["station_id"],
                "station_id string, min_temp_c double, max_temp_c double")


def streaming_hourly_rating_counts(spark: SparkSession, source_dir: str, work_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ratings per UTC hour of rating time, late rows included."""
    stream = stream_table(spark, source_dir, "ratings", max_files_per_trigger)
    return _run(spark, counters.hourly_rating_updates(stream), work_dir, ["window_start"],
                "window_start timestamp, n bigint")


def streaming_late_windowed_counts(spark: SparkSession, source_dir: str, work_dir: str,
                                   lateness: str = "6 hours") -> DataFrame:
    """Finalised hourly counts under a lateness limit: hours the watermark has
    closed, each emitted once. Rows for hours that an earlier run closed are dropped; what
    arrived since that run is read together, so none of it makes the rest late."""
    stream = stream_table(spark, source_dir, "ratings")
    return _run(spark, counters.late_windowed_counts(stream, lateness), work_dir, ["window_start"],
                "window_start timestamp, n bigint", output_mode="append")


def streaming_rating_sessions(spark: SparkSession, source_dir: str, work_dir: str, gap: int = SESSION_GAP,
                              lateness: int = SESSION_GAP) -> DataFrame:
    """Each user's sittings that are over, reported once; those still open get no row. What
    arrived since the last run is read together."""
    stream = stream_table(spark, source_dir, "ratings")
    return _run(spark, counters.finished_sessions(stream, gap, lateness), work_dir, ["user_id", "session_start"],
                "user_id bigint, session_start bigint, session_end bigint, n bigint", output_mode="append")


def _fresh(spark: SparkSession, label: str) -> str:
    return scratch_path(spark, label)


def streaming_ratings_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_ratings_histogram(spark, data_dir, _fresh(spark, "stream-ratings-histogram"))


def streaming_popular_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_popular_movies(spark, data_dir, _fresh(spark, "stream-popular-movies"))


def streaming_word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_word_count(spark, data_dir, _fresh(spark, "stream-word-count"))


def streaming_customer_spend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_customer_spend(spark, data_dir, _fresh(spark, "stream-customer-spend"))


def streaming_station_extremes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_station_extremes(spark, data_dir, _fresh(spark, "stream-station-extremes"))


def streaming_hourly_rating_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return streaming_hourly_rating_counts(spark, data_dir, _fresh(spark, "stream-hourly-ratings"))
