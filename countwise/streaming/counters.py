"""Counters kept up to date while files keep arriving (Structured Streaming).

Every job here is a stateful streaming aggregation in ``update`` mode: Spark
keeps the running state in its state store under the query's checkpoint, and
each micro-batch emits only the keys it changed. The sink writes those rows to
``<result>/updates/batch_id=<n>`` (overwriting that folder if the batch is
replayed) and, every few batches, a merged snapshot to
``<result>/snapshots/batch_id=<n>``; the current result is, per key, the row
of the highest batch id over the newest snapshot and the batches after it. Progress,
state and output are all tied to the checkpoint, so a stop and restart neither
loses nor double-counts a row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from countwise.functions.text import lower_words
from countwise.operators.lookup import pick_per_key
from countwise.sinks.commits import committed, write_committed

WINDOW_HOUR = "1 hour"


# Every this many micro-batches the writer also stores a full snapshot of the
# result, so reading the current result never scans more than one snapshot
# plus the batches written since.
SNAPSHOT_EVERY = 20


def _merged(spark: SparkSession, result_path: str, keys: Sequence[str], schema: str,
            before: int | None = None) -> DataFrame:
    """Per key, the latest row over the newest snapshot and the batches after
    it (only batches and snapshots with ids below ``before``, when given)."""
    columns = spark.createDataFrame([], schema).columns
    values = [c for c in columns if c not in keys]
    root = result_path.rstrip("/")
    snaps = [i for i in committed(spark, f"{root}/snapshots", "batch_id") if before is None or i < before]
    last = snaps[-1] if snaps else -1
    parts = []
    if snaps:
        parts.append(spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/snapshots")
                     .where(F.col("batch_id") == last))
    # Only finished batches: a running query may be writing the next one.
    done = [
        i for i in committed(spark, f"{root}/updates", "batch_id")
        if i > last and (before is None or i < before)
    ]
    if done:
        updates = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{root}/updates")
        parts.append(updates.where(F.col("batch_id").isin(done)))
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return pick_per_key(rows, list(keys), "batch_id", values, latest=True).select(*columns)


def keyed_batch_writer(
    result_path: str, keys: Sequence[str], schema: str, snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: each batch's updated rows go to
    ``updates/batch_id=<n>``, and every ``snapshot_every`` batches the merged
    result goes to ``snapshots/batch_id=<n>``. A replayed batch overwrites its
    own folders with the same rows, so writes are idempotent."""
    root = result_path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        write_committed(batch, f"{root}/updates/batch_id={batch_id}")
        if snapshot_every and batch_id % snapshot_every == snapshot_every - 1:
            spark = batch.sparkSession
            if batch_id in committed(spark, f"{root}/snapshots", "batch_id"):
                return  # a replay: this snapshot was already committed with the same rows
            # Built from older snapshots and updates up to this batch only.
            snap = _merged(spark, root, keys, schema, before=batch_id + 1)
            write_committed(snap, f"{root}/snapshots/batch_id={batch_id}")

    return write


def run_until_caught_up(
    updates: DataFrame, result_path: str, checkpoint_path: str, keys: Sequence[str], schema: str,
    output_mode: str = "update", snapshot_every: int = SNAPSHOT_EVERY,
) -> None:
    """Process everything available now, in as many micro-batches as needed,
    then stop. Running it again later picks up only files that arrived since."""
    query = (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(keyed_batch_writer(result_path, keys, schema, snapshot_every))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_running(
    updates: DataFrame, result_path: str, checkpoint_path: str, keys: Sequence[str], schema: str,
    output_mode: str = "update", every: str = "1 minute", snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery:
    """Start the same query as a long-running service that picks up new files
    every ``every``; returns the query handle (``stop()`` it to end). Restarting
    with the same checkpoint resumes where it stopped."""
    return (
        updates.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(keyed_batch_writer(result_path, keys, schema, snapshot_every))
        .trigger(processingTime=every)
        .start()
    )


def current_result(spark: SparkSession, result_path: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The current result table: per key, the row of the latest batch that
    changed it. ``schema`` is the DDL of the result columns."""
    return _merged(spark, result_path, keys, schema)


# --- the running aggregations ------------------------------------------------

def rating_histogram_updates(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def movie_count_updates(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))


def word_count_updates(book_lines: DataFrame) -> DataFrame:
    words = book_lines.select(F.explode(lower_words("line")).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def customer_spend_updates(purchases: DataFrame) -> DataFrame:
    return purchases.groupBy("customer_id").agg(F.sum("amount").alias("total_spent"))


def station_extreme_updates(weather: DataFrame) -> DataFrame:
    temps = weather.where(F.col("element").isin("TMIN", "TMAX") & F.col("obs_value").isNotNull())
    agg = temps.groupBy("station_id").agg(
        F.min(F.when(F.col("element") == "TMIN", F.col("obs_value"))).alias("_lo"),
        F.max(F.when(F.col("element") == "TMAX", F.col("obs_value"))).alias("_hi"),
    )
    return agg.select(
        "station_id",
        (F.col("_lo").cast("double") / 10.0).alias("min_temp_c"),
        (F.col("_hi").cast("double") / 10.0).alias("max_temp_c"),
    )


def _event_time(seconds: str | Column) -> Column:
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(c)


def hourly_rating_updates(ratings: DataFrame) -> DataFrame:
    """Ratings per UTC clock hour of rating time; late rows still count in their
    own hour (no watermark, so no window is ever closed)."""
    timed = ratings.where(F.col("rated_at").isNotNull()).withColumn("_t", _event_time("rated_at"))
    agg = timed.groupBy(F.window("_t", WINDOW_HOUR)).agg(F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("window.start").alias("window_start"), "n")


def late_windowed_counts(ratings: DataFrame, lateness: str = "6 hours") -> DataFrame:
    """Hourly counts with a lateness limit, for output mode ``append``.

    After each run the watermark stands at the latest rating time seen minus
    ``lateness``; an hour is emitted once, when the watermark passes its end, and its
    state is then dropped. A row is dropped as too late when its hour was final before
    the run that reads it, so every count is final when emitted. Files that arrive
    together must be read in one micro-batch: within a run Spark judges a batch by the
    watermark before the last one."""
    timed = ratings.where(F.col("rated_at").isNotNull()).withColumn("_t", _event_time("rated_at"))
    agg = timed.withWatermark("_t", lateness).groupBy(F.window("_t", WINDOW_HOUR)).agg(
        F.count(F.lit(1)).alias("n")
    )
    return agg.select(F.col("window.start").alias("window_start"), "n")


def finished_sessions(ratings: DataFrame, gap: int, lateness: int) -> DataFrame:
    """Each user's sittings, for output mode ``append``: one is emitted once, when the watermark
    (latest rating time minus ``lateness`` seconds) is more than ``gap`` seconds past its end.

    Ratings at most ``gap`` seconds apart share a sitting. Times are whole seconds, so half a
    second more keeps a pause of exactly ``gap`` inside a sitting that is still open."""
    timed = ratings.where(F.col("rated_at").isNotNull()).withColumn("_t", _event_time("rated_at"))
    return (
        timed.withWatermark("_t", f"{lateness} seconds")
        .groupBy("user_id", F.session_window("_t", f"{1000 * gap + 500} milliseconds"))
        .agg(F.min("rated_at").alias("session_start"), F.max("rated_at").alias("session_end"), F.count("*").alias("n"))
        .select("user_id", "session_start", "session_end", "n")
    )
