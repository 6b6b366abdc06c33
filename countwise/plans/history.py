"""What was known at the time: each rating with its movie's and its user's record before it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.functions.dates import SECONDS_PER_DAY
from countwise.functions.numbers import is_valid_rating
from countwise.operators.lookup import BUSY_KEY_ROWS, busy_keys
from countwise.sources.tables import read_table


def _day(time: str) -> Column:
    return F.floor(F.col(time) / SECONDS_PER_DAY)


def _busy_days(rated: DataFrame, keys: Sequence[str], limit: int) -> tuple[DataFrame, DataFrame]:
    """The busy values ``_id`` of each column ``_key`` in ``keys``, and for each of their days
    the number and sum of valid ratings on earlier days. Both are short and written once."""
    each = rated.select(*keys, _day("rated_at").alias("_day"), "_score").unpivot(["_day", "_score"], list(keys), "_key", "_id")
    busy = busy_keys(each, ["_key", "_id"], limit)
    days = each.join(F.broadcast(busy), ["_key", "_id"], "left_semi").groupBy("_key", "_id", "_day").agg(
        F.count("_score").alias("_n"), F.sum("_score").alias("_total")
    )
    earlier = Window.partitionBy("_key", "_id").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.withColumns({"_n": F.sum("_n").over(earlier), "_total": F.sum("_total").over(earlier)})
    return busy, before.checkpoint()


def _with_record(rated: DataFrame, key: str, name: str, busy: DataFrame, before: DataFrame) -> DataFrame:
    """Add ``<name>_n`` and ``<name>_total``: number and sum of valid ratings of the same ``key``
    at earlier times.

    One window finds them, over all ratings of a key or, for a busy key, over those of a day;
    what came before that day is looked up. Ratings without a key only see their own day."""
    mine = F.col("_key") == key
    marks = busy.where(mine).select(F.col("_id").alias(key), F.lit(True).alias("_busy"))
    by_day = F.col("_busy") | F.col(key).isNull()
    parts = rated.join(F.broadcast(marks), key, "left").withColumn("_part", F.when(by_day, _day("rated_at")))
    so_far = Window.partitionBy(key, "_part").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    known = parts.withColumns({"_own_n": F.count("_score").over(so_far), "_own": F.sum("_score").over(so_far)})
    starts = before.where(mine).select(F.col("_id").alias(key), F.col("_day").alias("_part"), "_n", "_total")
    zero = F.lit(0)
    return known.join(starts, [key, "_part"], "left").select(
        *rated.columns,
        (F.col("_own_n") + F.coalesce("_n", zero)).alias(f"{name}_n"),
        (F.coalesce("_own", zero) + F.coalesce("_total", zero)).alias(f"{name}_total"),
    )


def rating_history_features(ratings: DataFrame, max_at_once: int = BUSY_KEY_ROWS) -> DataFrame:
    """Every timed rating with the number and mean of valid ratings that its movie and its user
    had at strictly earlier times; a mean of none is null. File order plays no part.

    A movie or user with more than ``max_at_once`` ratings is summed up by day first, so that
    no task has to walk through all of them."""
    columns = ["line_no", "user_id", "movie_id", "rating", "rated_at"]
    score = F.when(is_valid_rating("rating"), F.col("rating"))
    rated = ratings.where(F.col("rated_at").isNotNull()).select(*columns, score.alias("_score"))
    busy, before = _busy_days(rated, ["movie_id", "user_id"], max_at_once)
    known = _with_record(rated, "movie_id", "movie", busy, before)
    known = _with_record(known, "user_id", "user", busy, before)
    means = {name: F.try_divide(f"{name}_total", f"{name}_n").alias(f"{name}_mean") for name in ("movie", "user")}
    return known.select(*columns, "movie_n", means["movie"], "user_n", means["user"])


RATING_HISTORY_SQL = """
WITH r AS (SELECT *, rating BETWEEN 1 AND 5 AS ok FROM ratings WHERE rated_at IS NOT NULL)
SELECT line_no, user_id, movie_id, rating, rated_at,
       count(*) FILTER (ok) OVER m AS movie_n, avg(rating) FILTER (ok) OVER m AS movie_mean,
       count(*) FILTER (ok) OVER u AS user_n, avg(rating) FILTER (ok) OVER u AS user_mean
FROM r
WINDOW m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def rating_history_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_history_features(read_table(spark, data_dir, "ratings"))
