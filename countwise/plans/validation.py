"""Data checks that split a table into clean rows and quarantined rows, each
quarantined row labelled with the first rule it breaks.

Rules are ordered ``when`` chains (one pass, no per-row Python). Repeats are
found by grouping equal rows: the group's first occurrence (smallest
``line_no``, or a stable row id when the table has none) stays clean and the
others are quarantined. Grouping is a partial aggregate and the join back is
a shuffle join that adaptive execution splits when one group of copies is huge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.dates import strict_yyyymmdd
from countwise.operators.lookup import DEFAULT_HOT_KEY_ROWS, enrich, split_skew_join
from countwise.session import checkpoint_root
from countwise.sinks.writers import write_quarantine
from countwise.sources.tables import read_table

WEATHER_ELEMENTS = ("TMAX", "TMIN", "TAVG", "PRCP", "SNOW", "SNWD")


def _first_rule(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true, else NULL."""
    expr = None
    for name, cond in rules:
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def mark_repeats(df: DataFrame, cols: Sequence[str], order: str, eligible: Column, name: str = "_repeat",
                 hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Add boolean ``name``: the row is ``eligible`` and an eligible row equal on
    ``cols`` (NULL equal to NULL) has a smaller ``order``.

    One aggregation gives each group's first eligible ``order`` and its size;
    groups larger than ``hot_key_rows`` (a group of copies may hold a third of
    the table) are joined back by broadcast, the rest by a shuffle join."""
    groups = df.groupBy(*cols).agg(
        F.min(F.when(eligible, F.col(order))).alias("_first"),
        F.count(F.when(eligible, F.lit(1))).alias("_copies"),
        F.count(F.lit(1)).alias("_rows"),
    )
    firsts = groups.where(F.col("_copies") > 1).select(*cols, "_first")
    hot = groups.where(F.col("_rows") > hot_key_rows).select(*cols)
    joined = split_skew_join(df, firsts, list(cols), "left", hot_key_rows, null_safe=True, hot_keys=hot,
                             skip_when_none=False)
    flag = eligible & F.col("_first").isNotNull() & (F.col(order) > F.col("_first"))
    return joined.withColumn(name, F.coalesce(flag, F.lit(False))).drop("_first")


def ratings_marked(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Every rating with ``reason``: the first rule it breaks, in the order
    null_rating, rating_out_of_range, null_time, unknown_movie, unknown_user,
    repeated (an earlier line has the same user, movie, rating and time); NULL
    for a clean row."""
    known_movies = movies.select("movie_id").distinct().withColumn("_movie_known", F.lit(True))
    known_users = viewers.select("user_id").distinct().withColumn("_user_known", F.lit(True))
    r = (
        enrich(enrich(ratings, known_movies, "movie_id", "left"), known_users, "user_id", "left")
    )
    early = [
        ("null_rating", F.col("rating").isNull()),
        ("rating_out_of_range", ~F.col("rating").between(1, 5)),
        ("null_time", F.col("rated_at").isNull()),
        ("unknown_movie", F.col("_movie_known").isNull()),
        ("unknown_user", F.col("_user_known").isNull()),
    ]
    r = r.withColumn("_early", _first_rule(early))
    r = mark_repeats(r, ["user_id", "movie_id", "rating", "rated_at"], "line_no", F.lit(True))
    reason = F.coalesce(F.col("_early"), F.when(F.col("_repeat"), F.lit("repeated")))
    return r.select(*ratings.columns, reason.alias("reason"))


def ratings_validation(ratings: DataFrame, movies: DataFrame, viewers: DataFrame) -> DataFrame:
    """Quarantined ratings as ``(line_no, reason)``."""
    marked = ratings_marked(ratings, movies, viewers)
    return marked.where(F.col("reason").isNotNull()).select("line_no", "reason")


RATINGS_VALIDATION_SQL = """
WITH r AS (
  SELECT r.*, m.movie_id IS NOT NULL AS mk, v.user_id IS NOT NULL AS uk,
         line_no > min(line_no) OVER (PARTITION BY r.user_id, r.movie_id, r.rating, r.rated_at) AS rep
  FROM ratings r
  LEFT JOIN (SELECT DISTINCT movie_id FROM movies) m ON m.movie_id = r.movie_id
  LEFT JOIN (SELECT DISTINCT user_id FROM viewers) v ON v.user_id = r.user_id)
SELECT line_no, CASE WHEN rating IS NULL THEN 'null_rating'
                     WHEN rating NOT BETWEEN 1 AND 5 THEN 'rating_out_of_range'
                     WHEN rated_at IS NULL THEN 'null_time'
                     WHEN NOT mk THEN 'unknown_movie'
                     WHEN NOT uk THEN 'unknown_user'
                     WHEN rep THEN 'repeated' END AS reason
FROM r WHERE reason IS NOT NULL
"""


def weather_obs_marked(weather: DataFrame) -> DataFrame:
    """Every observation with ``reason``: bad_date, unknown_element, null_value
    or repeated (of k equal rows passing the earlier rules, k-1 are marked);
    NULL for a clean row."""
    cols = list(weather.columns)
    w = weather.withColumn("_rid", F.monotonically_increasing_id())
    early = [
        ("bad_date", strict_yyyymmdd("obs_date").isNull()),
        ("unknown_element", ~F.col("element").isin(*WEATHER_ELEMENTS)),
        ("null_value", F.col("obs_value").isNull()),
    ]
    w = w.withColumn("_early", _first_rule(early))
    w = mark_repeats(w, cols, "_rid", F.col("_early").isNull())
    reason = F.coalesce(F.col("_early"), F.when(F.col("_repeat"), F.lit("repeated")))
    return w.select(*cols, reason.alias("reason"))


def weather_obs_validation(weather: DataFrame) -> DataFrame:
    """Quarantined observations with all eight columns and ``reason``."""
    return weather_obs_marked(weather).where(F.col("reason").isNotNull())


WEATHER_OBS_VALIDATION_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
           FROM weather_obs),
     e AS (SELECT *, CASE WHEN d IS NULL THEN 'bad_date'
                          WHEN element NOT IN ('TMAX', 'TMIN', 'TAVG', 'PRCP', 'SNOW', 'SNWD') THEN 'unknown_element'
                          WHEN obs_value IS NULL THEN 'null_value' END AS early FROM t),
     n AS (SELECT *, row_number() OVER (PARTITION BY station_id, obs_date, element, obs_value, m_flag, q_flag, s_flag, obs_time
                                        ORDER BY 1) AS k FROM e WHERE early IS NULL)
SELECT station_id, obs_date, element, obs_value, m_flag, q_flag, s_flag, obs_time, early AS reason FROM e WHERE early IS NOT NULL
UNION ALL
SELECT station_id, obs_date, element, obs_value, m_flag, q_flag, s_flag, obs_time, 'repeated' FROM n WHERE k > 1
"""


def purchases_marked(purchases: DataFrame) -> DataFrame:
    """Every purchase with ``reason``: null_amount, negative_amount or repeated
    (of k equal rows passing the earlier rules, k-1 are marked); NULL for a
    clean row."""
    cols = ["customer_id", "item_id", "amount"]
    p = purchases.select(*cols).withColumn("_rid", F.monotonically_increasing_id())
    early = [("null_amount", F.col("amount").isNull()), ("negative_amount", F.col("amount") < 0)]
    p = p.withColumn("_early", _first_rule(early))
    p = mark_repeats(p, cols, "_rid", F.col("_early").isNull())
    reason = F.coalesce(F.col("_early"), F.when(F.col("_repeat"), F.lit("repeated")))
    return p.select(*cols, reason.alias("reason"))


def purchases_validation(purchases: DataFrame) -> DataFrame:
    """Quarantined purchases with their columns and ``reason``."""
    return purchases_marked(purchases).where(F.col("reason").isNotNull())


PURCHASES_VALIDATION_SQL = """
WITH e AS (SELECT *, CASE WHEN amount IS NULL THEN 'null_amount' WHEN amount < 0 THEN 'negative_amount' END AS early
           FROM purchases),
     n AS (SELECT *, row_number() OVER (PARTITION BY customer_id, item_id, amount ORDER BY 1) AS k FROM e WHERE early IS NULL)
SELECT customer_id, item_id, amount, early AS reason FROM e WHERE early IS NOT NULL
UNION ALL SELECT customer_id, item_id, amount, 'repeated' FROM n WHERE k > 1
"""


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` from a marked table: clean rows without
    ``reason``, quarantined rows with it. Checkpoint ``marked`` first when both
    are written, so the rules run once."""
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    return clean, marked.where(F.col("reason").isNotNull())


def write_checked_ratings(ratings: DataFrame, movies: DataFrame, viewers: DataFrame,
                          clean_path: str, quarantine_path: str) -> None:
    """Write clean ratings and quarantined ``(line_no, reason)`` rows."""
    checkpoint_root(ratings.sparkSession)
    marked = ratings_marked(ratings, movies, viewers).checkpoint(eager=True)
    clean, bad = split_marked(marked)
    write_quarantine(clean, bad.select("line_no", "reason"), clean_path, quarantine_path)


def write_checked_weather(weather: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean observations (``obs_date`` as a DATE) and quarantined rows."""
    checkpoint_root(weather.sparkSession)
    marked = weather_obs_marked(weather).checkpoint(eager=True)
    clean, bad = split_marked(marked)
    write_quarantine(clean.withColumn("obs_date", strict_yyyymmdd("obs_date")), bad, clean_path, quarantine_path)


def write_checked_purchases(purchases: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write clean purchases and quarantined rows."""
    checkpoint_root(purchases.sparkSession)
    marked = purchases_marked(purchases).checkpoint(eager=True)
    clean, bad = split_marked(marked)
    write_quarantine(clean, bad, clean_path, quarantine_path)


def ratings_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_validation(
        read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"), read_table(spark, data_dir, "viewers")
    )


def weather_obs_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_obs_validation(read_table(spark, data_dir, "weather_obs"))


def purchases_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return purchases_validation(read_table(spark, data_dir, "purchases"))
