"""Rating and catalogue jobs: histograms, popularity, titles, per-movie and
per-user statistics, viewer breakdowns, file-order positions and data checks.

Each job takes DataFrames and returns one; each ``*_job(spark, data_dir)``
reads the Parquet tables in ``data_dir`` and runs it. The ``*_SQL`` constants
state the same results in DuckDB SQL over the same tables and back the tests.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.dates import utc_month_of_epoch
from countwise.functions.numbers import is_valid_rating, ten_year_band, valid_rating
from countwise.operators.aggregates import count_by, top_k, top_k_per_group
from countwise.operators.lookup import enrich, pick_per_key, require_present
from countwise.operators.positions import global_position, prior_running_max, row_sequence
from countwise.sources.tables import read_table

RATING_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "rated_at"]
# Rows whose distinct values one task keeps in memory.
ROWS_PER_TASK = 1_000_000


# --- counts and popularity -------------------------------------------------

def ratings_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per rating value, every row counted as it is; by rating, NULL first."""
    return count_by(ratings, "rating").orderBy(F.col("rating").asc_nulls_first())


RATINGS_HISTOGRAM_SQL = "SELECT rating, count(*) AS n FROM ratings GROUP BY rating ORDER BY rating NULLS FIRST"


def popular_movies(ratings: DataFrame) -> DataFrame:
    """Rating rows per movie id, whatever the score; most rated first."""
    return count_by(ratings, "movie_id").orderBy(F.desc("n"), F.asc("movie_id"))


POPULAR_MOVIES_SQL = "SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id ORDER BY n DESC, movie_id"


def movie_title_dimension(movies: DataFrame) -> DataFrame:
    """One title per movie id: the usable (non-null, non-empty) title on the line
    with the largest line_no, kept exactly as stored."""
    usable = movies.where(F.col("title").isNotNull() & (F.col("title") != ""))
    return pick_per_key(usable, "movie_id", "line_no", ["title"], latest=True)


MOVIE_TITLE_DIMENSION_SQL = """
SELECT movie_id, arg_max(title, line_no) AS title
FROM movies WHERE title IS NOT NULL AND title <> '' GROUP BY movie_id
"""


def popular_movie_titles(ratings: DataFrame, movies: DataFrame, on_missing: str = "null") -> DataFrame:
    """``popular_movies`` with titles attached after counting, so equal titles
    stay separate rows. ``on_missing='error'`` fails the job when a counted movie
    has no title; ``'null'`` leaves the title NULL."""
    counts = popular_movies(ratings).select("movie_id", "n")
    titled = enrich(counts, movie_title_dimension(movies), "movie_id")
    title = F.col("title")
    if on_missing == "error":
        title = require_present(title, "a rated movie has no title in the catalogue")
    return titled.select("movie_id", title.alias("title"), "n").orderBy(F.desc("n"), F.asc("movie_id"))


POPULAR_MOVIE_TITLES_SQL = f"""
WITH t AS ({MOVIE_TITLE_DIMENSION_SQL}),
     c AS (SELECT movie_id, count(*) AS n FROM ratings GROUP BY movie_id)
SELECT c.movie_id, t.title, c.n FROM c LEFT JOIN t USING (movie_id) ORDER BY c.n DESC, c.movie_id
"""


def ratings_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating row unchanged plus its movie's title (NULL when none)."""
    return enrich(ratings.select(*RATING_COLUMNS), movie_title_dimension(movies), "movie_id").select(
        *RATING_COLUMNS, "title"
    )


RATINGS_WITH_TITLES_SQL = f"""
WITH t AS ({MOVIE_TITLE_DIMENSION_SQL})
SELECT r.line_no, r.user_id, r.movie_id, r.rating, r.rated_at, t.title
FROM ratings r LEFT JOIN t USING (movie_id)
"""


# --- per-movie and per-user statistics ------------------------------------

def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: all rows, valid rows (1-5), mean/min/max of valid ratings and
    distinct raters."""
    v = valid_rating("rating")
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("n_valid"),
        F.avg(v).alias("avg_rating"),
        F.min(v).alias("min_rating"),
        F.max(v).alias("max_rating"),
        F.countDistinct("user_id").alias("distinct_users"),
    )


VALID = "CASE WHEN rating BETWEEN 1 AND 5 THEN rating END"

MOVIE_RATING_STATS_SQL = f"""
SELECT movie_id, count(*) AS n, count({VALID}) AS n_valid, avg({VALID}) AS avg_rating,
       min({VALID}) AS min_rating, max({VALID}) AS max_rating, count(DISTINCT user_id) AS distinct_users
FROM ratings GROUP BY movie_id
"""


def top_rated_movies(ratings: DataFrame, movies: DataFrame, min_votes: int = 100, k: int = 20) -> DataFrame:
    """The ``k`` best mean ratings among movies with at least ``min_votes`` valid
    ratings, with titles; ties go to more votes, then the smaller id."""
    stats = movie_rating_stats(ratings).where(F.col("n_valid") >= min_votes)
    best = top_k(stats, [F.desc("avg_rating"), F.desc("n_valid"), F.asc("movie_id")], k)
    # At most k rows: join the title dimension to them, not the other way round.
    titles = movie_title_dimension(movies).join(F.broadcast(best.select("movie_id")), "movie_id")
    out = best.join(titles, "movie_id", "left")
    return out.select("rank", "movie_id", "title", "avg_rating", "n_valid").orderBy("rank")


TOP_RATED_MOVIES_SQL = f"""
WITH s AS ({MOVIE_RATING_STATS_SQL}), t AS ({MOVIE_TITLE_DIMENSION_SQL}),
     r AS (SELECT *, row_number() OVER (ORDER BY avg_rating DESC, n_valid DESC, movie_id) AS rank
           FROM s WHERE n_valid >= 100)
SELECT CAST(rank AS INTEGER) AS rank, r.movie_id, t.title, r.avg_rating, r.n_valid
FROM r LEFT JOIN t USING (movie_id) WHERE rank <= 20 ORDER BY rank
"""


def user_activity_summary(ratings: DataFrame) -> DataFrame:
    """Per user: volume, valid volume and mean, distinct movies, first and last
    rating time."""
    v = valid_rating("rating")
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(v).alias("n_valid"),
        F.avg(v).alias("avg_rating"),
        F.countDistinct("movie_id").alias("distinct_movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


USER_ACTIVITY_SUMMARY_SQL = f"""
SELECT user_id, count(*) AS n, count({VALID}) AS n_valid, avg({VALID}) AS avg_rating,
       count(DISTINCT movie_id) AS distinct_movies, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""


# --- viewer and catalogue breakdowns --------------------------------------

def _valid_ratings_of_viewers(ratings: DataFrame, viewers: DataFrame, viewer_cols: list[str]) -> DataFrame:
    valid = ratings.where(is_valid_rating("rating")).select("user_id", "rating")
    return enrich(valid, viewers.select("user_id", *viewer_cols), "user_id", "inner")


def rating_stats_by_occupation(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Valid ratings of known viewers per occupation (trimmed of spaces and
    lower-cased; NULL is one group): volume, mean and distinct raters."""
    joined = _valid_ratings_of_viewers(ratings, viewers, ["occupation"])
    joined = joined.withColumn("occupation", F.lower(F.trim(F.col("occupation"))))
    return joined.groupBy("occupation").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("avg_rating"),
        F.countDistinct("user_id").alias("n_users"),
    )


RATING_STATS_BY_OCCUPATION_SQL = """
SELECT lower(trim(v.occupation, ' ')) AS occupation, count(*) AS n_ratings, avg(r.rating) AS avg_rating,
       count(DISTINCT r.user_id) AS n_users
FROM ratings r JOIN viewers v USING (user_id) WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1
"""


def rating_stats_by_age_band_gender(ratings: DataFrame, viewers: DataFrame) -> DataFrame:
    """Valid ratings of known viewers per ten-year age band and upper-cased gender."""
    joined = _valid_ratings_of_viewers(ratings, viewers, ["age", "gender"])
    joined = joined.select(
        ten_year_band("age").alias("age_band"), F.upper(F.col("gender")).alias("gender"), "rating"
    )
    return joined.groupBy("age_band", "gender").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")
    )


RATING_STATS_BY_AGE_BAND_GENDER_SQL = """
SELECT CAST(floor(v.age / 10) * 10 AS INTEGER) AS age_band, upper(v.gender) AS gender,
       count(*) AS n_ratings, avg(r.rating) AS avg_rating
FROM ratings r JOIN viewers v USING (user_id) WHERE r.rating BETWEEN 1 AND 5 GROUP BY 1, 2
"""


def _latest_movie_lines(movies: DataFrame, values: list[str]) -> DataFrame:
    return pick_per_key(movies, "movie_id", "line_no", values, latest=True)


def genre_popularity(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre of the movie's latest catalogue line: rating rows, valid mean and
    distinct movies. Ratings are counted per movie first, then spread over genres,
    so the fact table is never multiplied by genre."""
    v = valid_rating("rating")
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count(v).alias("_nv"), F.sum(v).alias("_sv")
    )
    genres = _latest_movie_lines(movies, ["genres"]).select(
        "movie_id", F.explode(F.array_distinct("genres")).alias("genre")
    )
    joined = per_movie.join(genres, "movie_id", "inner")
    return joined.groupBy("genre").agg(
        F.sum("_n").alias("n_ratings"),
        F.try_divide(F.sum("_sv").cast("double"), F.sum("_nv")).alias("avg_rating"),
        F.countDistinct("movie_id").alias("n_movies"),
    )


GENRE_POPULARITY_SQL = f"""
WITH g AS (SELECT movie_id, unnest(list_distinct(arg_max(genres, line_no))) AS genre FROM movies GROUP BY movie_id)
SELECT g.genre, count(*) AS n_ratings, avg({VALID}) AS avg_rating, count(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN g USING (movie_id) GROUP BY g.genre
"""


def release_decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings per release decade of the movie's latest catalogue line
    (NULL decade for a NULL date); movies missing from the catalogue count nowhere."""
    per_movie = (
        ratings.where(is_valid_rating("rating"))
        .groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_s"))
    )
    decades = _latest_movie_lines(movies, ["release_date"]).select(
        "movie_id", ten_year_band(F.year("release_date")).alias("decade")
    )
    joined = per_movie.join(decades, "movie_id", "inner")
    return joined.groupBy("decade").agg(
        F.sum("_n").alias("n_ratings"),
        F.try_divide(F.sum("_s").cast("double"), F.sum("_n")).alias("avg_rating"),
        F.countDistinct("movie_id").alias("n_movies"),
    )


RELEASE_DECADE_RATINGS_SQL = """
WITH d AS (SELECT movie_id,
                  CAST(floor(year((array_agg(release_date ORDER BY line_no DESC))[1]) / 10) * 10 AS INTEGER) AS decade
           FROM movies GROUP BY movie_id)
SELECT d.decade, count(*) AS n_ratings, avg(r.rating) AS avg_rating, count(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN d USING (movie_id) WHERE r.rating BETWEEN 1 AND 5 GROUP BY d.decade
"""


def unknown_movie_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids on no catalogue line, with their rating rows."""
    known = movies.select("movie_id").distinct()
    return count_by(ratings, "movie_id").join(known, "movie_id", "left_anti")


UNKNOWN_MOVIE_RATINGS_SQL = """
SELECT movie_id, count(*) AS n FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


def movies_never_rated(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movie ids that no rating mentions, with their title (or NULL)."""
    ids = movies.select("movie_id").distinct()
    rated = ratings.select("movie_id").distinct()
    unrated = ids.join(rated, "movie_id", "left_anti")
    return unrated.join(movie_title_dimension(movies), "movie_id", "left")


MOVIES_NEVER_RATED_SQL = f"""
WITH t AS ({MOVIE_TITLE_DIMENSION_SQL})
SELECT m.movie_id, t.title FROM (SELECT DISTINCT movie_id FROM movies) m LEFT JOIN t USING (movie_id)
WHERE m.movie_id NOT IN (SELECT movie_id FROM ratings)
"""


# --- time -------------------------------------------------------------------

def monthly_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per UTC month of rating time: rows, distinct users, valid mean."""
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("month", utc_month_of_epoch("rated_at"))
    return dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg(valid_rating("rating")).alias("avg_rating"),
    )


MONTH = "strftime(make_timestamp(rated_at * 1000000), '%Y-%m')"

MONTHLY_RATING_VOLUME_SQL = f"""
SELECT {MONTH} AS month, count(*) AS n, count(DISTINCT user_id) AS n_users, avg({VALID}) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1
"""


def movie_monthly_top10(ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most rated movies of each UTC month (ties to the smaller id)."""
    dated = ratings.where(F.col("rated_at").isNotNull()).withColumn("month", utc_month_of_epoch("rated_at"))
    counts = count_by(dated, ["month", "movie_id"])
    ranked = top_k_per_group(counts, "month", [F.desc("n"), F.asc("movie_id")], k)
    return ranked.select("month", "rank", "movie_id", "n")


MOVIE_MONTHLY_TOP10_SQL = f"""
WITH c AS (SELECT {MONTH} AS month, movie_id, count(*) AS n FROM ratings WHERE rated_at IS NOT NULL GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, movie_id) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, movie_id, n FROM r WHERE rank <= 10
"""


# --- repeats and revisions ----------------------------------------------------

def repeated_ratings_report(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with two or more rows: counts, line span and the
    rating on the last line."""
    out = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("rating").alias("n_distinct_ratings"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.max_by("rating", "line_no").alias("last_rating"),
    )
    return out.where(F.col("n_rows") >= 2)


REPEATED_RATINGS_REPORT_SQL = """
SELECT user_id, movie_id, count(*) AS n_rows, count(DISTINCT rating) AS n_distinct_ratings,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       (array_agg(rating ORDER BY line_no DESC))[1] AS last_rating
FROM ratings GROUP BY user_id, movie_id HAVING count(*) >= 2
"""


def dedupe_repeated_ratings(ratings: DataFrame) -> DataFrame:
    """First occurrence (smallest line_no) of each group of rows equal in user,
    movie, rating and time, NULL equal to NULL; re-ratings are kept.

    Few rows repeat, so a task remembers nearly all of its rows. They are dealt out first,
    to as many tasks as keep that number bounded."""
    keys = ["user_id", "movie_id", "rating", "rated_at"]
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / ROWS_PER_TASK))
    return ratings.repartition(tasks, *keys).groupBy(*keys).agg(F.min("line_no").alias("line_no")).select(*RATING_COLUMNS)


DEDUPE_REPEATED_RATINGS_SQL = """
SELECT min(line_no) AS line_no, user_id, movie_id, rating, rated_at
FROM ratings GROUP BY user_id, movie_id, rating, rated_at
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user, movie): the values of the row with the largest line_no, NULLs
    included - the table a line-by-line upsert would leave behind."""
    out = pick_per_key(ratings, ["user_id", "movie_id"], "line_no", ["rating", "rated_at", "line_no"])
    return out.select("user_id", "movie_id", "rating", "rated_at", "line_no")


LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, (array_agg(rating ORDER BY line_no DESC))[1] AS rating,
       (array_agg(rated_at ORDER BY line_no DESC))[1] AS rated_at, max(line_no) AS line_no
FROM ratings GROUP BY user_id, movie_id
"""


# --- file order ---------------------------------------------------------------

def user_rating_sequence(ratings: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Each row's 1-based rank among its user's rows by line_no; heavy users are
    numbered in ordered buckets, not in one task."""
    kw = {"max_group_rows": max_group_rows} if max_group_rows else {}
    out = row_sequence(ratings.select("line_no", "user_id"), "line_no", ["user_id"], "seq", 1, **kw)
    return out.select("line_no", "user_id", "seq")


USER_RATING_SEQUENCE_SQL = """
SELECT line_no, user_id, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS seq FROM ratings
"""


def global_row_position(ratings: DataFrame, max_group_rows: int | None = None) -> DataFrame:
    """Dense 0-based position of every rating by line_no."""
    kw = {"max_group_rows": max_group_rows} if max_group_rows else {}
    return global_position(ratings.select("line_no"), "line_no", "pos", **kw).select("line_no", "pos")


GLOBAL_ROW_POSITION_SQL = "SELECT line_no, row_number() OVER (ORDER BY line_no) - 1 AS pos FROM ratings"


def late_rating_detection(ratings: DataFrame, max_lag_seconds: int = 21600, max_group_rows: int | None = None) -> DataFrame:
    """Rows whose time is more than ``max_lag_seconds`` behind the latest time
    seen on earlier lines, with that lag."""
    kw = {"max_group_rows": max_group_rows} if max_group_rows else {}
    seen = prior_running_max(ratings.select("line_no", "user_id", "rated_at"), "line_no", "rated_at", "_seen", **kw)
    lag = F.col("_seen") - F.col("rated_at")
    late = seen.where(F.col("rated_at").isNotNull() & F.col("_seen").isNotNull() & (lag > max_lag_seconds))
    return late.select("line_no", "user_id", "rated_at", lag.alias("lag_seconds"))


LATE_RATING_DETECTION_SQL = """
WITH s AS (SELECT line_no, user_id, rated_at,
                  max(rated_at) OVER (ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
           FROM ratings)
SELECT line_no, user_id, rated_at, m - rated_at AS lag_seconds FROM s
WHERE rated_at IS NOT NULL AND m IS NOT NULL AND m - rated_at > 21600
"""


# --- runners --------------------------------------------------------------

def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def ratings_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_histogram(_t(spark, data_dir, "ratings"))


def popular_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movies(_t(spark, data_dir, "ratings"))


def movie_title_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_title_dimension(_t(spark, data_dir, "movies"))


def popular_movie_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movie_titles(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def ratings_with_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_with_titles(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def movie_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_rating_stats(_t(spark, data_dir, "ratings"))


def top_rated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_movies(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_activity_summary(_t(spark, data_dir, "ratings"))


def rating_stats_by_occupation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_stats_by_occupation(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "viewers"))


def rating_stats_by_age_band_gender_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_stats_by_age_band_gender(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "viewers"))


def genre_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return genre_popularity(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def release_decade_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return release_decade_ratings(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def unknown_movie_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unknown_movie_ratings(_t(spark, data_dir, "ratings"), _t(spark, data_dir, "movies"))


def movies_never_rated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movies_never_rated(_t(spark, data_dir, "movies"), _t(spark, data_dir, "ratings"))


def monthly_rating_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_rating_volume(_t(spark, data_dir, "ratings"))


def movie_monthly_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return movie_monthly_top10(_t(spark, data_dir, "ratings"))


def repeated_ratings_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_ratings_report(_t(spark, data_dir, "ratings"))


def dedupe_repeated_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_repeated_ratings(_t(spark, data_dir, "ratings"))


def user_rating_sequence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_rating_sequence(_t(spark, data_dir, "ratings"))


def global_row_position_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return global_row_position(_t(spark, data_dir, "ratings"))


def late_rating_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_rating_detection(_t(spark, data_dir, "ratings"))
