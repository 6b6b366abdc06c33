"""Console-style reports of the batch jobs, as ``(line_no, line)`` tables
(ordered) or ``line`` tables (one sentence). Each one renders the result of
the batch job of the same name; ``countwise.sinks.writers.write_report``
writes any of them as a text file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.plans import friends, heroes, ratings, text, weather
from countwise.sinks.reports import (
    REDUCED_BY_KEY_HEADING,
    colon_text,
    most_connected_sentence,
    numbered_lines,
    pair_text,
    wettest_day_sentence,
)
from countwise.sources.tables import read_table


def ratings_histogram_report(r: DataFrame) -> DataFrame:
    """``(rating,n)`` lines by rating ascending, NULL first."""
    h = ratings.ratings_histogram(r)
    return numbered_lines(h, pair_text("rating", "n"), [F.col("rating").asc_nulls_first()])


def avg_friends_by_age_report(f: DataFrame) -> DataFrame:
    """``(age,avg)`` lines by age ascending."""
    return numbered_lines(friends.avg_friends_by_age(f), pair_text("age", "avg_friends"), [F.col("age").asc_nulls_first()])


def avg_friends_by_name_report(f: DataFrame) -> DataFrame:
    """``(name,avg)`` lines by name in code-point order."""
    return numbered_lines(friends.avg_friends_by_name(f), pair_text("name", "avg_friends"),
                          [F.col("name").asc_nulls_first()])


def total_friends_by_name_report(f: DataFrame) -> DataFrame:
    """A heading, then ``(name,total)`` lines (by name, for a stable file)."""
    return numbered_lines(friends.total_friends_by_name(f), pair_text("name", "total"),
                          [F.col("name").asc_nulls_first()], header=[REDUCED_BY_KEY_HEADING])


def word_count_report(lines: DataFrame) -> DataFrame:
    """``word:n`` lines, most frequent first."""
    return numbered_lines(text.word_count(lines), colon_text("word", "n"), [F.desc("n"), F.asc("word")])


def popular_movies_report(r: DataFrame) -> DataFrame:
    """``movie_id:n`` lines, most rated first."""
    return numbered_lines(ratings.popular_movies(r), colon_text("movie_id", "n"), [F.desc("n"), F.asc("movie_id")])


def popular_movie_titles_report(r: DataFrame, movies: DataFrame) -> DataFrame:
    """``(title,n)`` lines, most rated first."""
    t = ratings.popular_movie_titles(r, movies)
    return numbered_lines(t, pair_text("title", "n"), [F.desc("n"), F.asc("movie_id")])


def wettest_day_report(w: DataFrame) -> DataFrame:
    """The wettest-day sentence (no line when there is no candidate)."""
    return wettest_day_sentence(weather.wettest_day(w))


def most_connected_hero_report(links: DataFrame, names: DataFrame) -> DataFrame:
    """The most-connected-hero sentence."""
    return most_connected_sentence(heroes.most_connected_hero(links, names))


def ratings_histogram_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_histogram_report(read_table(spark, data_dir, "ratings"))


def avg_friends_by_age_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends_by_age_report(read_table(spark, data_dir, "friends"))


def avg_friends_by_name_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends_by_name_report(read_table(spark, data_dir, "friends"))


def total_friends_by_name_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_friends_by_name_report(read_table(spark, data_dir, "friends"))


def word_count_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_count_report(read_table(spark, data_dir, "book_lines"))


def popular_movies_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movies_report(read_table(spark, data_dir, "ratings"))


def popular_movie_titles_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return popular_movie_titles_report(read_table(spark, data_dir, "ratings"), read_table(spark, data_dir, "movies"))


def wettest_day_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return wettest_day_report(read_table(spark, data_dir, "weather_obs"))


def most_connected_hero_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_connected_hero_report(read_table(spark, data_dir, "hero_links"), read_table(spark, data_dir, "hero_names"))


# DuckDB statements of the same reports.
RATINGS_HISTOGRAM_REPORT_SQL = """
SELECT row_number() OVER (ORDER BY rating NULLS FIRST) - 1 AS line_no,
       '(' || coalesce(CAST(rating AS VARCHAR), 'null') || ',' || n || ')' AS line
FROM (SELECT rating, count(*) AS n FROM ratings GROUP BY rating) ORDER BY line_no
"""

AVG_FRIENDS_BY_AGE_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY age NULLS FIRST) - 1 AS line_no,
       '(' || coalesce(CAST(age AS VARCHAR), 'null') || ',' || coalesce(CAST(avg_friends AS VARCHAR), 'null') || ')' AS line
FROM ({friends.AVG_FRIENDS_BY_AGE_SQL}) ORDER BY line_no
"""

AVG_FRIENDS_BY_NAME_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY name NULLS FIRST) - 1 AS line_no,
       '(' || coalesce(name, 'null') || ',' || coalesce(CAST(avg_friends AS VARCHAR), 'null') || ')' AS line
FROM ({friends.AVG_FRIENDS_BY_NAME_SQL}) ORDER BY line_no
"""

TOTAL_FRIENDS_BY_NAME_REPORT_SQL = f"""
SELECT 0::BIGINT AS line_no, 'Reduced by key' AS line
UNION ALL
SELECT row_number() OVER (ORDER BY name NULLS FIRST),
       '(' || coalesce(name, 'null') || ',' || coalesce(CAST(total AS VARCHAR), 'null') || ')'
FROM ({friends.TOTAL_FRIENDS_BY_NAME_SQL}) ORDER BY line_no
"""

WORD_COUNT_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, word) - 1 AS line_no, word || ':' || n AS line
FROM ({text.WORD_COUNT_SQL}) ORDER BY line_no
"""

POPULAR_MOVIES_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, movie_id) - 1 AS line_no, movie_id || ':' || n AS line
FROM ({ratings.POPULAR_MOVIES_SQL}) ORDER BY line_no
"""

POPULAR_MOVIE_TITLES_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, movie_id) - 1 AS line_no, '(' || coalesce(title, 'null') || ',' || n || ')' AS line
FROM ({ratings.POPULAR_MOVIE_TITLES_SQL}) ORDER BY line_no
"""

WETTEST_DAY_REPORT_SQL = f"""
SELECT 'Day ' || day || ' of the month ' || month_name || ' on the year ' || year || ' in the station '
       || station_id || ', highest precipitation of ' || precipitation || ' was recorded' AS line
FROM ({weather.WETTEST_DAY_SQL})
"""

MOST_CONNECTED_HERO_REPORT_SQL = f"""
SELECT coalesce(name, 'null') || ' is the most popular superhero with ' || degree || ' co-appearances.' AS line
FROM ({heroes.MOST_CONNECTED_HERO_SQL})
"""
