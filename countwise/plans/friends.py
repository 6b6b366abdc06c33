"""Friend-count jobs: truncated means per age and per name, integer totals per
name, and ten-year age bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.functions.numbers import ten_year_band, truncated_mean
from countwise.sources.tables import read_table


def avg_friends_by_age(friends: DataFrame) -> DataFrame:
    """Truncated mean of num_friends per age (NULL age is a group); by age."""
    out = friends.groupBy("age").agg(truncated_mean("num_friends").alias("avg_friends"))
    return out.orderBy(F.col("age").asc_nulls_first())


AVG_FRIENDS_BY_AGE_SQL = """
SELECT age, CASE WHEN count(num_friends) > 0 THEN sum(num_friends) // count(num_friends) END AS avg_friends
FROM friends GROUP BY age ORDER BY age NULLS FIRST
"""


def avg_friends_by_name(friends: DataFrame) -> DataFrame:
    """Truncated mean of num_friends per name compared exactly; by name."""
    out = friends.groupBy("name").agg(truncated_mean("num_friends").alias("avg_friends"))
    return out.orderBy(F.col("name").asc_nulls_first())


AVG_FRIENDS_BY_NAME_SQL = """
SELECT name, CASE WHEN count(num_friends) > 0 THEN sum(num_friends) // count(num_friends) END AS avg_friends
FROM friends GROUP BY name ORDER BY name NULLS FIRST
"""


def sum_by_key(pairs: DataFrame, key: str = "key", value: str = "value", name: str = "total") -> DataFrame:
    """64-bit integer sum of ``value`` per ``key`` (NULL when a key has no value)."""
    return pairs.groupBy(key).agg(F.sum(F.col(value).cast("long")).alias(name))


def total_friends_by_name(friends: DataFrame) -> DataFrame:
    """``sum_by_key`` with key name and value num_friends."""
    return sum_by_key(friends, "name", "num_friends", "total")


TOTAL_FRIENDS_BY_NAME_SQL = "SELECT name, CAST(sum(num_friends) AS BIGINT) AS total FROM friends GROUP BY name"


def friends_age_band_summary(friends: DataFrame) -> DataFrame:
    """Per ten-year age band: people, truncated mean and maximum friends."""
    banded = friends.withColumn("age_band", ten_year_band("age"))
    return banded.groupBy("age_band").agg(
        F.count(F.lit(1)).alias("people"),
        truncated_mean("num_friends").alias("avg_friends"),
        F.max("num_friends").alias("max_friends"),
    )


FRIENDS_AGE_BAND_SUMMARY_SQL = """
SELECT CAST(floor(age / 10) * 10 AS INTEGER) AS age_band, count(*) AS people,
       CASE WHEN count(num_friends) > 0 THEN sum(num_friends) // count(num_friends) END AS avg_friends,
       max(num_friends) AS max_friends
FROM friends GROUP BY 1
"""


def avg_friends_by_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends_by_age(read_table(spark, data_dir, "friends"))


def avg_friends_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_friends_by_name(read_table(spark, data_dir, "friends"))


def total_friends_by_name_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_friends_by_name(read_table(spark, data_dir, "friends"))


def friends_age_band_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return friends_age_band_summary(read_table(spark, data_dir, "friends"))
