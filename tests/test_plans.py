"""Physical plans: built-in expressions only, pushed filters, broadcast lookups."""

from __future__ import annotations

import pytest

from countwise.plans import friends, heroes, purchases, ratings, text, weather
from countwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        ratings.popular_movie_titles_job,
        ratings.movie_rating_stats_job,
        ratings.genre_popularity_job,
        friends.avg_friends_by_age_job,
        weather.wettest_day_job,
        weather.station_daily_temperature_range_job,
        purchases.item_revenue_job,
        text.word_count_job,
        text.bigram_count_job,
        heroes.hero_degree_job,
    ],
)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_title_lookup_is_broadcast(spark, sf001):
    plan = _plan(ratings.popular_movie_titles_job(spark, sf001))
    assert "BroadcastHashJoin" in plan


def test_filters_reach_the_scan(spark, sf001):
    plan = weather.min_temperature_by_station(read_table(spark, sf001, "weather_obs"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(element,TMIN)" in plan
    plan = ratings.rating_stats_by_occupation(
        read_table(spark, sf001, "ratings"), read_table(spark, sf001, "viewers")
    )._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(rating,1)" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(ratings.popular_movies_job(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint>" in plan or "struct<movie_id:bigint>" in plan


def test_broadcast_only_below_the_checked_size(spark):
    from countwise.operators.lookup import broadcast_if_small

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(0, 1000).withColumnRenamed("id", "k")
        dim = spark.range(0, 50).withColumnRenamed("id", "k")
        small = fact.join(broadcast_if_small(dim, max_rows=100), "k")
        large = fact.join(broadcast_if_small(dim, max_rows=10), "k")
        assert "BroadcastHashJoin" in _plan(small)
        assert "BroadcastHashJoin" not in _plan(large)
        assert small.count() == large.count() == 50
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
