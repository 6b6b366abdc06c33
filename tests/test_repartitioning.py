"""Results do not depend on how the input happens to be partitioned."""

from __future__ import annotations

import pytest

from countwise.plans import approximate, purchases, ratings, text
from countwise.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "job",
    [
        lambda r: ratings.global_row_position(r, max_group_rows=3000),
        lambda r: ratings.user_rating_sequence(r, max_group_rows=200),
        lambda r: ratings.late_rating_detection(r, max_group_rows=3000),
        lambda r: approximate.sampled_ratings_histogram(r, 0.1, 3),
        ratings.dedupe_repeated_ratings,
        ratings.repeated_ratings_report,
    ],
)
def test_ratings_jobs_ignore_partitioning(spark, sf001, job):
    r = read_table(spark, sf001, "ratings")
    assert _rows(job(r)) == _rows(job(r.repartition(7, "movie_id")))


def test_text_and_money_ignore_partitioning(spark, sf001):
    lines = read_table(spark, sf001, "book_lines")
    assert _rows(text.word_count(lines)) == _rows(text.word_count(lines.repartition(5)))
    p = read_table(spark, sf001, "purchases")
    assert _rows(purchases.customer_spend_report(p)) == _rows(purchases.customer_spend_report(p.repartition(6)))


def test_heavy_groups_split_out_give_the_same_marks(spark, data_root):
    import os

    from pyspark.sql import functions as F

    from countwise.plans.validation import mark_repeats

    p = read_table(spark, os.path.join(data_root, "odd"), "purchases").withColumn("_rid", F.monotonically_increasing_id())
    p = p.checkpoint(eager=True) if spark.sparkContext.getCheckpointDir() else p
    cols = ["customer_id", "item_id", "amount"]
    eligible = F.col("amount").isNotNull()
    plain = mark_repeats(p, cols, "_rid", eligible).select("_rid", "_repeat")
    split = mark_repeats(p, cols, "_rid", eligible, hot_key_rows=1).select("_rid", "_repeat")
    assert _rows(plain) == _rows(split)
    assert plain.where("_repeat").count() > 0


def test_enrich_with_heavy_keys_split_out(spark, sf001):
    from countwise.operators.lookup import enrich
    from countwise.plans.ratings import movie_title_dimension

    r = read_table(spark, sf001, "ratings")
    titles = movie_title_dimension(read_table(spark, sf001, "movies"))
    plain = enrich(r, titles, "movie_id")
    split = enrich(r, titles, "movie_id", max_broadcast_rows=10, hot_key_rows=500)
    assert _rows(plain) == _rows(split)
    assert split.count() == r.count()


def test_repeats_are_dropped_in_tasks_of_bounded_size(spark, sf001, monkeypatch):
    r = read_table(spark, sf001, "ratings")
    monkeypatch.setattr(ratings, "ROWS_PER_TASK", 1000, raising=False)
    assert ratings.dedupe_repeated_ratings(r).rdd.getNumPartitions() >= r.count() / 1000
