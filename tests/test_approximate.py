"""Approximate jobs stay inside their stated error bounds against exact answers."""

from __future__ import annotations

import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countwise.plans import approximate, purchases, ratings, text
from countwise.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_raters_within_five_percent(spark, data_dir):
    r = read_table(spark, data_dir, "ratings")
    exact = {x[0]: x[1] for x in r.groupBy("movie_id").agg(F.countDistinct("user_id")).collect()}
    est = {x[0]: x[1] for x in approximate.approx_distinct_raters_per_movie(r).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_spend_quantiles_rank_error(spark, data_dir):
    p = read_table(spark, data_dir, "purchases")
    totals = sorted(float(x[1]) for x in purchases.customer_spend(p).collect() if x[1] is not None)
    c = len(totals)
    rows = approximate.approx_spend_quantiles(p).collect()
    assert sorted(r["p"] for r in rows) == [0.5, 0.9, 0.99]
    for row in rows:
        target = math.ceil(row["p"] * c)
        positions = [i + 1 for i, t in enumerate(totals) if t == row["value"]]
        assert positions, row
        assert min(abs(pos - target) for pos in positions) <= 0.01 * c


def test_distinct_words_within_two_percent(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines")
    exact = text.word_count(lines).count()
    est = approximate.approx_distinct_words(lines).first()["est_words"]
    assert abs(est - exact) <= 0.02 * exact


def test_sampled_histogram_reproducible_and_close(spark, data_dir):
    r = read_table(spark, data_dir, "ratings")
    exact = {x[0]: x[1] for x in ratings.ratings_histogram(r).collect()}
    first = {x[0]: x[1] for x in approximate.sampled_ratings_histogram(r, 0.1, 7).collect()}
    again = {x[0]: x[1] for x in approximate.sampled_ratings_histogram(r.repartition(3), 0.1, 7).collect()}
    assert first == again
    for value, n in exact.items():
        if n >= 10_000:
            assert abs(first[value] - n) <= 0.1 * n


def test_top_words_bounds(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines")
    counts = Counter({r[0]: r[1] for r in text.word_count(lines).collect()})
    total = sum(counts.values())
    ranked = counts.most_common()
    t = ranked[99][1] if len(ranked) >= 100 else 0
    got = {r[0]: r[1] for r in approximate.approx_top_words(lines).collect()}
    assert len(got) <= 100
    assert all(abs(n - counts[w]) <= 0.001 * total for w, n in got.items())
    assert all(w in got for w, n in ranked if n > t + 0.002 * total)


def test_top_words_summary_bound_with_few_counters(spark, data_dir):
    lines = read_table(spark, data_dir, "book_lines").repartition(4)
    counts = Counter({r[0]: r[1] for r in text.word_count(lines).collect()})
    total = sum(counts.values())
    got = {r[0]: r[1] for r in approximate.approx_top_words(lines, k=20, counters=50).collect()}
    # Misra-Gries never over-counts and under-counts by at most total/(counters+1).
    assert all(counts[w] - total / 51 <= n <= counts[w] for w, n in got.items())
