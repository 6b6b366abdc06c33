"""Ratings with their past, unusual days and shifts of a station's level."""

from __future__ import annotations

import os
from collections import defaultdict
from datetime import datetime
from itertools import combinations

import pytest

from countwise.plans import climate, history
from countwise.sources.tables import read_table
from oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert_same(history.rating_history_features_job(spark, d), duck(d), history.RATING_HISTORY_SQL)
    assert_same(climate.weather_rolling_anomalies_job(spark, d), duck(d), climate.WEATHER_ROLLING_ANOMALIES_SQL)


def test_equal_times_do_not_see_each_other(spark):
    day = 86400
    rows = [(1, 1, 7, 4, day), (2, 1, 7, 2, day), (3, 2, 7, 0, day + 1), (4, 1, 7, None, 3 * day), (5, 1, 8, 5, -5), (6, 1, 7, 5, None)]
    table = spark.createDataFrame(rows, "line_no long, user_id long, movie_id long, rating int, rated_at long")
    got = {r["line_no"]: tuple(r)[5:] for r in history.rating_history_features(table).collect()}
    assert got == {1: (0, None, 1, 5), 2: (0, None, 1, 5), 3: (2, 3, 0, None), 4: (2, 3, 3, 11 / 3), 5: (0, None, 0, None)}


def test_ratings_are_shuffled_once_for_movies_and_once_for_users(spark, sf001):
    features = history.rating_history_features_job(spark, sf001)
    plan = features._jdf.queryExecution().executedPlan().toString()
    # Besides the ratings themselves, only the short tables of busy movies and users move.
    assert plan.count("Exchange hashpartitioning") <= 4


@pytest.mark.parametrize("limit", [0, 4, 1000])
def test_busy_movies_and_odd_rows_keep_their_history(spark, limit):
    rows = [(i, i % 3, 7 if i % 4 else 8, i % 7, 30000 * (i * 5 % 11)) for i in range(60)]
    # Ratings that come twice, and some without a user, movie, rating or time.
    rows += rows[:9] + [(70 + i, None, 7, 4, 50000 * i) for i in range(6)]
    rows += [(80 + i, 1, None, None if i == 2 else 3, 50000 * i) for i in range(6)] + [(90, 1, 7, 5, None)]
    schema = "line_no long, user_id long, movie_id long, rating int, rated_at long"

    def record(row, key):
        # Without a user or movie only ratings of the same day count.
        past = [r[3] for r in rows if r[key] == row[key] and r[4] is not None and r[4] < row[4]
                and (row[key] is not None or r[4] // 86400 == row[4] // 86400)]
        valid = [v for v in past if v is not None and 1 <= v <= 5]
        return len(valid), sum(valid) / len(valid) if valid else None

    want = [(*r, *record(r, 2), *record(r, 1)) for r in rows if r[4] is not None]
    got = history.rating_history_features(spark.createDataFrame(rows, schema), limit)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert history.rating_history_features(spark.createDataFrame([], schema), limit).collect() == []


def test_a_difference_of_ten_degrees_is_usual(spark):
    rows = [("s", f"180001{k:02d}", "TMAX", v) for k, v in enumerate([1, -1, 1, -1, 0, 100, 117], 1)]
    rows += [("s", "18000301", "TMAX", 900), ("s", "18000230", "TMAX", 1), ("s", "18000107", "TMAX", None)]
    table = spark.createDataFrame(rows, "station_id string, obs_date string, element string, obs_value int")
    got = {r["obs_date"].isoformat(): (r["n_days"], r["mean_c"], r["unusual"]) for r in climate.weather_rolling_anomalies(table).collect()}
    assert got["1800-01-06"] == (5, 0.0, False) and got["1800-01-05"] == (4, None, False)
    assert got["1800-01-07"][2] and got["1800-03-01"] == (0, None, False)


def _cheapest(levels, penalty):
    """All ways to cut, tried one by one."""
    best = None
    for k in range(len(levels)):
        for cuts in combinations(range(1, len(levels)), k):
            edges, cost = [0, *cuts, len(levels)], penalty * k
            for a, b in zip(edges, edges[1:]):
                mean = sum(levels[a:b]) / (b - a)
                cost += sum((x - mean) ** 2 for x in levels[a:b])
            if best is None or cost < best[0] - 1e-9:
                best = cost, list(cuts)
    return best[1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shift_years_match_all_ways_to_cut(spark, data_root, folder):
    weather = read_table(spark, os.path.join(data_root, folder), "weather_obs")
    values = defaultdict(lambda: defaultdict(list))
    for r in weather.where("element = 'TMAX' AND obs_value IS NOT NULL").collect():
        try:
            if len(r["obs_date"] or "") == 8:
                values[r["station_id"]][datetime.strptime(r["obs_date"], "%Y%m%d").year].append(r["obs_value"] / 10)
        except ValueError:
            continue
    want = set()
    for station, years in values.items():
        order = sorted(years)
        levels = [sum(years[y]) / len(years[y]) for y in order]
        cuts = _cheapest(levels, 1.0)
        edges = [0, *cuts, len(levels)]
        means = [round(sum(levels[a:b]) / (b - a), 6) for a, b in zip(edges, edges[1:])]
        want |= {(station, order[c], means[k], means[k + 1]) for k, c in enumerate(cuts)}
    got = climate.station_shift_years(weather).collect()
    assert {(r[0], r[1], round(r[2], 6), round(r[3], 6)) for r in got} == want and want


def test_equal_costs_take_fewer_and_earlier_cuts():
    assert climate.cut_into_periods([0.0, 2 ** 0.5], 1.0) == []
    assert climate.cut_into_periods([0.0, 0.0, 5.0, 5.0], 1.0) == [2]
    assert climate.cut_into_periods([0.0, 1.0, 2.0], 1.0) == _cheapest([0.0, 1.0, 2.0], 1.0)
