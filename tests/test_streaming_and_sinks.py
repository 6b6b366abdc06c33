"""Streaming counters over arriving files, across stops and restarts, and the
keyed upsert sink, checked against the batch jobs."""

from __future__ import annotations

import datetime
import os

import pytest
from countwise.plans import purchases, ratings, text
from countwise.sinks.writers import write_report
from countwise.sources.tables import read_table, table_path
from countwise.streaming import jobs


def _as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((v is None, v if v is not None else 0) for v in t))


HOUR, START = 3600, 1577836800  # made-up ratings below have times after 2020-01-01 UTC


def _run_by_files(spark, job, scratch, files):
    """The job's result after each arriving file of (line_no, user_id, movie_id, rating, rated_at)."""
    source = os.path.join(scratch, "src")
    schema = "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint"
    for rows in files:
        spark.createDataFrame(rows, schema).repartition(2).write.mode("append").parquet(table_path(source, "ratings"))
        yield job(spark, source, os.path.join(scratch, "work")).collect()


def test_late_rows_are_dropped_after_the_limit(spark, scratch):
    files = [
        [(0, 1, 1, 5, START + 10 * HOUR + 5), (1, 1, 2, 4, START + 10 * HOUR + 50), (2, 1, 2, 4, START + HOUR)],
        [(3, 2, 1, 3, START + 20 * HOUR), (4, 2, 1, 3, START + 5 * HOUR)],
        [(5, 2, 2, 3, START + 9 * HOUR), (6, 3, 1, 2, START + 12 * HOUR), (7, 3, 1, 2, START + 14 * HOUR)],
        [(8, 4, 1, 1, START + 30 * HOUR), (9, 4, 1, 1, None)],
    ]
    got = [{r["window_start"].hour: r["n"] for r in rows} for rows in _run_by_files(spark, jobs.streaming_late_windowed_counts, scratch, files)]
    # The second file closes all hours before 14: what comes for 9 and 12 later is dropped.
    assert got == [{1: 1}, {1: 1, 5: 1, 10: 2}, {1: 1, 5: 1, 10: 2}, {1: 1, 5: 1, 10: 2, 14: 1, 20: 1}]


def test_sessions_are_reported_once_they_are_over(spark, scratch):
    gap = 6 * HOUR
    files = [
        [(0, 1, 1, 5, START), (1, 1, 2, 4, START + gap), (2, 1, 2, 4, START + 2 * gap + 1)],
        [(3, 2, 1, 3, START + 5 * gap), (4, 1, 1, 3, START + 2 * gap + 2)],
        [(5, 1, 2, 3, START + gap), (6, 1, 2, 3, START + 4 * gap), (7, 2, 2, 3, None)],
        [(8, 3, 1, 1, START + 9 * gap)],
    ]
    got = [sorted(tuple(r) for r in rows) for rows in _run_by_files(spark, jobs.streaming_rating_sessions, scratch, files)]
    first = [(1, START, START + gap, 2), (1, START + 2 * gap + 1, START + 2 * gap + 2, 2)]
    later = [(1, START + 4 * gap, START + 4 * gap, 1), (2, START + 5 * gap, START + 5 * gap, 1)]
    assert got == [[], first, first, sorted(first + later)]


def test_report_round_trip(spark, scratch):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(50)], "n int, line string").repartition(4)
    out = os.path.join(scratch, "report")
    write_report(lines, out, order="n")
    back = [r[0] for r in spark.read.text(out).collect()]
    assert sorted(back) == sorted(f"line {i}" for i in range(50))


@pytest.mark.parametrize("name", ["ratings_validation", "weather_obs_validation", "purchases_validation"])
def test_quarantine_laws(spark, data_root, name):
    from countwise.plans import validation

    d = os.path.join(data_root, "odd")
    job = getattr(validation, f"{name}_job")
    q = job(spark, d)
    assert q.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("table", ["purchases", "weather_obs", "ratings"])
def test_quarantine_tables_split_the_input(spark, data_root, scratch, table):
    from countwise.plans import validation

    d = os.path.join(data_root, "odd")
    df = read_table(spark, d, table)
    clean_path, bad_path = os.path.join(scratch, "clean"), os.path.join(scratch, "quarantine")
    if table == "purchases":
        validation.write_checked_purchases(df, clean_path, bad_path)
    elif table == "weather_obs":
        validation.write_checked_weather(df, clean_path, bad_path)
    else:
        validation.write_checked_ratings(df, read_table(spark, d, "movies"), read_table(spark, d, "viewers"),
                                         clean_path, bad_path)
    clean, bad = spark.read.parquet(clean_path), spark.read.parquet(bad_path)
    assert clean.count() + bad.count() == df.count()
    assert "reason" not in clean.columns and bad.where("reason IS NULL").count() == 0
    if table == "weather_obs":
        assert dict(clean.dtypes)["obs_date"] == "date"
        assert clean.where("obs_date IS NULL OR obs_value IS NULL").count() == 0
    if table == "purchases":
        assert clean.where("amount IS NULL OR amount < 0").count() == 0
        assert clean.groupBy(*clean.columns).count().where("count > 1").count() == 0
