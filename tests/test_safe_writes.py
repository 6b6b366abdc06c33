"""Finished-folder markers, size checks and readers on small hand-made input."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from countwise import session
from countwise.operators.lookup import broadcast_if_small
from countwise.sinks.upserts import upsert_ratings
from countwise.streaming.counters import _merged, keyed_batch_writer

RATINGS = "line_no bigint, user_id bigint, movie_id bigint, rating int, rated_at bigint"


@pytest.fixture
def no_success_files(spark):
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    yield
    conf.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")


def test_upsert_keeps_earlier_batches_without_success_files(spark, scratch, no_success_files):
    for rows in ([(1, 1, 1, 5, 0), (2, 2, 2, 4, 0)], [(3, 1, 1, 3, 0)]):
        table = upsert_ratings(spark, f"{scratch}/t", spark.createDataFrame(rows, RATINGS))
    assert {(r.user_id, r.rating) for r in table.collect()} == {(1, 3), (2, 4)}


def test_half_written_batches_are_not_read(spark, scratch, no_success_files):
    write = keyed_batch_writer(scratch, ["k"], "k bigint, v bigint")
    write(spark.createDataFrame([(1, 10)], "k bigint, v bigint"), 0)
    unfinished = spark.createDataFrame([(1, 99)], "k bigint, v bigint")
    unfinished.write.parquet(f"{scratch}/updates/batch_id=1")
    assert [tuple(r) for r in _merged(spark, scratch, ["k"], "k bigint, v bigint").collect()] == [(1, 10)]


def test_long_strings_are_measured_before_a_broadcast(spark):
    rows = spark.range(100).selectExpr("id", "repeat('x', 10000) AS text")
    assert broadcast_if_small(rows, max_bytes=100_000) is rows
    assert broadcast_if_small(rows, max_bytes=10_000_000) is not rows


def test_a_cluster_needs_a_shared_checkpoint_folder():
    conf = SimpleNamespace(get=lambda key, default=None: default)
    context = SimpleNamespace(getCheckpointDir=lambda: None, getConf=lambda: conf, master="yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(SimpleNamespace(sparkContext=context, conf=conf))
