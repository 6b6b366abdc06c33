"""Stages of the corpus pipeline on rows without an id and rows that share one."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as corpus

DOCS = "doc_id long, text string, lang string"


def _text(seed, n=80):
    rng = random.Random(seed)
    return " ".join(f"{rng.choice(['river', 'house', 'green', 'stone'])}{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(n))


@pytest.mark.parametrize("doc_id", [None, 5])
def test_rows_with_one_id_are_judged_each_for_itself(spark, scratch, doc_id):
    item, clean, copied = _text(1, 30), _text(2), _text(3)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def left(stage, *rows):
        return sorted(r["text"] for r in stage(spark, spark.createDataFrame(rows, DOCS), scratch).collect())

    others = [(k, _text(k), "en") for k in range(10, 40)]
    assert left(corpus.drop_benchmark_passages, (doc_id, f"{copied} {item}", "en"), (doc_id, clean, "en")) == [clean]
    kept = left(corpus.reject_by_quality, (doc_id, "too short", "en"), (doc_id, clean, "en"), *others)
    assert clean in kept and "too short" not in kept
    near = [(doc_id, copied, "en"), (doc_id, f"{copied} end", "en"), (9, f"{copied} last", "en")]
    kept = left(corpus.keep_one_of_each_group, *near, (doc_id, clean, "en"))
    assert len(kept) == 2 and clean in kept and f"{copied} last" not in kept


def test_all_stages_on_odd_rows_and_extra_columns(spark, scratch):
    """The mail address is made up for the test."""
    schema = "doc_id long, text string, lang string, source string, n_chars long, _key int, copy int, _doc int, row int"
    spark.createDataFrame([(1, _text(900, 30)), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = [(k, _text(k) + " to ann@example.org", "en", "a" if k % 3 else None, 5, k, 1, 2, 3) for k in range(60)]
    rows += [rows[4], (None, _text(70), "en", "b", None, 8, 1, 2, 3), (80, None, None, None, None, 8, 1, 2, 3), (81, "", "en", "a", 0, 8, 1, 2, 3)]
    docs = spark.createDataFrame(rows, schema)
    for table in (docs.where("false"), docs):
        for k, (_, stage) in enumerate(corpus.STAGES):
            table = stage(spark, table, scratch)
            assert table.columns == docs.columns + (["_copy"] if k == 4 else [])
    left = table.collect()
    assert {r["_key"] for r in left} <= set(range(60)) and len(left) > 50
    assert all(r["text"].endswith(" to <email>") and r["n_chars"] == len(r["text"]) for r in left if r["_key"] != 8)
