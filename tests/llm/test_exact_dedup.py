"""Exact copies against a plain dictionary, within one run and over several."""

from __future__ import annotations

import hashlib
import random

import pytest

from countwise.llm.exact_dedup import DigestIndex, mark_exact_copies

SCHEMA = "doc_id long, text string, digest string, keep_id int"


def _folded(text: str | None) -> bytes:
    return bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode())


def test_largest_id_of_each_text_stays(spark, scratch):
    rng = random.Random(5)
    pool = ["Same", "same", "SAME", "É", "é", "", None, " ", "x" * 3_000_000, *(f"text {k}" for k in range(60))]
    rows = [(k, rng.choice(pool), "old", 1) for k in range(400)] + [(None, "same", "", 0), (None, "alone", "", 0)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    groups: dict[bytes, list] = {}
    for doc, text, *_ in rows:
        groups.setdefault(_folded(text), []).append(doc)
    want = set()
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        want |= {(i, keep, len(ids), i == keep, hashlib.sha256(text).hexdigest()) for i in ids}
    for parts in (1, 2, 5):
        index = DigestIndex(spark, f"{scratch}/index-{parts}")
        got = mark_exact_copies(docs, index, parts=parts).collect()
        assert len(got) == len(rows) and {tuple(r) for r in got} == want
        assert index.rows().count() == len(groups)


def test_texts_seen_in_earlier_runs_keep_their_document(spark, scratch):
    first = spark.createDataFrame([(1, "a", "", 0), (2, "b", "", 0)], SCHEMA)
    later = spark.createDataFrame([(8, "A", "", 0), (9, "c", "", 0), (7, "c", "", 0)], SCHEMA)
    mark_exact_copies(first, DigestIndex(spark, scratch + "/seen", buckets=3))
    index = DigestIndex(spark, scratch + "/seen", buckets=7)
    assert index.buckets == 3
    for _ in range(2):  # repeating a run changes nothing
        got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in mark_exact_copies(later, index).collect()}
        assert got == {8: (1, False), 9: (9, True), 7: (9, False)}
        assert index.rows().count() == 3


def test_index_is_read_by_bucket(spark, scratch):
    index = DigestIndex(spark, scratch + "/plan", buckets=4)
    batch = spark.createDataFrame([("x", 1)], "digest string, keep_id long").repartition(4, "digest")
    plan = batch.join(index.rows().hint("merge"), "digest", "left_anti")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and plan.split("== Physical Plan ==")[1].count("Exchange") == 1


@pytest.mark.parametrize("parts", [1, 2])
def test_empty_table(spark, scratch, parts):
    docs = spark.createDataFrame([], SCHEMA)
    assert mark_exact_copies(docs, DigestIndex(spark, scratch), parts=parts).count() == 0
