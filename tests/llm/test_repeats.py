"""Repeated passages and byte strings against a plain search over all windows."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from countwise.llm.substring_dedup import remove_repeated_passages
from countwise.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, shared passages, runs, odd white space, ties and nulls."""
    rng = random.Random(3)
    words = ["a", "é", "the", "of", "x1", "longer", "Words", "ünd", "end."]

    def text(n):
        return " ".join(rng.choice(words) + str(rng.randint(0, 30)) for _ in range(n))

    shared = text(60)
    rows = [(i, text(rng.randint(0, 120))) for i in range(40)]
    rows += [(100 + i, f"{text(30)}\n{shared}\t {text(25)}") for i in range(12)]
    rows += [(200, rows[3][1] + rows[5][1]), (201, rows[50][1]), (202, "in " * 500), (203, "in " * 90)]
    rows += [(204, text(40) + (" one two three four five" * 60)), (205, None), (206, ""), (207, " \n"), (None, shared)]
    return rows


def test_repeated_passages(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert len(got) == len(texts)
    seen = set()
    for doc, text in sorted(texts, key=lambda r: -1 if r[0] is None else r[0]):
        words = (text or "").split()
        gone = [False] * len(words)
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            if window in seen:
                gone[p : p + 20] = [True] * 20
            seen.add(window)
        assert got[doc]["text"] == " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        assert (got[doc]["n_words"], got[doc]["n_removed"]) == (len(words), sum(gone))


def test_repeated_bytes(spark, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in remove_repeated_bytes(docs).collect()}
    raw = {doc: (text or "").encode() for doc, text in texts}
    count = Counter(t[p : p + 400] for t in raw.values() for p in range(len(t) - 399))
    for doc, t in raw.items():
        gone = [False] * len(t)
        for p in range(len(t) - 399):
            if count[t[p : p + 400]] > 1:
                gone[p : p + 400] = [True] * 400
        assert bytes(got[doc]["kept"]) == bytes(b for b, g in zip(t, gone, strict=True) if not g)
        runs = sum(g and (k == 0 or not gone[k - 1]) for k, g in enumerate(gone))
        assert (got[doc]["n_removed"], got[doc]["n_spans"]) == (sum(gone), runs)


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string, doc string, spans int"
    assert remove_repeated_passages(spark.createDataFrame([], schema)).count() == 0
    text = " ".join(map(str, range(30)))
    rows = spark.createDataFrame([(1, text, "x", 1), (1, text, "x", 1), (1, text + " z", "y", 2)], schema)
    assert sorted(r["n_removed"] for r in remove_repeated_passages(rows).collect()) in ([0, 0, 30], [0, 30, 30])
    assert remove_repeated_bytes(rows).count() == 3
