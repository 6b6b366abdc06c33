"""Phrases found through the index against a plain search."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from countwise.plans import phrases
from countwise.sources.tables import read_table


def _plain(rows, wanted):
    docs = defaultdict(list)
    for doc, line_no, line in sorted(rows, key=lambda r: (r[1], r[2] or "")):
        words = re.findall("[A-Za-z0-9_]+", line or "")
        docs[doc] += [(w.lower(), line_no, k) for k, w in enumerate(words, 1)]
    found = Counter()
    for phrase in wanted:
        parts = [w.lower() for w in re.findall("[A-Za-z0-9_]+", phrase)]
        for doc, words in docs.items():
            text = [w[0] for w in words]
            for i in range(len(text)):
                if parts and text[i : i + len(parts)] == parts:
                    found[phrase, doc, *words[i][1:]] += 1
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_phrases_of_the_tables(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    rows = read_table(spark, path, "book_lines").select("doc_id", "line_no", "line").collect()
    found = Counter(map(tuple, phrases.phrase_positions_job(spark, path).collect()))
    assert found and found == _plain(rows, phrases.PHRASES)


def test_phrases_run_over_lines_and_blocks_but_not_documents(spark, scratch):
    rows = [(1, 1, "a A, a"), (1, 2, None), (1, 3, "..."), (1, 20000, "a b"), (2, 1, "b a"), (3, 1, "b"), (None, 5, "a-b")]
    path = os.path.join(scratch, "index")
    phrases.write_phrase_index(spark.createDataFrame(rows, "doc_id long, line_no int, line string"), path)
    asked = ["a a", "A b", "b", "a a a a b", "", "b"]
    found = Counter(map(tuple, phrases.find_phrases(spark.read.parquet(path), asked).collect()))
    assert found == _plain(rows, set(asked))
    assert found["a a a a b", 1, 1, 1] == 1 and found["a a", 1, 1, 3] == 1


def test_files_and_tasks_grow_with_the_words(spark, sf001, scratch, monkeypatch):
    lines = read_table(spark, sf001, "book_lines")
    want = Counter(tuple(r) for r in phrases.find_phrases(phrases.word_positions(lines), phrases.PHRASES).collect())
    monkeypatch.setattr(phrases, "_TASK_WORDS", 1000)
    phrases.write_phrase_index(lines, f"{scratch}/index")
    index = spark.read.parquet(f"{scratch}/index")
    assert len(index.inputFiles()) >= 0.8 * index.count() / 1000
    assert Counter(tuple(r) for r in phrases.find_phrases(index, phrases.PHRASES).collect()) == want
