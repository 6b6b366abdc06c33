"""Likelihood, quality, perplexity rules and page text."""

from __future__ import annotations

import math
import os
import random

import pytest
from pyspark.sql import functions as F

from countwise.llm.html_text import _training_page, extract_main_text, parse
from countwise.llm.lattice_scoring import VOCABULARY, score_likelihood
from countwise.llm.quality_classifier import classify_quality

LANG = "doc_id long, text string, lang string"


def _prose(rng, n):
    return " ".join(rng.choice(["the", "river", "house", "green", "walks", "over", "stone", "and"]) + rng.choice(["", "s", "ing", "er"]) + rng.choice("abcdefgh") for _ in range(n))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a subword vocabulary")
def test_likelihood_counts_and_prefers_known_words(spark):
    rows = [(1, "the house the river"), (2, "The house xqzzk"), (3, None), (4, "the house the river"), (4, "the house the river")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    got = score_likelihood(docs, F.col("doc_id") == 1, path).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == 5
    assert (by_id[2]["n_tokens"], by_id[2]["n_known"], by_id[2]["train_tokens"]) == (4, 3, 5)
    want = sum(math.log10((c + 1) / (5 + 4 + 1)) for c in (2, 1, 0, 1))  # 5 tokens of 4 kinds, and the unknown
    assert by_id[2]["base_score"] == pytest.approx(want)
    assert by_id[4]["score"] == pytest.approx(by_id[1]["score"]) and by_id[2]["score"] < by_id[1]["score"] < by_id[3]["score"] < 0
    untrained = score_likelihood(docs, F.lit(False), path).collect()
    assert all(math.isfinite(r["score"]) for r in untrained)


def test_classifier_on_rows_it_has_not_seen(spark):
    rng = random.Random(6)
    rows = [(i, _prose(rng, 50) if i % 2 else " | ".join(_prose(rng, 25).split()), "en") for i in range(600)]
    docs = spark.createDataFrame([*rows, (900, None, None)], LANG)
    labels = spark.createDataFrame([(i, i % 2) for i in range(600)] + [(7, None)], "doc_id long, quality int")
    got = {r["doc_id"]: r for r in classify_quality(docs, labels, F.col("doc_id") < 400).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(400, 600)) and 0 <= got[900]["score"] <= 1
    assert {r["score"] for r in classify_quality(docs, labels.where("false"), F.lit(True)).collect()} == {0.5}


def test_page_text(spark):
    """Pages made up for the test; those from the generator use a seed not trained on."""
    rng, rows = random.Random(77), []
    rows.append((0, '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three.<p>Four</article><footer>x</footer>'))
    rows += [(1, None), (2, ""), (3, "just text"), (4, '<div class="menu"><ul><li>a</li></ul></div><script>var a = "<p>no</p>";</script>')]
    want = {0: "A & B\n\nOne two three.\n\nFour", 1: "", 2: "", 3: "just text", 4: ""}
    for k in range(10, 60):
        source = _training_page(rng)
        page, keep = parse(source), [False]
        for e in page.elements[1:]:
            keep.append(keep[e.parent] if e.label is None else e.label == "keep")
        rows.append((k, source))
        want[k] = "\n\n".join(text for e, text in page.texts if keep[e])
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages, keep=("page_id",)).collect()}
    assert {k: got[k] for k in range(5)} == {k: want[k] for k in range(5)}
    assert sum(got[k] == want[k] for k in want) >= 0.95 * len(want)


def test_text_directly_in_the_body(spark):
    """Pages made up for the test, the generated ones with a seed not trained on."""
    rng, prose = random.Random(78), "The river rose in the night, and by noon the bridge was closed. " * 4
    menu = '<div class="menu"><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></div>'
    rows = [(0, f"<body>{menu}{prose}<br><br>{prose}</body>"), (1, f"<body>{menu}</div>{prose}<div class=footer>x</div></body>")]
    want = {0: " ".join((prose * 2).split()), 1: prose.strip()}
    for k in range(10, 60):
        source = _training_page(rng, loose=True)
        page, keep = parse(source), [False]
        for e in page.elements[1:]:
            keep.append(keep[e.parent] if e.label is None else e.label == "keep")
        rows.append((k, source))
        want[k] = "\n\n".join(text for e, text in page.texts if keep[e])
    pages = spark.createDataFrame(rows, "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in extract_main_text(pages, keep=("page_id",)).collect()}
    assert (got[0], got[1]) == (want[0], want[1])
    assert sum(got[k] == want[k] for k in want) >= 0.95 * len(want)
