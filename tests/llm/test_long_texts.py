"""Texts far longer than usual take time in proportion to their length."""

from __future__ import annotations

import math
import random
import time

import numpy as np
import pytest

from countwise.llm import lattice_scoring as lattice
from countwise.llm import text_arrays as ta
from countwise.llm.html_text import parse


@pytest.mark.parametrize("unit", ["a <b ", '<b "', "<b c=\"", "<!x", "<p>é</p>", "= ", "<a b='c' "])
def test_pages_of_broken_markup(unit):
    began = time.monotonic()
    page = parse("<p>First &amp; last</p>" + unit * (5_000_000 // len(unit) if "p>" not in unit else 20_000))
    assert page.texts[0][1] == "First & last"
    assert time.monotonic() - began < 20


def test_attributes_with_signs_inside():
    page = parse('<p title="a > b" class=x>One</p><p data=\'<i>"\'>Two</p><p class="it\'s">Three</p> rest <div class="cut o')
    assert [text for _, text in page.texts] == ["One", "Two", "Three", "rest"]


def _pieces():
    inner = {b"a": -1.0, b"b": -1.3, b"ab": -1.1, b"bab": -1.6, b"aaaa": -1.9}
    opening = {b"a": -1.2, b"ab": -0.9, b"ba": -2.0}
    return lattice.Pieces(lattice._hashed(opening), lattice._hashed(inner), 4, -2.5, -4.0, -3.0), inner, opening


def _plain(word: bytes, inner, opening, bare, byte) -> float:
    """The same sum with Python's exact logarithms, one byte after another."""
    forward = [bare]
    for i in range(1, len(word) + 1):
        terms = [forward[i - 1] + byte]
        terms += [forward[i - n] + inner[word[i - n : i]] for n in range(1, min(i, 4) + 1) if word[i - n : i] in inner]
        terms += [opening[word[:i]]] if word[:i] in opening else []
        top = max(terms)
        forward.append(top + math.log10(sum(10 ** (t - top) for t in terms)))
    return forward[-1]


def test_words_of_any_length():
    pieces, inner, opening = _pieces()
    rng = random.Random(4)
    words = [bytes(rng.choice(b"abc") for _ in range(n)) for n in (1, 3, 50, 199, 200, 201, 900, 40_000)]
    data = np.frombuffer(b"".join(words), np.uint8)
    end = np.cumsum([len(w) for w in words])
    start = end - [len(w) for w in words]
    got = lattice.word_likelihoods(ta.prefix_hash(ta.byte_codes(data)), start, end, pieces)
    assert got == pytest.approx([_plain(w, inner, opening, -2.5, -4.0) for w in words], rel=1e-9)


def test_a_word_of_a_megabyte():
    data = np.frombuffer(b"ab" * 500_000, np.uint8)
    began = time.monotonic()
    lattice.word_likelihoods(ta.prefix_hash(ta.byte_codes(data)), np.array([0]), np.array([len(data)]), _pieces()[0])
    assert time.monotonic() - began < 30
