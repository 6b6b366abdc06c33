"""Quality rules against a plain Kneser-Ney model, on made-up prose and noise."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from countwise.llm.perplexity_rules import apply_quality_rules

SCHEMA = "doc_id long, text string, lang string, bits int, block string, n int"
STEMS = {"en": "the river house green walks over stone and".split(), "ru": "река дом зелёный идёт камень через который было".split()}
ENDS = {"en": ["", "s", "ing", "er"], "ru": ["", "а", "ами", "ого"]}


def _prose(rng, n, lang="en"):
    return " ".join(rng.choice(STEMS[lang]) + rng.choice(ENDS[lang]) + rng.choice(STEMS[lang][1][:3]) for _ in range(n))


def _noise(rng, n, letters):
    return " ".join("".join(rng.choice(letters) for _ in range(6)) for _ in range(n))


def _rows(texts):
    return [(i, text, lang, 1, "x", 2) for i, text, lang in texts]


def _plain_bits(texts: list[str]) -> dict[str, float]:
    """Bits a character of each text, by modified Kneser-Ney over characters, where a sequence
    counts once for each text that has it, less one."""
    levels = {3: Counter(g for t in texts for g in {t[k : k + 3] for k in range(len(t) - 2)})}
    levels[3] = Counter({g: n - 1 for g, n in levels[3].items()})
    for m in (2, 1):
        levels[m] = Counter({g[1:]: 0 for g in levels[m + 1]})
        for g, n in levels[m + 1].items():
            levels[m][g[1:]] += n > 0
    p = {"": 1 / len(levels[1])}
    for m in (1, 2, 3):
        level, few = levels[m], Counter(levels[m].values())
        off = [0.0]
        for k in (1, 2, 3):
            there = few[1] + few[2] > 0 and few[k]
            exact = k - (k + 1) * few[1] / (few[1] + 2 * few[2]) * few[k + 1] / few[k] if there else 0.5 * k
            off.append(min(max(exact, 0.1), 0.9 * k))
        total, spread = defaultdict(int), defaultdict(float)
        for g, n in level.items():
            total[g[:-1]] += n
            spread[g[:-1]] += off[min(n, 3)]
        for g, n in level.items():
            h, low = g[:-1], p[g[1:]]
            p[g] = (n - off[min(n, 3)] + spread[h] * low) / total[h] if total[h] else low
    return {t: -sum(math.log2(p[t[k : k + 3]]) for k in range(len(t) - 2)) / (len(t) - 2) for t in texts if len(t) > 2}


def test_perplexity_matches_a_plain_model(spark):
    rng = random.Random(9)
    texts = [_prose(rng, rng.randint(1, 60)) + rng.choice(["", " é€😀", "\n#", "\0"]) for _ in range(60)] + ["ab", "", "  "]
    docs = spark.createDataFrame(_rows([(i, t, "en") for i, t in enumerate(texts)]), SCHEMA).repartition(3)
    want = _plain_bits(texts)
    for r in apply_quality_rules(docs).collect():
        text = texts[r["doc_id"]]
        if len(text) < 3 or not text.split():
            assert r["bits"] is None
        else:
            assert r["bits"] == pytest.approx(want[text], rel=1e-5)
            assert r["word_bits"] == pytest.approx(want[text] * (len(text) - 2) / len(text.split()), rel=1e-5)


def test_prose_stays_and_noise_goes_in_every_script(spark):
    rng = random.Random(1)
    texts = [(i, _prose(rng, 80, "ru" if i % 4 == 0 else "en"), "ru" if i % 4 == 0 else "en") for i in range(200)]
    texts += [(1000, _noise(rng, 80, "#$%|&"), "en"), (1001, _noise(rng, 80, "абвгдежзиклмноп"), "ru")]
    texts += [(1002, "same words again " * 40, "en"), (1003, None, None), (1004, "short", "xx"), (1005, "", "en")]
    texts += [(1006, _noise(rng, 80, "0123456789"), "ru"), (None, texts[1][1], "en"), (1, texts[1][1], "en")]
    texts += [(1007, _prose(rng, 200_000), "en")]
    got = {r["doc_id"]: r for r in apply_quality_rules(spark.createDataFrame(_rows(texts), SCHEMA).repartition(4)).collect()}
    assert all(got[i]["kept"] for i in [*range(200), None, 1007])
    assert not any(got[i]["kept"] for i in range(1000, 1007))
    assert not any(got[i]["base_failed"] for i in (1000, 1001, 1006))
    assert got[1000]["n_symbols"] == 480 and got[1002]["n_repeat_words"] == 120


def test_empty_table(spark):
    assert apply_quality_rules(spark.createDataFrame([], SCHEMA)).count() == 0
