"""Near-duplicate groups, benchmark passages, personal data and source mixing."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from countwise.llm.decontamination import find_contaminated
from countwise.llm.mixing import mix_sources
from countwise.llm.near_duplicates import group_near_duplicates
from countwise.llm.personal_data import list_personal_data, mask_personal_data

DOCS = "doc_id long, text string"


def _words(rng, n):
    return [f"w{rng.randint(0, 5000)}" for _ in range(n)]


def test_groups_match_a_comparison_of_all_sets(spark):
    rng = random.Random(8)
    rows, base = [(500, None), (501, ""), (502, "two words"), (503, "Two WORDS")], _words(rng, 120)
    for i in range(60):
        words = list(base) if i % 2 else _words(rng, 60)
        for _ in range(rng.randint(0, 4)):
            words[rng.randrange(len(words))] = "edit" + str(rng.random())
        rows.append((i, " ".join(words)))
    rows += [(504, rows[5][1]), (None, rows[8][1])]

    _assert_groups(spark, rows)


def test_large_group_of_loosely_alike_texts(spark):
    """Hundreds of edits of one text: most pairs have a similarity of 0.5 to 0.75, some more."""
    rng = random.Random(12)
    base, rows = _words(rng, 90), []
    for i in range(400):
        words = list(base)
        for _ in range(rng.choice([0, 1, 1, 2, 3, 3, 4, 5])):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 2)] = [f"edit{rng.random()}"]
        rows.append((i, " ".join(words)))
    _assert_groups(spark, rows)


def _assert_groups(spark, rows):
    """Compare with links between all pairs of full sets."""

    def shingles(text):
        w = (text or "").lower().split()
        return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()

    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group] if old != new else group
    order = [-1 if i is None else i for i, _ in rows]
    smallest = {g: min(o for o, h in zip(order, group, strict=True) if h == g) for g in group}
    want = {(o, len(s), smallest[g]) for o, s, g in zip(order, sets, group, strict=True)}
    got = group_near_duplicates(spark.createDataFrame(rows, DOCS).repartition(4)).collect()
    number = {None: -1}
    assert {(number.get(r[0], r[0]), r[1], number.get(r[2], r[2])) for r in got} == want
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(2)
    items = [(i, " ".join(_words(rng, 30))) for i in range(5)] + [(8, None), (9, "a b")]
    edited = items[1][1].split()
    edited[6], edited[17] = "changed", "more words"
    rows = [
        (1, " ".join(_words(rng, 50)) + " " + items[0][1].upper() + "!"),
        (2, " ".join(edited) + " " + " ".join(_words(rng, 200))),
        (3, " ".join(_words(rng, 300))), (4, None), (5, " ".join(items[2][1].split()[:8])),
    ]
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = find_contaminated(spark.createDataFrame(rows, DOCS), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(1, 0), (2, 1)}
    assert max(r["score"] for r in got) == 1
    assert find_contaminated(spark.createDataFrame(rows, DOCS), bench.where("false")).count() == 0


def test_copy_that_kept_only_common_phrases_is_found(spark):
    """A fifth of the words is replaced, and every seed left stands in many other documents."""
    rng = random.Random(11)
    item = _words(rng, 40)
    edited = list(item)
    for k in (1, 4, 7, 10, 13, 16, 19, 22):
        edited[k] = f"new{k}"
    rows = [(1, " ".join(_words(rng, 30) + edited + _words(rng, 30)))]
    rows += [(k, " ".join(_words(rng, 20) + item[23:] + _words(rng, 20))) for k in range(2, 30)]
    bench = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = find_contaminated(spark.createDataFrame(rows, DOCS), bench).collect()
    assert [(r["doc_id"], r["item_id"], r["score"]) for r in got] == [(1, 7, 0.7)]


def test_personal_data_by_form_and_context(spark):
    """All identifiers here are made up for the test."""
    rows = [(i, f"é Please call number 4111 1111 1111 {n} today or mail a.b{i}@x.org") for i, n in
            enumerate(["1111", "1129", "1137", "1145", "1152", "1160"])]
    rows += [(20, "so call number AB-77-1234-99 today"), (21, None), (22, "1.2.3.4 300.1.1.1 +1 (234) 555-9999")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in list_personal_data(docs).collect()}
    assert got[0]["spans"] == "card:21:40,email:55:65"
    assert got[20]["n_card"] == 0 and got[20]["spans"] == "card:15:28"
    assert got[21]["spans"] == "" and got[22]["base_spans"] == "ip:0:7,phone:18:35"
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[0] == "é Please call number <card> today or mail <email>"
    assert masked[20] == "so call number <card> today" and masked[21] is None


def test_numbers_in_groups_are_found_by_context(spark):
    """All identifiers here are made up for the test."""
    rows = [(i, f"Please call number 4111 1111 1111 {n} today") for i, n in
            enumerate(["1111", "1129", "1137", "1145", "1152", "1160"])]
    rows += [(20, "so call number 020 7946 0958 today"), (21, "so call number 4111 1111 1111 1112 today")]
    rows += [(22, "it took 020 7946 0958 steps"), (23, "12 34, so call number AB12 34 567 today 5 6")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r["spans"] for r in list_personal_data(docs).collect()}
    assert [got[k] for k in range(20, 24)] == ["card:15:28", "card:15:34", "", "card:22:33"]
    masked = {r["doc_id"]: r["text"] for r in mask_personal_data(docs).collect()}
    assert masked[20] == "so call number <card> today"


def test_mix_reaches_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).collect()
    assert sorted(mixed) == sorted(mix_sources(docs.repartition(7)).collect())
    source, taken, target = {r[0]: r[2] for r in rows}, {}, {}
    for r in mixed:
        assert r["taken"] <= 2 * r["size"] == 2 * len(rows[r["doc_id"]][1].split())
        taken[source[r["doc_id"]]] = taken.get(source[r["doc_id"]], 0) + r["taken"]
        target[source[r["doc_id"]]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 60 for s in target)
    assert abs(sum(target.values()) - 1.5 * sum(r["size"] for r in mixed)) < 1
    assert mix_sources(docs.where("false")).count() == 0


def test_mix_takes_documents_at_their_expected_rate(spark):
    """Expected copies against a search by halving, and how often documents were taken."""
    sizes = [3, 12, 100, 900]  # 2, 4, 7 and 10 binary digits
    docs = spark.range(24000).selectExpr(
        "id AS doc_id", f"repeat('w ', element_at(array({','.join(map(str, sizes))}), int(id % 4) + 1)) AS text",
        "if(id % 3 = 0, 'a', 'b') AS source",
    )
    for most in (2.0, 3.0):
        found = mix_sources(docs, weights=(1, 6), budget=1.2, most=most).groupBy("source_size", "size", "target").agg(
            F.avg("copies").alias("rate"), F.min("expected").alias("low"), F.max("expected").alias("high"),
            F.count("*").alias("n"), F.min("copies").alias("fewest"), F.max("copies").alias("largest"),
        ).collect()
        assert len(found) == 8
        for r in found:
            same = [x for x in found if x["source_size"] == r["source_size"]]
            low, high = 0.0, most
            for _ in range(60):
                unit = (low + high) / 2
                words = sum(x["n"] * x["size"] * min(most, unit * x["size"].bit_length()) for x in same)
                low, high = (unit, high) if words < r["target"] else (low, unit)
            expected = min(most, low * r["size"].bit_length())
            assert abs(r["low"] - expected) < 1e-6 and r["low"] == r["high"]
            assert abs(r["rate"] - expected) < 0.05
            assert math.floor(expected + 1e-6) <= r["fewest"] <= r["largest"] <= math.ceil(expected - 1e-6)
