"""The word split agrees with Java's ``String.split("\\W+")`` on random lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from countwise.functions.text import split_words

SEPARATOR = re.compile(r"[^A-Za-z0-9_]+")


def java_split(line: str) -> list[str]:
    """Java's split on a regex: pieces between matches, trailing empty pieces
    dropped; a string without any match comes back whole."""
    if not SEPARATOR.search(line):
        return [line]
    parts = SEPARATOR.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


LINES = st.text(
    alphabet=st.sampled_from(list("ab_Z09 \t\r.,'-\"") + ["é", "İ", "ß", " ", "日"]),
    max_size=24,
)


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(LINES, min_size=300, max_size=300))
def test_split_matches_java(spark, lines):
    lines = lines + ["", "...", " a", "a.", "a..b", "'quoted'", "\t\tx", "x\r"]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r["i"]: list(r["w"]) for r in df.select("i", split_words("line").alias("w")).collect()}
    for i, line in enumerate(lines):
        assert got[i] == java_split(line), repr(line)


def python_name_line(line: str):
    """The name-line rule in plain Python: cut at quotes, drop trailing empty
    pieces, need two pieces and an integer id before the first quote."""
    pieces = line.split('"')
    while pieces and pieces[-1] == "":
        pieces.pop()
    if len(pieces) < 2:
        return None
    head = pieces[0]
    lo, hi = 0, len(head)
    while lo < hi and head[lo] <= " ":
        lo += 1
    while hi > lo and head[hi - 1] <= " ":
        hi -= 1
    head = head[lo:hi]
    if not re.fullmatch(r"[+-]?[0-9]+", head):
        return None
    return int(head), pieces[1]


NAME_LINES = st.text(alphabet=st.sampled_from(list('0123456789 \t"AB x-+')), max_size=14)
