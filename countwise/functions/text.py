"""Tokenising expressions.

The word split follows Java's ``String.split("\\W+")`` exactly, so counts agree
with word counters built on it:

* a word is a maximal run of ASCII letters, digits and underscore;
* a line yields one leading empty word when it is empty, or when it starts with
  separators followed by a word (Java keeps a leading empty piece);
* a line of separators only yields nothing (Java drops trailing empty pieces).

Everything is a built-in expression, so it runs inside whole-stage code
generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII word characters, as in java.util.regex without UNICODE_CHARACTER_CLASS.
WORD_PATTERN = r"[A-Za-z0-9_]+"
# A line whose Java split starts with an empty piece: separators, then a word.
LEADING_SEPARATOR_PATTERN = r"^[^A-Za-z0-9_]+[A-Za-z0-9_]"
# Non-whitespace runs, for whitespace-separated id lists.
TOKEN_PATTERN = r"\S+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(line: str | Column, keep_empty: bool = True) -> Column:
    """Array of the line's words in Java ``split("\\W+")`` order, not yet lower-cased."""
    line = _col(line)
    words = F.regexp_extract_all(line, F.lit(WORD_PATTERN), 0)
    if not keep_empty:
        return words
    leading_empty = (line == F.lit("")) | line.rlike(LEADING_SEPARATOR_PATTERN)
    return F.when(leading_empty, F.concat(F.array(F.lit("")), words)).otherwise(words)


def lower_words(line: str | Column, keep_empty: bool = True) -> Column:
    """``split_words`` then lower-case each word (splitting first, as Java does)."""
    return F.transform(split_words(line, keep_empty), lambda w: F.lower(w))


def whitespace_tokens(line: str | Column) -> Column:
    """Non-empty whitespace-separated tokens; leading or trailing blanks add none."""
    return F.regexp_extract_all(_col(line), F.lit(TOKEN_PATTERN), 0)
