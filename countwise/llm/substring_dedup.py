"""Remove word sequences that already stood earlier in the collection.

Each text is rewritten in rounds: runs of one word become one symbol, then adjacent pairs
become one symbol, as long as the symbols are short. A symbol's name is a fingerprint of what
it stands for, and the choice of pairs depends on names alone, so equal passages are cut at
the same places, in whichever task or document they stand. Spark compares the words around
these places over the whole collection, and so finds and verifies the repeats (`repeats`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwise.llm import repeats
from countwise.llm import text_arrays as ta
from countwise.sources.tables import read_table

WINDOW_WORDS = 20
ROUNDS = 4  # of pair naming
SYMBOL_WORDS = 3  # symbols of this length take part in no further pair
LEFT, RIGHT = 2, 6  # words around a symbol's start that may decide it

_RUN, _PAIR = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def _word_items(data: np.ndarray, bounds: np.ndarray) -> tuple[repeats.Items, np.ndarray]:
    start, end, ranges = ta.words(data, bounds)
    names = ta.word_hashes(data, start, end)
    return repeats.Items(ta.prefix_hash(names), ranges), names


def symbol_starts(items: repeats.Items, names: np.ndarray) -> np.ndarray:
    """Positions of the words where a finished symbol starts.

    `low` and `high` bound the words that decided a symbol, the word beyond a
    document's end included; a start is used only where these are few, because
    then every copy of the passage has it too."""
    n = len(names)
    head = np.zeros(n + 1, bool)
    head[items.ranges] = True
    start = np.flatnonzero(ta.run_starts(names) | head[:n])
    end = np.append(start[1:], n)
    names = ta.mix(names[start] + (end - start).astype(np.uint64) * _RUN)
    low, high, head = start - 1, end + 1, np.append(head[start], True)
    for turn in range(1, ROUNDS + 1):
        open_ = end - start < SYMBOL_WORDS
        coin = (ta.mix(names + np.uint64(turn)) >> np.uint64(40) & np.uint64(1)).astype(bool)
        opens, closes = open_ & ~coin, open_ & coin
        pair = np.zeros(len(names), bool)
        pair[:-1] = opens[:-1] & closes[1:] & ~head[1:-1]
        second = np.append(False, pair[:-1])
        # A symbol that stays alone does so because of the neighbour it looked at.
        after, before = opens & ~head[1:], closes & ~second & ~head[:-1]
        i, j = np.flatnonzero(after), np.flatnonzero(before)
        new_low, new_high = low.copy(), high.copy()
        new_low[i] = np.minimum(low[i], low[i + 1])
        new_high[i] = np.maximum(high[i], high[i + 1])
        new_low[j] = np.minimum(low[j], low[j - 1])
        new_high[j] = np.maximum(high[j], high[j - 1])
        edge = opens & head[1:]
        new_high[edge] = np.maximum(new_high[edge], end[edge] + 1)
        edge = closes & head[:-1]
        new_low[edge] = np.minimum(new_low[edge], start[edge] - 1)
        i = np.flatnonzero(pair)
        names, end = names.copy(), end.copy()
        names[i] = ta.mix(names[i] * _PAIR + names[i + 1])
        end[i] = end[i + 1]
        keep = ~second
        names, start, end, low, high = (
            x[keep] for x in (names, start, end, new_low, new_high)
        )
        head = np.append(head[:-1][keep], True)
    fixed = (end - start >= SYMBOL_WORDS) & (start - low <= LEFT) & (high - start <= RIGHT)
    return start[fixed]


RULE = repeats.Rule(
    window=WINDOW_WORDS, left=LEFT, reach=RIGHT, items=_word_items, anchors=symbol_starts,
    keep_first=True,
)


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, bounds in ta.slices(batches):
        start, end, ranges = ta.words(data, bounds)
        spans = batch.column(batch.schema.get_field_index("spans"))
        gone = repeats.covered(spans, ranges, WINDOW_WORDS)
        removed = np.add.reduceat(np.append(gone, False), ranges[:-1]) * (np.diff(ranges) > 0)
        raw, texts = data.tobytes(), []
        for row, n in enumerate(removed):
            words = raw[bounds[row] : bounds[row + 1]].split()
            if n:
                keep = np.flatnonzero(~gone[ranges[row] : ranges[row + 1]])
                words = [words[i] for i in keep]
            texts.append(b" ".join(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(np.diff(ranges)), pa.array(removed, pa.int64()),
             pa.array(texts, pa.binary()).cast(pa.string())],
            names=["doc", "n_words", "n_removed", "text"],
        )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop every word covered by a window of 20 words that starts earlier too.

    Earlier means a smaller id, or further ahead in the same text. Returns a row
    per input row: the id, n_words, n_removed and text, the words kept joined by
    single spaces. A null or blank text has no words. Windows are judged on the
    input, so a passage goes even where the copy before it goes as well.
    """
    keyed = repeats.keyed(docs, id_col, text_col)
    found = repeats.repeated_starts(keyed, RULE)
    return (
        keyed.join(found, ["doc", "part"], "left")
        .mapInArrow(_without_repeats, "doc long, n_words long, n_removed long, text string")
        .withColumn("doc", F.when(F.col("doc") != repeats.NO_ID, F.col("doc")))
        .withColumnRenamed("doc", id_col)
    )


def repeated_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document, as counts and a digest of the kept words."""
    kept = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
