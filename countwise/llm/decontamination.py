"""Find documents that hold benchmark items, also when these were edited.

Three-word sequences of the items are seeds. Wherever one stands in a document, however
common it is, the passage around it is compared with the item: an edited copy may have kept
only everyday phrases. A passage that holds too few of the item's words to reach the least
score is left at that. The others are aligned with the item by Smith-Waterman on words:
changed, missing and added words cost a part of the score, and what follows or precedes the
passage costs nothing.

The benchmark is the query set. It is sent to the tasks in blocks of a bounded number of
words, one pass over the documents for each, so only its own size adds passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwise.llm import text_arrays as ta
from countwise.sources.tables import read_table

SEED_WORDS = 3
BLOCK_WORDS = 2_000_000  # of benchmark text in one pass
MIN_SCORE = 0.5  # of the score of an unchanged copy
MISMATCH, GAP = 0.5, 0.5  # what a changed, and a missing or added word costs
ALIGNED_TOGETHER = 256
MET_TOGETHER = 1 << 20  # seeds of items found in documents, in one go

_PLAIN = np.ones(256, bool)
_PLAIN[list(b".,;:!?\"'()[]_-#*$%&|<>")] = False


@dataclass(frozen=True)
class Items:
    """Word hashes of all items in a row with their ranges, and their seeds: sorted
    names with the item and the place in it."""

    ids: np.ndarray
    words: np.ndarray
    ranges: np.ndarray
    names: np.ndarray
    item: np.ndarray
    place: np.ndarray


def plain_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes without case and punctuation, and each text's range of them."""
    keep = _PLAIN[data]
    bounds = np.append(0, np.cumsum(keep))[bounds]
    data = data[keep]
    start, end, ranges = ta.words(data, bounds)
    return ta.word_hashes(data, start, end, fold_case=True), ranges


def _seeds(words: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Names of all seeds, their text and their position."""
    owner = ta.owners(ranges)
    at = np.arange(max(0, len(words) - SEED_WORDS + 1))
    at = at[owner[at] == owner[at + SEED_WORDS - 1]]
    return ta.range_hash(ta.prefix_hash(words), at, at + SEED_WORDS), owner[at], at


def prepare(ids: np.ndarray, texts: pa.Array) -> Items:
    words, ranges = plain_words(*ta.text_bytes(texts))
    names, item, at = _seeds(words, ranges)
    order = np.argsort(names, kind="stable")
    return Items(ids, words, ranges, names[order], item[order], (at - ranges[item])[order])


def align(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of pairs, one pair a row; 0 pads both sides."""
    n, width = passage.shape
    slope = GAP * np.arange(width + 1)
    above, best = np.zeros((n, width + 1)), np.zeros(n)
    for word in item.T:
        same = (word[:, None] == passage) & (word != 0)[:, None]
        row = np.zeros((n, width + 1))
        row[:, 1:] = np.maximum(above[:, :-1] + np.where(same, 1.0, -MISMATCH), above[:, 1:] - GAP)
        # Gaps along the row: the best start to the left, less its distance.
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + slope, 1) - slope, 0)
        best = np.maximum(best, row.max(1))
        above = row
    return best


def _padded(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    place = start[:, None] + np.arange(max(1, int((end - start).max())))
    inside = place < end[:, None]
    return np.where(inside, words[np.minimum(place, len(words) - 1)], np.uint64(0))


def _shared_words(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """How many words of each item stand in its passage; no alignment scores more."""
    row = ta.mix(np.arange(1, len(item) + 1, dtype=np.uint64))[:, None]
    return (np.isin(item ^ row, passage ^ row) & (item != 0)).sum(1)


def _meetings(names: np.ndarray, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of (index into names, index of seed) with equal names, a bounded number at once."""
    low = np.searchsorted(items.names, names, "left")
    n = np.searchsorted(items.names, names, "right") - low
    hits = np.flatnonzero(n)
    group = np.cumsum(n[hits]) // MET_TOGETHER
    for hit in np.split(hits, np.flatnonzero(np.diff(group)) + 1):
        k = n[hit]
        yield np.repeat(hit, k), np.repeat(low[hit] - (np.cumsum(k) - k), k) + np.arange(int(k.sum()))


def _scored(
    known: Items, words: np.ndarray, ranges: np.ndarray, doc: np.ndarray, item: np.ndarray, begin: np.ndarray
) -> np.ndarray:
    """Score of each item at the place in a document where an unchanged copy would begin."""
    length = np.diff(known.ranges)[item]
    margin = length // 2 + 2
    start = np.maximum(begin - margin, ranges[doc])
    end = np.minimum(begin + length + margin, ranges[doc + 1])
    score = np.zeros(len(doc))
    by_length = np.argsort(length, kind="stable")
    for k in range(0, len(doc), ALIGNED_TOGETHER):
        some = by_length[k : k + ALIGNED_TOGETHER]
        own = known.ranges[item[some]]
        texts = _padded(known.words, own, own + length[some])
        passages = _padded(words, start[some], end[some])
        able = _shared_words(texts, passages) >= MIN_SCORE * length[some]
        if able.any():
            score[some[able]] = align(texts[able], passages[able]) / length[some[able]]
    return score


def _match(items: Callable[[], Items]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items()
        length = np.diff(known.ranges)
        for batch, data, bounds in ta.slices(batches):
            words, ranges = plain_words(data, bounds)
            names, owner, at = _seeds(words, ranges)
            for hit, seed in _meetings(names, known):
                doc, item = owner[hit], known.item[seed]
                begin = at[hit] - known.place[seed]
                order = np.lexsort((begin, item, doc))
                doc, item, begin = doc[order], item[order], begin[order]
                # Seeds of one copy start close together; half an item apart, it is another.
                step = begin // np.maximum(length[item] // 2, 1)
                head = ta.run_starts(doc, item, step)
                doc, item, begin = doc[head], item[head], begin[head]
                score = _scored(known, words, ranges, doc, item, begin)
                good = score >= MIN_SCORE
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(doc[good])), pa.array(known.ids[item[good]]), pa.array(score[good])],
                    names=["doc", "item", "score"],
                )

    return rows


def find_contaminated(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Pairs of documents and benchmark items found in them: the ids and the best score,
    1 for an unchanged copy, from 0.5 on.

    Case and punctuation don't count. Items of fewer than three words, null ones included,
    match nothing. Rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.lower(text_col).alias("text"))
    items = benchmark.select(
        F.col(item_col).cast("long").alias("item"), F.lower(item_text_col).alias("text")
    ).where(F.col("item").isNotNull() & F.col("text").isNotNull())
    size = F.sum(F.regexp_count("text", F.lit(r"\S+"))).over(Window.orderBy("item", "text"))
    items = items.withColumn("block", F.floor(size / BLOCK_WORDS))
    found = []
    for (block,) in items.select("block").distinct().orderBy("block").collect():
        part = items.where(F.col("block") == block).toArrow().combine_chunks()
        known = prepare(part["item"].to_numpy(), pa.concat_arrays(part["text"].chunks))
        shared = spark.sparkContext.broadcast(known)
        found.append(texts.mapInArrow(_match(lambda s=shared: s.value), "doc long, item long, score double"))
    if not found:
        return spark.createDataFrame([], f"{id_col} long, {item_col} long, score double")
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs.groupBy(F.col("doc").alias(id_col), F.col("item").alias(item_col)).agg(F.max("score").alias("score"))


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that stand in documents."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contaminated(read_table(spark, data_dir, "documents"), benchmark)
