"""Find every window of fixed length that stands more than once in a collection.

A document is a sequence of items (words or bytes). Comparing all windows would
shuffle one row per item, so a caller names *anchors*: sparse positions that
depend only on the few items around them. Equal windows then hold equal anchors,
and one row per anchor speaks for all windows that start between it and the one
before:

* `near` names items next to the anchor that all of them cover. A name seen once
  rules out that any of these windows repeats.
* `whole` names everything the windows cover. Seen again, all of them repeat.
* Only where `near` repeats and `whole` differs are windows named one by one, or
  first in shorter ranges (`step`) that are compared the same way.

Starts without an anchor inside their window are rows of their own. Every step is
exact up to 64-bit fingerprints, whatever the anchors; they only decide how many
rows there are. Copies met in one slice of a task are reduced to one row before
the shuffle, so no group grows with the number of copies.

Documents are told apart by id and text: rows that repeat both count as one
document, and rows that share an id only are ordered by a hash of their text.
A null id comes before all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwise.llm import text_arrays as ta
from countwise.session import checkpoint_root

NO_ID = -(1 << 63)
_SALT = np.uint64(0xA24BAED4963EE407)
_ROW = "near long, whole long, doc long, part int, start int, n int, lead int, repeated boolean"


@dataclass(frozen=True)
class Items:
    """Documents as items: `prefix` hashes of all items in a row, and each
    document's range of them."""

    prefix: np.ndarray
    ranges: np.ndarray


@dataclass(frozen=True)
class Rule:
    """What repeats. `anchors` returns sorted positions of `Items`, each fixed by
    the items from `left` before it to `reach` after it, which also name it. A long
    reach leaves fewer windows to name one by one, and more starts without an anchor."""

    window: int
    left: int
    reach: int
    items: Callable[[np.ndarray, np.ndarray], tuple[Items, np.ndarray]]
    anchors: Callable[[Items, np.ndarray], np.ndarray]
    keep_first: bool
    step: int = 1


def unused_name(docs: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column is called so."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Columns doc, part and text: what tells documents apart, never null."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"),
        F.hash(text).alias("part"),
        text.alias("text"),
    )


def _gaps(items: Items, anchors: np.ndarray, rule: Rule) -> tuple[np.ndarray, ...]:
    """Anchors with the first and last window start each one speaks for, and the
    starts that no anchor speaks for."""
    ranges, window = items.ranges, rule.window
    doc = np.searchsorted(ranges, anchors, "right") - 1
    inside = (anchors - rule.left >= ranges[doc]) & (anchors + rule.reach <= ranges[doc + 1])
    anchors, doc = anchors[inside], doc[inside]
    before = np.full(len(anchors), -1)
    before[1:] = np.where(doc[1:] == doc[:-1], anchors[:-1], -1)
    low = np.maximum(before - rule.left + 1, anchors + rule.reach - window)
    low = np.maximum(low, ranges[doc])
    high = np.minimum(anchors - rule.left, ranges[doc + 1] - window)
    some = low <= high
    anchors, low, high = anchors[some], low[some], high[some]
    # Starts of whole windows that are in none of these ranges.
    total = int(ranges[-1])
    edge = np.zeros(total + 1, np.int32)
    first, last = ranges[:-1], ranges[1:] - window
    long = last >= first
    edge[first[long]] += 1
    edge[last[long] + 1] -= 1
    np.add.at(edge, low, -1)
    np.add.at(edge, high + 1, 1)
    return anchors, low, high, np.flatnonzero(np.cumsum(edge[:-1]) > 0)


def _first_copies(
    keys: np.ndarray, doc: np.ndarray, part: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort by key, then position; returns the order, which rows open a key, and
    for each row the place of its key's first row."""
    order = np.lexsort((start, part, doc, keys))
    head = ta.run_starts(keys[order])
    return order, head, np.flatnonzero(head)[np.cumsum(head) - 1]


def _spans(doc: np.ndarray, start: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join ranges of starts that touch; returns the rows kept and their lengths."""
    order = np.lexsort((start, doc))
    d, s, e = doc[order], start[order], (start + n)[order]
    head = np.ones(len(d), bool)
    head[1:] = (d[1:] != d[:-1]) | (s[1:] != e[:-1])
    first = np.flatnonzero(head)
    end = e[np.append(first[1:], len(d)) - 1] if len(d) else e
    return order[first], end - s[first]


def _table(fields: list[tuple[str, pa.DataType]], columns: list[np.ndarray]) -> pa.RecordBatch:
    arrays = [pa.array(c, t) for c, (_, t) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, names=[name for name, _ in fields])


_FIELDS = [
    ("near", pa.int64()), ("whole", pa.int64()), ("doc", pa.int64()), ("part", pa.int32()),
    ("start", pa.int32()), ("n", pa.int32()), ("lead", pa.int32()), ("repeated", pa.bool_()),
]


def _anchor_rows(rule: Rule) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in ta.slices(batches):
            items, hashes = rule.items(data, bounds)
            if items.ranges[-1] < rule.window:
                continue
            anchor, low, high, single = _gaps(items, rule.anchors(items, hashes), rule)
            shape = (anchor - low).astype(np.uint64) << np.uint64(32) | (high - low).astype(np.uint64)
            one = ta.range_hash(items.prefix, single, single + rule.window) ^ _SALT
            near = ta.range_hash(items.prefix, anchor - rule.left, anchor + rule.reach)
            whole = ta.range_hash(items.prefix, low, high + rule.window) + ta.mix(shape)
            near, whole = np.concatenate([near, one]), np.concatenate([whole, one])
            start = np.concatenate([low, single])
            n = np.concatenate([high - low + 1, np.ones(len(single), np.int64)])
            lead = np.concatenate([anchor - low, np.zeros(len(single), np.int64)])
            row = np.searchsorted(items.ranges, start, "right") - 1
            doc = batch.column(0).to_numpy(zero_copy_only=False)[row]
            part = batch.column(1).to_numpy(zero_copy_only=False)[row]
            at = start - items.ranges[row]
            order, head, first = _first_copies(whole, doc, part, at)
            same = (doc[order] == doc[order][first]) & (part[order] == part[order][first])
            same &= at[order] == at[order][first]
            again = ~same
            if not rule.keep_first:  # the first copy of a pair repeats as well
                many = np.zeros(len(order), bool)
                many[first[again]] = True
                again |= many
            sent = order[head]
            yield _table(
                _FIELDS,
                [near[sent].view(np.int64), whole[sent].view(np.int64), doc[sent], part[sent],
                 at[sent], n[sent], lead[sent], np.zeros(len(sent), bool)],
            )
            found = order[again]
            if len(found):
                kept, length = _spans(row[found], at[found], n[found])
                found = found[kept]
                key = ta.mix(whole[found] + start[found].astype(np.uint64)).view(np.int64)
                yield _table(
                    _FIELDS,
                    [key, key, doc[found], part[found], at[found], length, lead[found],
                     np.ones(len(found), bool)],
                )

    return rows


def _window_rows(
    rule: Rule, step: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows for the ranges listed in `spans`, cut at every `step`-th place before their
    anchor: `near` names what all windows of a full piece cover."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in ta.slices(batches):
            items, _ = rule.items(data, bounds)
            spans = batch.column(batch.schema.get_field_index("spans"))
            flat, offsets = spans.flatten(), spans.offsets.to_numpy()
            low, n, lead = (
                flat.field(name).to_numpy().astype(np.int64) for name in ("start", "n", "lead")
            )
            # Places count back from the anchor, so copies are cut alike.
            first, last = (lead - n + 1) // step, lead // step
            pieces = last - first + 1
            span = np.repeat(np.arange(len(n)), pieces)
            place = np.arange(len(span)) - np.repeat(np.cumsum(pieces) - pieces, pieces) + first[span]
            row = ta.owners(offsets - offsets[0])[span]
            anchor = (low + lead)[span] + items.ranges[row]
            start = np.maximum(anchor - place * step - step + 1, low[span] + items.ranges[row])
            stop = np.minimum(anchor - place * step, (low + n - 1)[span] + items.ranges[row])
            end = anchor - place * step - step + 1 + rule.window
            near = ta.range_hash(items.prefix, anchor - place * step, end)
            shape = (anchor - start).astype(np.uint64) << np.uint64(32) | (stop - start).astype(np.uint64)
            whole = ta.range_hash(items.prefix, start, stop + rule.window)
            whole = whole + ta.mix(shape) if step > 1 else whole
            yield _table(
                _FIELDS,
                [near.view(np.int64), whole.view(np.int64),
                 batch.column(0).to_numpy(zero_copy_only=False)[row],
                 batch.column(1).to_numpy(zero_copy_only=False)[row],
                 start - items.ranges[row], stop - start + 1, anchor - start,
                 np.zeros(len(row), bool)],
            )

    return rows


def _compared(rows: DataFrame, rule: Rule) -> DataFrame:
    """Mark ranges whose windows all have a copy (an earlier one, with `keep_first`), and
    the first copies of ranges that share `near` with a different one."""
    near, same = Window.partitionBy("near"), Window.partitionBy("near", "whole")
    rank = F.rank().over(same.orderBy("doc", "part", "start"))
    place = F.struct("doc", "part", "start")
    again = rank > 1 if rule.keep_first else F.min(place).over(same) != F.max(place).over(same)
    return (
        rows.repartition("near")
        .withColumn("mixed", F.min("whole").over(near) != F.max("whole").over(near))
        .withColumn("rank", rank)
        .withColumn("repeated", F.col("repeated") | again)
        .withColumn("single", (F.col("rank") == 1) & F.col("mixed"))
        .where(F.col("repeated") | F.col("single"))
        .select("doc", "part", "start", "n", "lead", "repeated", "single")
    )


def repeated_starts(docs: DataFrame, rule: Rule) -> DataFrame:
    """Window starts that repeat, for documents in the form of `keyed`: one row per
    document with `spans`, a list of (start, n) ranges. `keep_first` leaves out the
    first copy (smallest id, then earliest start)."""
    checkpoint_root(docs.sparkSession)
    marked = _compared(docs.mapInArrow(_anchor_rows(rule), _ROW), rule).checkpoint()
    found = marked.where("repeated").select("doc", "part", "start", "n")
    for step in sorted({rule.step, 1}, reverse=True):
        spans = F.collect_list(F.struct("start", "n", "lead")).alias("spans")
        open_ = marked.where("single").groupBy("doc", "part").agg(spans)
        rows = docs.join(open_, ["doc", "part"]).mapInArrow(_window_rows(rule, step), _ROW)
        marked = _compared(rows, rule)
        found = found.unionByName(marked.where("repeated").select("doc", "part", "start", "n"))
    return found.groupBy("doc", "part").agg(F.collect_list(F.struct("start", "n")).alias("spans"))


def covered(spans: pa.Array, ranges: np.ndarray, window: int) -> np.ndarray:
    """Mask of the items covered by a window that starts in a document's `spans`
    (null: none)."""
    edge = np.zeros(int(ranges[-1]) + 1, np.int32)
    known = spans.drop_null()
    if len(known):
        offsets = known.offsets.to_numpy()
        flat = known.flatten()
        row = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
        base = np.repeat(ranges[:-1][row], np.diff(offsets))
        start = flat.field("start").to_numpy().astype(np.int64) + base
        np.add.at(edge, start, 1)
        np.add.at(edge, start + flat.field("n").to_numpy() - 1 + window, -1)
    return np.cumsum(edge[:-1]) > 0
