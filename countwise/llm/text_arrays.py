"""Arrow text columns as flat numpy arrays.

Tasks see many texts as one byte array with document bounds, so words, hashes
and window fingerprints of thousands of documents cost a few array passes.
Fingerprints are 64-bit and depend on content alone: equal strings get equal
fingerprints in every task, which lets tasks name substrings without talking
to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20  # text handled at once in a task; one longer text is one slice
SLICE_ROWS = 4096

_BASE = 0x9E3779B97F4A7C15  # odd, so powers have inverses modulo 2**64
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]  # A-Z count as a-z


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, 0..n, grown on demand."""
    if not _powers or len(_powers[0]) <= n:
        size = max(n + 1, SLICE_BYTES + 65536)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Running polynomial hash; `range_hash` reads any range from it."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_tables(len(values))[0][: len(values)], out=out[1:])
    return out


def range_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Fingerprints of the ranges [start, end), the same wherever they stand."""
    return mix((prefix[end] - prefix[start]) * _power_tables(len(prefix))[1][start])


def byte_codes(data: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """A random 64-bit code for each byte, to be hashed by `prefix_hash`."""
    return (_FOLDED if fold_case else _CODES)[data]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes in a row and len + 1 bounds; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None or data.size == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into rows of at most `limit` text bytes (one row at least) and
    SLICE_ROWS rows; yields the rows with their `text_bytes`."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(batch.schema.get_field_index(text)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + limit, "right")) - 1)
            end = min(end, row + SLICE_ROWS, batch.num_rows)
            yield (
                batch.slice(row, end - row),
                data[bounds[row] : bounds[end]],
                bounds[row : end + 1] - bounds[row],
            )
            row = end


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space (bytes 9-13 and 32): their starts, their ends,
    and for each document the range of its words (len(bounds) positions)."""
    solid = ~_WHITE[data]
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    full = bounds[:-1] < bounds[1:]
    opening, closing = bounds[:-1][full], bounds[1:][full] - 1
    first[opening] = solid[opening]
    last[closing] = solid[closing]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, bounds)


def word_hashes(
    data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False
) -> np.ndarray:
    """A fingerprint for each word; with `fold_case`, A-Z count as a-z."""
    return range_hash(prefix_hash(byte_codes(data, fold_case)), start, end)


def owners(ranges: np.ndarray) -> np.ndarray:
    """For positions grouped as in `words`, the index of each one's document."""
    return np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mask of the rows that differ from the row before in any column."""
    head = np.ones(len(columns[0]), bool)
    if len(head) > 1:
        head[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return head
