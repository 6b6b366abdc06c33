"""Counts that describe a text's form, for many texts at once.

All of them come from a few passes over the bytes: words are what stands between
white space, and characters are code points.
"""

from __future__ import annotations

import numpy as np

from countwise.llm import text_arrays as ta

SYMBOLS = b"#*$%&|<>"
STOPS = b".,;:!?"

_kind = np.zeros(256, np.uint8)  # 0 for everything else
_kind[list(SYMBOLS)] = 1
_kind[list(STOPS)] = 2
_kind[48:58] = 3
_kind[65:91] = 4
_kind[97:123] = 5
_kind[0xC0:] = 6
_COUNTED = ("n_symbols", "n_stops", "n_digits", "n_upper", "n_lower", "n_foreign")


def _sums(values: np.ndarray, ranges: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[ranges])


def _distinct(owner: np.ndarray, names: np.ndarray, docs: int) -> np.ndarray:
    """How many different names each owner has."""
    keys = ta.mix(names + ta.mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    return np.bincount(owner[order][ta.run_starts(keys[order])], minlength=docs)


def repeated_word_mask(names: np.ndarray, ranges: np.ndarray, n: int = 3) -> np.ndarray:
    """Words in an n-word window that stands twice or more in its document."""
    total = len(names)
    mask = np.zeros(total + 1, np.int32)
    start = np.arange(max(0, total - n + 1))
    owner = ta.owners(ranges)
    start = start[owner[start] == owner[start + n - 1]]
    prefix = ta.prefix_hash(names)
    window = ta.range_hash(prefix, start, start + n) + ta.mix(owner[start].astype(np.uint64) + np.uint64(1))
    order = np.argsort(window)
    head = ta.run_starts(window[order])
    many = ~head | np.append(~head[1:], False)
    found = start[order[many]]
    np.add.at(mask, found, 1)
    np.add.at(mask, found + n, -1)
    return np.cumsum(mask[:-1]) > 0


def text_counts(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Counts for each document, by name."""
    docs = len(bounds) - 1
    start, end, ranges = ta.words(data, bounds)
    prefix = ta.prefix_hash(ta.byte_codes(data))
    names = ta.range_hash(prefix, start, end)
    lead = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # a character's first byte
    inside = lead[end] - lead[start]
    kinds = _kind[data]
    out = {
        "n_chars": np.diff(lead[bounds]),
        "n_words": np.diff(ranges),
        "word_chars": _sums(inside, ranges),
        "word_squares": _sums(inside * inside, ranges),
        "n_repeat_words": _sums(repeated_word_mask(names, ranges), ranges),
        "n_distinct_words": _distinct(ta.owners(ranges), names, docs),
        "n_bare_words": _sums((inside == 1) & (kinds[start] < 3), ranges),
    }
    out |= {name: _sums(kinds == k + 1, bounds) for k, name in enumerate(_COUNTED)}

    # Lines end at \n or with the document; those without a word don't count.
    breaks = np.flatnonzero(data == 10)
    line_start = np.union1d(bounds[:-1], breaks + 1)
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))[: len(line_start)]
    owner = np.searchsorted(bounds, line_start, "right") - 1
    closed = (line_end > line_start) & (data[line_end - 1] == 10)
    full = np.searchsorted(start, line_start) < np.searchsorted(start, line_end)
    line = ta.range_hash(prefix, line_start[full], (line_end - closed)[full])
    out["n_lines"] = np.bincount(owner[full], minlength=docs)
    out["n_dup_lines"] = out["n_lines"] - _distinct(owner[full], line, docs)
    return out
