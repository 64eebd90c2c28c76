"""Vectorised scanning of Arrow text columns inside Spark tasks.

Texts arrive as Arrow batches whose strings already lie in one byte buffer.
The helpers here look at that buffer with numpy, a bounded slice at a time, so
a task's memory follows the longest single text and not the batch.

Words are maximal runs of kept bytes; every byte of a multi-byte character is
above 0x7F, so rules on ASCII characters can be applied to UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

#: ASCII white space separates words: space, and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Digits, ASCII letters and everything beyond ASCII make words.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_FOLD = np.arange(256)
_FOLD[0x41:0x5B] += 0x20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[int, np.ndarray] = {}


class TextSlice(NamedTuple):
    """Rows ``first`` to ``first + len(offsets) - 1`` of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


class Words(NamedTuple):
    """Byte range, row within the slice and 64-bit key of every word, in text order."""

    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    key: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into slices of about ``limit`` bytes, whole rows each; null reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.fill_null("").cast(pa.large_string())
    if not len(texts):
        return
    _, where, data = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def mix(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (a bijection)."""
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return keys ^ (keys >> np.uint64(33))


def _power_table(base: int, length: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < length:
        steps = np.full(max(length, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = np.multiply.accumulate(steps)
        if length <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have


def split_words(piece: TextSlice, kept: np.ndarray = NOT_SPACE, fold_case: bool = True) -> Words:
    """All words of a slice; ``fold_case`` takes A-Z as a-z in the keys."""
    data, offsets = piece.data, piece.offsets
    n = len(data)
    if not n:
        none = np.empty(0, np.int64)
        return Words(none, none, none, none.astype(np.uint64))
    inside = kept[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:n]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:n]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    if not len(start):
        return Words(start, end, start, start.astype(np.uint64))
    row = np.searchsorted(offsets, start, side="right") - 1
    codes = np.where(kept, _BYTE_CODES[_FOLD] if fold_case else _BYTE_CODES, np.uint64(0))
    terms = codes[data]
    terms *= _power_table(_MULTIPLIER, n)[:n]
    key = np.add.reduceat(terms, start) * _power_table(_INVERSE, n)[start]
    return Words(start, end, row, mix(key))


def text_key(text: str, fold_case: bool = True) -> int:
    """The key that ``split_words`` gives to this one word."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    return int(split_words(TextSlice(0, data, np.array([0, len(data)])), np.ones(256, bool), fold_case).key[0])


def run_keys(keys: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` consecutive keys."""
    count = max(0, len(keys) - length + 1)
    out = np.zeros(count, dtype=np.uint64)
    for i in range(length):
        out = out * np.uint64(_MULTIPLIER) + keys[i : i + count]
    return mix(out)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; on large arrays far faster than a hashed ``np.unique``."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]]


def marked(positions: list[np.ndarray], end: int) -> np.ndarray:
    """The distinct positions, all within 0 to ``end``, in order."""
    mark = np.zeros(end + 1, dtype=bool)
    for at in positions:
        mark[at] = True
    return np.flatnonzero(mark)


def row_bounds(rows: np.ndarray, count: int) -> np.ndarray:
    """Where each row's entries begin in a sorted row column, with the end last."""
    return np.searchsorted(rows, np.arange(count + 1))
