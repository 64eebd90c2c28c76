"""Benchmark decontamination by q-gram counting and banded alignment.

A leak is any window of a benchmark item, at whatever offset.  By the q-gram
lemma, a window of w characters that occurs with at most e edits shares at least
w - q + 1 - q e q-grams with that place, all on nearby diagonals (position in
the document less position in the item).  Each text is looked up once in an
index of the items' q-grams; hits are counted in overlapping bands of
diagonals, and only the windows with enough hits in a band are aligned there.

Texts are compared by their letters and digits alone, in lower case.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quayside.llm.textscan import ALPHANUMERIC, TextSlice, slices

Q = 12
#: Letters and digits in a window, and the edits allowed in it.
WINDOW = 100
EDIT_SHARE = 0.06
#: An item with fewer letters and digits identifies nothing.
SHORTEST_ITEM = 30
#: Diagonals in half a band; a match strays by at most its edits to either side.
HALF_BAND = 2 * int(WINDOW * EDIT_SHARE) + 4
#: Windows of an item aligned together; bounds the memory for long items.
WINDOWS_AT_ONCE = 1024
#: Benchmarks beyond this size are indexed and searched part by part.
INDEX_BYTES = 8 << 20

_FILTER_BITS = 21


class Index(NamedTuple):
    """q-gram keys in order with the item and position of each, and the items' plain characters."""

    present: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    position: np.ndarray
    texts: list[bytes]
    ids: list
    needed: np.ndarray


class Leak(NamedTuple):
    row: int
    item: int
    start: int
    end: int
    edits: int


@cache
def _resized() -> re.Pattern:
    """Characters that take more or fewer bytes in lower case."""
    every = (chr(c) for c in range(0x80, sys.maxunicode + 1) if not 0xD800 <= c < 0xE000)
    return re.compile("[" + "".join(c for c in every if c != c.lower() and len(c.encode()) != len(c.lower().encode())) + "]")


def _lower(text: str) -> bytes:
    """Lower case, with one form of sigma wherever it stands."""
    return text.lower().replace("ς", "σ").encode()


def _plain(piece: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters and digits of a slice, the byte positions at which each begins and ends, and where each row's begin."""
    text = piece.data.tobytes().decode()
    lower = np.frombuffer(_lower(text), np.uint8)
    start = np.arange(len(lower))
    end = start + 1
    if not text.isascii() and _resized().search(text):
        chars = [_lower(c) for c in text]
        lower = np.frombuffer(b"".join(chars), np.uint8)
        old, new = np.array([len(c.encode()) for c in text]), np.array([len(c) for c in chars])
        last = np.cumsum(new) - 1
        within = np.arange(len(lower)) - np.repeat(last + 1 - new, new)
        start = np.repeat(np.cumsum(old) - old, new) + np.minimum(within, np.repeat(old, new) - 1)
        end = start + 1
        end[last] = np.cumsum(old)
    kept = np.flatnonzero(ALPHANUMERIC[lower])
    return lower[kept], start[kept], end[kept], np.searchsorted(start[kept], piece.offsets)


def _qgrams(plain: np.ndarray) -> np.ndarray:
    """Five bits of each of the 12 characters that begin at each position."""
    if len(plain) < Q:
        return np.empty(0, np.uint64)
    one = (plain & 31).astype(np.uint64)
    two = one[:-1] | one[1:] << np.uint64(5)
    four = two[:-2] | two[2:] << np.uint64(10)
    return four[:-8] | four[4:-4] << np.uint64(20) | four[8:] << np.uint64(40)


def _slot(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _FILTER_BITS)).astype(np.intp)


def _edits_allowed(length: int) -> int:
    return min(int(length * EDIT_SHARE), (length - Q) // Q)


def build_index(items: list[tuple[object, str | None]]) -> Index:
    """Index benchmark items (id, text); null and short ones identify nothing."""
    texts, ids, keys, item, position, needed = [], [], [], [], [], []
    for name, text in items:
        data = np.frombuffer((text or "").encode(), np.uint8)
        plain = _plain(TextSlice(0, data, np.array([0, len(data)])))[0]
        if len(plain) < SHORTEST_ITEM:
            continue
        grams = _qgrams(plain)
        keys.append(grams)
        item.append(np.full(len(grams), len(texts)))
        position.append(np.arange(len(grams)))
        width = min(WINDOW, len(plain))
        needed.append(width - Q + 1 - Q * _edits_allowed(width))
        texts.append(plain.tobytes())
        ids.append(name)
    flat = np.concatenate([*keys, np.empty(0, np.uint64)])
    order = np.argsort(flat, kind="stable")
    present = np.zeros(1 << _FILTER_BITS, bool)
    present[_slot(flat)] = True
    return Index(present, flat[order], np.concatenate([*item, np.empty(0, np.int64)])[order],
                 np.concatenate([*position, np.empty(0, np.int64)])[order], texts, ids, np.array(needed, np.int64))


def align(item: np.ndarray, begins: np.ndarray, width: int, text: np.ndarray, low: int, diagonals: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest edits that turn each window of an item into some part of a text, and where that part ends.

    Windows of ``width`` characters begin at ``begins``; a window's part may use the
    diagonals from ``low`` to ``low + diagonals - 1`` only.
    """
    first, last = int(begins[0]) + low, int(begins[-1]) + width + low + diagonals
    # No character of an item equals the zeros around the text.
    around = np.zeros(last - first, np.uint8)
    a, b = max(first, 0), min(last, len(text))
    if a < b:
        around[a - first : b - first] = text[a:b]
    beside = np.lib.stride_tricks.sliding_window_view(around, diagonals)
    steps = np.arange(diagonals, dtype=np.int16)
    edits = np.zeros((len(begins), diagonals), np.int16)
    for i in range(width):
        best = edits + (beside[begins - begins[0] + i] != item[begins + i, None])
        np.minimum(best[:, :-1], edits[:, 1:] + 1, out=best[:, :-1])
        edits = np.minimum.accumulate(best - steps, axis=1) + steps
    diagonal = edits.argmin(axis=1)
    return edits[np.arange(len(begins)), diagonal], np.clip(begins + width + low + diagonal, 0, len(text))


def _leaks(piece: TextSlice, index: Index) -> Iterator[Leak]:
    plain, starts, ends, bounds = _plain(piece)
    grams = _qgrams(plain)
    hits = np.flatnonzero(index.present[_slot(grams)])
    first = np.searchsorted(index.keys, grams[hits])
    many = np.searchsorted(index.keys, grams[hits], side="right") - first
    hits, first, many = hits[many > 0], first[many > 0], many[many > 0]
    if not len(hits):
        return
    posting = np.repeat(first - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
    spot = np.repeat(hits, many)
    row = np.searchsorted(bounds, spot, side="right") - 1
    item = index.item[posting]
    band = (spot - index.position[posting] + len(plain)) // HALF_BAND
    found = np.stack([np.tile(row, 2), np.tile(item, 2), np.append(band, band - 1)])
    groups, group, shared = np.unique(found, axis=1, return_inverse=True, return_counts=True)
    members = np.argsort(group.ravel(), kind="stable") % len(posting)
    last = np.cumsum(shared)
    best: dict[tuple[int, int], Leak] = {}
    for chosen in np.flatnonzero(shared >= index.needed[groups[1]]):
        row, item, band = groups[:, chosen].tolist()
        text = np.frombuffer(index.texts[item], np.uint8)
        width = min(WINDOW, len(text))
        hit = np.zeros(len(text) + 1, np.int64)
        hit[index.position[posting[members[last[chosen] - shared[chosen] : last[chosen]]]] + 1] = 1
        before = np.cumsum(hit)
        begins = np.flatnonzero(before[width - Q + 1 : len(text) - Q + 2] - before[: len(text) - width + 1] >= index.needed[item])
        allowed = _edits_allowed(width)
        document = plain[bounds[row] : bounds[row + 1]]
        low = band * HALF_BAND - len(plain) - int(bounds[row]) - allowed
        for block in np.split(begins, range(WINDOWS_AT_ONCE, len(begins), WINDOWS_AT_ONCE)):
            if not len(block):
                continue
            edits, end = align(text, block, width, document, low, 2 * (HALF_BAND + allowed))
            near = edits <= allowed
            if near.any():
                own, offset = int(piece.offsets[row]), int(bounds[row])
                start = int(starts[offset + max(0, int(end[near].min()) - width)]) - own
                stop = int(ends[offset + int(end[near].max()) - 1]) - own
                have = best.get((row, item), Leak(row, item, start, stop, width))
                best[row, item] = Leak(row, item, min(have.start, start), max(have.end, stop), min(have.edits, int(edits.min())))
    yield from best.values()


def _indexes(documents: DataFrame, benchmark: DataFrame) -> Iterator:
    """Broadcast indexes of the benchmark, each of a bounded part."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // INDEX_BYTES
    for part in range(parts):
        items = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        yield documents.sparkSession.sparkContext.broadcast(build_index([(r["item_id"], r["text"]) for r in items]))


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (item_id, text) found in whole texts of ``documents`` (doc_id, text).

    One row for each document and item of which a window of 100 letters and digits
    (a shorter item: all of it) occurs with at most 6 % edits: doc_id, item_id, start
    and end (UTF-8 bytes around the windows found), edits (the fewest in a window).
    Null and empty texts hold nothing; repeated rows are reported each.
    """
    kinds = [documents.schema["doc_id"].dataType, benchmark.schema["item_id"].dataType]
    schema = f"doc_id {kinds[0].simpleString()}, item_id {kinds[1].simpleString()}, start bigint, end bigint, edits int"

    item_type = to_arrow_type(kinds[1])

    def search(index):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaks = [leak._replace(row=leak.row + piece.first)
                         for piece in slices(batch.column("text")) for leak in _leaks(piece, index.value)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array([x.row for x in leaks], pa.int64())),
                    "item_id": pa.array([index.value.ids[x.item] for x in leaks], item_type), "start": pa.array([x.start for x in leaks], pa.int64()),
                    "end": pa.array([x.end for x in leaks], pa.int64()), "edits": pa.array([x.edits for x in leaks], pa.int32())})
        return documents.select("doc_id", "text").mapInArrow(find, schema)

    found = None
    for index in _indexes(documents, benchmark):
        found = search(index) if found is None else found.unionByName(search(index))
    return found


def remove_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop every document that holds a benchmark item, as ``find_leaks`` finds them; all else stays as it is."""
    def search(index):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for piece in slices(batch.column("text")):
                    clean[[leak.row + piece.first for leak in _leaks(piece, index.value)]] = False
                yield batch.filter(pa.array(clean))
        return keep

    for index in _indexes(documents, benchmark):
        documents = documents.mapInArrow(search(index), documents.schema)
    return documents
