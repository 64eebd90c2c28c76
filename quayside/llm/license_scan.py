"""Licence scanning with a positional index of rare words.

The notices to look for are indexed by word and position.  Each notice has
mandatory phrases.  The rarest of their words, by frequency over all documents,
is looked up first, and each place of it in a text proposes where the notice
would begin.  The places of the notice's other words are intersected with that
proposal: they may lie a few words off, as in a notice with added or missing
words.  All mandatory phrases must then stand whole, near their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.textscan import ALPHANUMERIC, Words, distinct, slices, split_words, text_key

#: Phrases that name a licence by themselves.
PHRASES = [("gnu general public license", "gpl"), ("apache license", "apache"), ("cc by", "cc-by"), ("mit license", "mit")]

#: Words by which a part of a notice may be shifted against its rarest word.
SLACK = 12
#: Different words of a notice that must stand near their places.
AGREEING = 3


class Notice(NamedTuple):
    """A licence notice: its label, its words and the phrases without which it is another licence."""

    label: str
    text: str
    required: tuple[str, ...]


#: Standard short notices of common licences.
NOTICES = [
    Notice("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("gpl-2.0", "licensed under the gnu general public license version 2", ("gnu general public license version 2",)),
    Notice("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ("redistribute it and or modify it", "gnu general public license")),
    Notice("lgpl", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ("gnu lesser general public license",)),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("cc by nc 4 0",)),
    Notice("cc-by-4.0", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0 international",)),
    Notice("cc-by-4.0", "licensed under cc by 4 0", ("cc by 4 0",)),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", ("cc by sa 4 0",)),
    Notice("mit", "released under the mit license", ("mit license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("permission is hereby granted free of charge", "without restriction")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", ("with or without fee is hereby granted",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Notice("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2 0",)),
    Notice("agpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", ("gnu affero general public license",)),
    Notice("cc-by-sa-4.0", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike 4 0 international",)),
    Notice("cc-by-nc-4.0", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", ("creative commons attribution noncommercial 4 0 international",)),
    Notice("cc0-1.0", "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work", ("waived all copyright and related or neighboring rights",)),
    Notice("cc0-1.0", "released under cc0 1 0 universal", ("cc0 1 0",)),
    Notice("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", ("any person or organization obtaining a copy of the software and accompanying documentation",)),
    Notice("boost", "distributed under the boost software license version 1 0", ("boost software license",)),
    Notice("epl-2.0", "made available under the terms of the eclipse public license 2 0", ("eclipse public license 2 0",)),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", ("will the authors be held liable for any damages arising from the use of this software",)),
    Notice("ofl-1.1", "this font software is licensed under the sil open font license version 1 1", ("sil open font license version 1 1",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
]


class Pattern(NamedTuple):
    """A notice as word keys: each different word with its first place, and the phrases with theirs."""

    length: int
    words: np.ndarray
    position: np.ndarray
    phrases: list[tuple[int, np.ndarray]]


class Index(NamedTuple):
    """All words of the notices as sorted keys, and the notices by those words' numbers."""

    vocabulary: np.ndarray
    patterns: list[Pattern]


def _keys(text: str) -> np.ndarray:
    return np.array([text_key(word) for word in text.split()], dtype=np.uint64)


def build_index(notices: list[Notice]) -> Index:
    vocabulary = np.unique(np.concatenate([_keys(n.text) for n in notices]))
    patterns = []
    for notice in notices:
        keys = np.searchsorted(vocabulary, _keys(notice.text))
        words, position = np.unique(keys, return_index=True)
        phrases = [(len(notice.text[: notice.text.index(p)].split()), _keys(p)) for p in notice.required]
        patterns.append(Pattern(len(keys), words, position, phrases))
    return Index(vocabulary, patterns)


def _terms(words: Words, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers within a slice that are licence words, and which ones."""
    at = np.minimum(np.searchsorted(vocabulary, words.key), len(vocabulary) - 1)
    hits = np.flatnonzero(vocabulary[at] == words.key)
    return hits, at[hits]


def licence_word_counts(documents: DataFrame, index: Index) -> tuple[np.ndarray, int]:
    """In how many documents each licence word occurs, and the number of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(len(index.vocabulary) + 1, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for piece in slices(batch.column("text")):
                words = split_words(piece, ALPHANUMERIC)
                hits, term = _terms(words, index.vocabulary)
                seen = distinct(words.row[hits] * len(index.vocabulary) + term)
                total[:-1] += np.bincount(seen % len(index.vocabulary), minlength=len(index.vocabulary))
        total[-1] = rows
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(total), dtype=np.int32), "n": total})

    rows = documents.select("text").mapInArrow(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(index.vocabulary) + 1, np.int64)
    for row in rows:
        counts[row["term"]] = row["n"]
    return counts[:-1], int(counts[-1])


def find_phrase(words: Words, phrase: np.ndarray) -> np.ndarray:
    """Word numbers at which the phrase's words stand one after the other in one text."""
    at = np.flatnonzero(words.key == phrase[0])
    at = at[at + len(phrase) <= len(words.key)]
    for i, key in enumerate(phrase[1:], 1):
        at = at[(words.key[at + i] == key) & (words.row[at + i] == words.row[at])]
    return at


def _near(places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether one of the sorted places lies at most ``SLACK`` from each wanted one."""
    return np.searchsorted(places, wanted - SLACK) < np.searchsorted(places, wanted + SLACK, side="right")


def _notices_in(words: Words, index: Index, rarity: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """Row, notice and share of the notice's different words near their places, for each notice found."""
    hits, term = _terms(words, index.vocabulary)
    if not len(hits):
        return
    # Places of different rows are set apart, so that no notice reaches from one text into the next.
    longest = max(p.length for p in index.patterns) + 2 * SLACK
    place = hits + words.row[hits] * longest
    order = np.argsort(term, kind="stable")
    first = np.searchsorted(term[order], np.arange(len(index.vocabulary) + 1))
    postings = [order[first[i] : first[i + 1]] for i in range(len(index.vocabulary))]
    for notice, pattern in enumerate(index.patterns):
        start, phrase = min(((start, phrase) for start, phrase in pattern.phrases),
                            key=lambda p: rarity[np.searchsorted(index.vocabulary, p[1])].min())
        numbers = np.searchsorted(index.vocabulary, phrase)
        rarest = int(rarity[numbers].argmin())
        probes = postings[numbers[rarest]]
        begin = place[probes] - start - rarest
        agreeing = np.zeros(len(begin), np.int64)
        for word, position in zip(pattern.words, pattern.position):
            agreeing += _near(place[postings[word]], begin + position)
        whole = agreeing >= AGREEING
        for start, phrase in pattern.phrases:
            if not whole.any():
                break
            at = find_phrase(words, phrase)
            whole &= _near(at + words.row[at] * longest, begin + start)
        for row, share in zip(words.row[hits[probes[whole]]], agreeing[whole] / len(pattern.words)):
            yield int(row), notice, float(share)


def scan(documents: DataFrame, notices: list[Notice] = NOTICES, phrases: list[tuple[str, str]] = PHRASES) -> DataFrame:
    """Find licences in every whole text of ``documents`` (doc_id, text).

    Returns doc_id, n_words, n_base (places of ``phrases``), first_word and last_word
    (the first and last of those places, null without any), base_labels, labels
    (those of notices too) and score: the largest share of a notice's different words
    that stand near their places, 1 for a phrase.  A notice is found wherever its
    mandatory phrases stand whole, shifted by at most ``SLACK`` words against its rarest
    word, with ``AGREEING`` or more of its different words near their places.  Words are runs of letters and digits, A-Z
    folded.  A null or empty text has no words and no labels; each row is scanned by
    itself.
    """
    index = build_index(notices)
    counts, total = licence_word_counts(documents, index)
    rarity = counts / max(1, total)
    named = [(_keys(p), label) for p, label in phrases]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            n_words, n_base = np.zeros(size, np.int64), np.zeros(size, np.int64)
            first, last = np.full(size, np.iinfo(np.int64).max), np.full(size, -1)
            base: list[set[str]] = [set() for _ in range(size)]
            more: list[set[str]] = [set() for _ in range(size)]
            score = np.zeros(size)
            for piece in slices(batch.column("text")):
                words = split_words(piece, ALPHANUMERIC)
                rows = words.row + piece.first
                own = np.bincount(words.row, minlength=piece.rows)
                n_words[piece.first : piece.first + piece.rows] = own
                before = np.append(0, np.cumsum(own)[:-1])
                for phrase, label in named:
                    at = find_phrase(words, phrase)
                    np.add.at(n_base, rows[at], 1)
                    np.minimum.at(first, rows[at], at - before[words.row[at]])
                    np.maximum.at(last, rows[at], at - before[words.row[at]])
                    for row in np.unique(rows[at]):
                        base[row].add(label)
                        score[row] = 1
                for row, notice, share in _notices_in(words, index, rarity):
                    more[piece.first + row].add(notices[notice].label)
                    score[piece.first + row] = max(score[piece.first + row], share)
            none = n_base == 0
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(n_words), pa.array(n_base), pa.array(first, mask=none), pa.array(last, mask=none),
                pa.array([",".join(sorted(b)) for b in base], pa.string()),
                pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)], pa.string()), pa.array(score)],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        find, f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
