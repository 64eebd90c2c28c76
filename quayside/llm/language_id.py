"""Language identification by multinomial naive Bayes on hashed character n-grams.

A bounded sample of labelled texts gives one row of smoothed log
probabilities for each language.  That small matrix travels to every task,
which scores whole texts in numpy: each n-gram looks up its log probability in
every language, and those of a text are summed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quayside.llm.textscan import TextSlice, slices

#: At most so many texts of each language teach the model, those with the smallest hashed doc_id.
TEXTS_PER_LANGUAGE = 1000
FEATURE_BITS = 15
NGRAM = 3
UNDETERMINED = "und"

_ASCII_LETTER = np.zeros(128, dtype=bool)
_ASCII_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def _characters(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of a slice, and where each row's characters begin, the end last.

    ASCII letters are folded to lower case, and other ASCII characters to a space.
    """
    data = piece.data
    begins = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[begins]
    ascii_code = np.where(_ASCII_LETTER, np.arange(128) | 0x20, 0x20).astype(np.uint32)
    codes = ascii_code[first & 0x7F]
    wide = np.flatnonzero(first >= 0x80)
    if len(wide):
        value, at = first[wide].astype(np.uint32), begins[wide]
        size = np.diff(np.append(begins, len(data)))[wide]
        for k in (1, 2, 3):
            more = size > k
            value = np.where(more, value * np.uint32(256) + data[np.minimum(at + k, len(data) - 1)], value)
        codes[wide] = value
    return codes, np.searchsorted(begins, piece.offsets)


def _features(codes: np.ndarray) -> np.ndarray:
    """The feature of the n-gram that begins at each character."""
    count = max(0, len(codes) - NGRAM + 1)
    keys = np.zeros(count, dtype=np.uint32)
    for i in range(NGRAM):
        keys = keys * np.uint32(0x9E3779B1) + codes[i : i + count]
        keys ^= keys >> np.uint32(15)
    return ((keys * np.uint32(0x85EBCA6B)) >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)


def _ranges(bounds: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last-but-one n-gram of each row."""
    start = np.minimum(bounds[:-1], count)
    return start, np.maximum(start, np.minimum(bounds[1:] - (NGRAM - 1), count))


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = batch.column("lang").to_pylist()
        for piece in slices(batch.column("text")):
            codes, bounds = _characters(piece)
            features = _features(codes)
            for row, (a, b) in enumerate(zip(*_ranges(bounds, len(features)))):
                lang = languages[piece.first + row]
                totals[lang] = totals.get(lang, 0) + np.bincount(features[a:b], minlength=1 << FEATURE_BITS)
    for lang, counts in totals.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(seen), pa.string()),
                                          "feature": seen.astype(np.int32), "n": counts[seen].astype(np.int64)})


def _first_by_hash(labelled: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows of each language with the smallest hashed doc_id: lang, text.

    Rows are first counted by language and range of the hash.  Only those in the
    ranges that ``count`` reaches are ranked, so a language that holds most of the
    rows sends no more than the others to a task.
    """
    hashed = labelled.select("doc_id", "lang", "text", F.xxhash64("doc_id").alias("hashed"))
    part = F.shiftright("hashed", 48)
    before = Window.partitionBy("lang").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    reached = (hashed.groupBy("lang", part.alias("part")).count()
               .withColumn("earlier", F.coalesce(F.sum("count").over(before), F.lit(0)))
               .where(F.col("earlier") < count).groupBy("lang").agg(F.max("part").alias("last_part")))
    order = Window.partitionBy("lang").orderBy("hashed", "doc_id")
    # One row a language is small enough to broadcast: the model holds a long row for each.
    return (hashed.join(F.broadcast(reached), "lang").where(part <= F.col("last_part"))
            .withColumn("place", F.row_number().over(order)).where(F.col("place") <= count).select("lang", "text"))


def train(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and the row of log probabilities of each, from ``labelled`` (doc_id, text, lang).

    Rows without a language or text teach nothing.  At most ``per_language``
    texts of each language are read, so the counts collected here are bounded by
    the number of languages times the number of features.
    """
    sample = _first_by_hash(labelled.where("lang IS NOT NULL AND text IS NOT NULL"), per_language)
    counted = sample.mapInArrow(_count_features, "lang string, feature int, n bigint")
    rows = counted.groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(rows.column("lang").to_pylist()))
    table = np.full((1 << FEATURE_BITS, len(languages)), 0.5)
    at = np.searchsorted(np.array(languages, dtype=object), np.array(rows.column("lang").to_pylist(), dtype=object)) if languages else []
    if languages:
        table[rows.column("feature").to_numpy(), at] += rows.column("n").to_numpy()
    return languages, np.ascontiguousarray(np.log(table / table.sum(axis=0)).T)


def _score(piece: TextSlice, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of a slice: summed log probabilities by language, and whether it has an ASCII letter."""
    codes, bounds = _characters(piece)
    features = _features(codes)
    start, end = _ranges(bounds, len(features))
    totals = np.zeros((piece.rows, len(table)))
    some = np.flatnonzero(end > start)
    if len(some):
        edges = np.stack([start[some], end[some]], axis=1).ravel()
        looked_up = np.zeros(len(features) + 1)
        for language, column in enumerate(table):
            np.take(column, features, out=looked_up[:-1])
            totals[some, language] = np.add.reduceat(looked_up, edges)[::2]
    letters = np.append(0, np.cumsum((codes >= 0x61) & (codes <= 0x7A)))
    return totals, letters[bounds[1:]] > letters[bounds[:-1]]


def identify(documents: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """Predict the language of every whole text of ``documents`` (doc_id, text): doc_id, lang_pred, score.

    ``score`` is the prediction's posterior probability.  A text that is null or
    has no letter is ``und`` with score 0, as is every text if no language was
    learned.  Equal scores go to the language first in the alphabet.
    """
    shared = documents.sparkSession.sparkContext.broadcast(table)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*languages, UNDETERMINED], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            best = np.full(len(texts), len(languages))
            score = np.zeros(len(texts))
            for piece in slices(texts) if languages else ():
                totals, known = _score(piece, shared.value)
                for row in np.flatnonzero(~known):
                    known[row] = any(c.isalpha() for c in texts[piece.first + int(row)].as_py() or "")
                odds = np.exp(totals - totals.max(axis=1, keepdims=True))
                rows = slice(piece.first, piece.first + piece.rows)
                best[rows] = np.where(known, totals.argmax(axis=1), len(languages))
                score[rows] = np.where(known, 1 / odds.sum(axis=1), 0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["doc_id", "lang_pred", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")
