"""Removal of passages that repeat across documents, by content-defined chunking.

A gear hash rolls over each text and cuts it at word starts where the hash of
the last 16 bytes is small.  Cuts depend on nearby text alone, so a passage is
cut alike wherever it stands, whatever was inserted before it.  Chunks are
compared by digest; neighbouring chunks that other documents also hold are
candidates.  Within them every run of 51 words is compared, so a passage is only
what another document holds word for word, and each run stays in the document
with the smallest doc_id that holds it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quayside.llm.storage import stored
from quayside.llm.textscan import NOT_SPACE, TextSlice, marked, run_keys, slices, split_words

#: A passage has to be longer than this many words.
PASSAGE_WORDS = 50
#: Mean words in a chunk.
CHUNK_WORDS = 5
#: Words in the shortest passage.
RUN_WORDS = PASSAGE_WORDS + 1

GEAR_MEMORY = 16
_GEAR = np.random.default_rng(16).integers(0, 1 << 16, 256, dtype=np.uint16)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """h = 2 h + gear[byte] modulo 2**16 after every byte, which forgets all but the last 16 bytes."""
    rolled = _GEAR[data]
    for step in (1, 2, 4, 8):
        shifted = rolled.copy()
        shifted[step:] += rolled[:-step] << np.uint16(step)
        rolled = shifted
    return rolled


def chunk_edges(piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions at which chunks begin, the end last, and those at which words begin."""
    data, offsets = piece.data, piece.offsets
    word = np.flatnonzero(NOT_SPACE[data[1:]] & ~NOT_SPACE[data[:-1]]) + 1
    small = gear_hash(data)[word - 1] < (1 << 16) // CHUNK_WORDS
    own = word - offsets[np.searchsorted(offsets, word, side="right") - 1]
    return marked([offsets, word[small & (own >= GEAR_MEMORY)]], len(data)), word


def _chunks(piece: TextSlice) -> tuple[np.ndarray, ...]:
    """Row, start, length, digest and packed word counts (before, own, after) of each chunk."""
    edges, word = chunk_edges(piece)
    digest = split_words(TextSlice(0, piece.data, edges), np.ones(256, bool), fold_case=False).key.view(np.int64)
    row = np.searchsorted(piece.offsets, edges[:-1], side="right") - 1
    words = np.minimum(np.diff(np.searchsorted(word, edges)) + NOT_SPACE[piece.data[edges[:-1]]] * np.isin(edges[:-1], piece.offsets), 1023)
    same = np.append(row[1:] == row[:-1], False)
    after = np.where(same, np.append(words[1:], 0), 0)
    before = np.append(0, np.where(same, words, 0)[:-1])
    return row, edges[:-1] - piece.offsets[row], np.diff(edges), digest, words + (before << 10) + (after << 20)


def chunks(documents: DataFrame) -> DataFrame:
    """The chunks of all texts: doc_id, start, length (bytes), digest, packed word counts."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column("text")):
                if len(piece.data):
                    row, start, length, digest, words = _chunks(piece)
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": batch.column("doc_id").take(pa.array(row + piece.first)), "start": start.astype(np.int32),
                        "length": length.astype(np.int32), "digest": digest, "words": words.astype(np.int32)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.where("doc_id IS NOT NULL").select("doc_id", "text")
            .mapInArrow(cut, f"doc_id {kind}, start int, length int, digest bigint, words int"))


def _held_by_several(rows: DataFrame, key: str, shared: str = "false") -> DataFrame:
    """The rows whose key several doc_ids have, with the smallest of these as first_doc_id.

    ``shared``, a condition, holds for rows that stand for several doc_ids by themselves.

    The join is on the inverted key: the grouped table is then dealt out anew, and
    adaptive execution can split the rows of a common key over several tasks.
    """
    several = (rows.groupBy(key).agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"), F.max(F.expr(shared)).alias("shared"))
               .where("shared OR first_doc_id < last_doc_id").select(F.bitwise_not(key).alias("_inverted"), "first_doc_id"))
    return rows.join(several, F.bitwise_not(key) == F.col("_inverted")).drop("_inverted")


def _candidates(documents: DataFrame) -> DataFrame:
    """For each doc_id the byte ranges of neighbouring chunks that may lie in a repeated passage.

    Cuts near a passage's ends follow the text around it, so the chunks on either
    side count towards its length, and the words in GEAR_MEMORY bytes before them.
    """
    ordered = Window.partitionBy("doc_id").orderBy("start")
    reached = F.max(F.col("start") + F.col("length")).over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    part = lambda shift: F.shiftright("words", shift).bitwiseAND(1023)
    edge = lambda pick, shift: pick(F.struct("start", part(shift).alias("n")))["n"]
    return (_held_by_several(chunks(documents), "digest")
            .withColumn("gap", F.coalesce(reached < F.col("start"), F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("gap").over(ordered))
            .groupBy("doc_id", "stretch")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"),
                 (F.sum(part(0)) + edge(F.min, 10) + edge(F.max, 20)).alias("at_most"))
            .where(F.col("at_most") + GEAR_MEMORY // 2 > PASSAGE_WORDS)
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("ranges")))


def _run_starts(piece: TextSlice, word: np.ndarray, row: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Numbers of the words at which a run begins that lies in one of the ranges or the chunks beside it."""
    edges, _ = chunk_edges(piece)
    low, high = piece.offsets[row], piece.offsets[row + 1]
    begin = np.maximum(edges[np.maximum(np.searchsorted(edges, np.minimum(low + start, high)) - 1, 0)] - GEAR_MEMORY, low)
    stop = np.minimum(edges[np.minimum(np.searchsorted(edges, np.minimum(low + end, high)) + 1, len(edges) - 1)], high)
    first, last = np.searchsorted(word, begin), np.searchsorted(word, stop) - PASSAGE_WORDS
    some = last > first
    steps = np.bincount(first[some], minlength=len(word) + 1) - np.bincount(last[some], minlength=len(word) + 1)
    return np.flatnonzero(np.cumsum(steps))


#: Set in a text's mark if several doc_ids have it; the bits above tell apart the texts of one doc_id.
SHARED = 1 << 32


def text_owners(documents: DataFrame) -> DataFrame:
    """Each text once: version (its hash), doc_id (the smallest that has it) and mark.

    A text that several documents have is compared with others only once, so a
    group of copies costs as much as one document, whatever its size.
    """
    shared = F.when(F.col("doc_id") < F.col("last"), F.lit(SHARED)).otherwise(F.lit(0))
    return (documents.where("doc_id IS NOT NULL AND text IS NOT NULL").groupBy(F.xxhash64("text").alias("version"))
            .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last"))
            .select("version", "doc_id", (F.shiftleft("version", 33) + shared).alias("mark")))


def _runs(documents: DataFrame, owners: DataFrame) -> DataFrame:
    """All runs of 51 words in candidate ranges of each text: doc_id, place (the text's mark and the first word's number), key."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark, ranges = batch.column("mark").to_numpy(), batch.column("ranges")
            where, flat = ranges.offsets.to_numpy(), ranges.values
            begin, end = (flat.field(name).to_numpy().astype(np.int64) for name in ("start", "end"))
            for piece in slices(batch.column("text")):
                words = split_words(piece, fold_case=False)
                own = where[piece.first : piece.first + piece.rows + 1]
                row = np.repeat(np.arange(piece.rows), np.diff(own))
                at = _run_starts(piece, words.start, row, begin[own[0] : own[-1]], end[own[0] : own[-1]])
                rows = words.row[at]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(rows + piece.first)),
                    "place": mark[rows + piece.first] + at - np.searchsorted(words.row, rows),
                    "key": run_keys(words.key, RUN_WORDS)[at].view(np.int64)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    chosen = stored(_candidates(documents).join(owners, "doc_id"), "passage-candidates")
    return (documents.select("doc_id", "text", F.xxhash64("text").alias("version")).join(chosen, ["doc_id", "version"])
            .select("doc_id", "mark", "ranges", "text").mapInArrow(find, f"doc_id {kind}, place bigint, key bigint"))


def _passages(documents: DataFrame, owners: DataFrame, earlier: bool) -> DataFrame:
    """Overlapping runs of each text joined: version, passages (array of first and last word and first_doc_id).

    With ``earlier`` only runs count that an earlier document than the text's first owner holds.
    """
    place = F.col("place")
    runs = _held_by_several(_runs(documents, owners), "key", f"place & {SHARED} != 0")
    runs = runs.where("first_doc_id < doc_id") if earlier else runs
    word = place.bitwiseAND(F.lit(SHARED - 1))
    ordered = Window.partitionBy("doc_id", "mark").orderBy("word")
    apart = F.coalesce(F.col("word") - F.lag("word").over(ordered) >= RUN_WORDS, F.lit(True)).cast("int")
    found = (runs.select("doc_id", (place - word).alias("mark"), word.alias("word"), "first_doc_id")
             .withColumn("passage", F.sum(apart).over(ordered)).groupBy("doc_id", "mark", "passage")
             .agg(F.min("word").alias("first"), (F.max("word") + PASSAGE_WORDS).alias("last"), F.min("first_doc_id").alias("first_doc_id"))
             .groupBy("doc_id", "mark").agg(F.sort_array(F.collect_list(F.struct("first", "last", "first_doc_id"))).alias("passages")))
    return owners.join(found, ["doc_id", "mark"]).select("version", "passages")


def _byte_ranges(piece: TextSlice, own: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first and last byte of word ranges; ``own`` says where each row's ranges begin, the end last."""
    words = split_words(piece)
    row = np.repeat(np.arange(piece.rows), np.diff(own))
    base = np.searchsorted(words.row, row)
    return row, words.start[base + first] - piece.offsets[row], words.end[base + last] - piece.offsets[row]


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Passages of over 50 words that several documents (doc_id, text) hold, each place once.

    Returns doc_id, start and end (UTF-8 bytes), n_words, first_doc_id (the smallest
    doc_id that holds 51 words of it in a row) and removed (whether that is an earlier
    document, which keeps them).  Repeats within one doc_id, repeated rows among them,
    do not count; rows without a doc_id or text take no part.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages = batch.column("passages")
            where, flat = passages.offsets.to_numpy(), passages.values
            first, last = (flat.field(name).to_numpy().astype(np.int64) for name in ("first", "last"))
            for piece in slices(batch.column("text")):
                own = where[piece.first : piece.first + piece.rows + 1]
                inside = slice(own[0], own[-1])
                row, start, end = _byte_ranges(piece, own, first[inside], last[inside])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").take(pa.array(row + piece.first)), "start": start, "end": end,
                    "n_words": last[inside] - first[inside] + 1, "first_doc_id": flat.field("first_doc_id")[inside]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(_passages(documents, text_owners(documents), earlier=False), "repeated-passages")
    return (documents.where("doc_id IS NOT NULL").select("doc_id", "text", F.xxhash64("text").alias("version")).join(found, "version")
            .select("doc_id", "text", "passages")
            .mapInArrow(place, f"doc_id {kind}, start bigint, end bigint, n_words bigint, first_doc_id {kind}").distinct()
            .withColumn("removed", F.col("first_doc_id") < F.col("doc_id")))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Cut what an earlier document holds in the same run of 51 words out of every document.

    All columns and rows stay, except rows of which nothing but white space is left;
    such are later copies of a whole text of over 50 words.  Texts without repeats, null
    and empty ones and rows without a doc_id are returned unchanged.
    """
    names = documents.columns
    where = names.index("text")
    owners = text_owners(documents)
    found = stored(_passages(documents, owners, earlier=True), "earlier-passages")
    shared = F.col("mark").bitwiseAND(F.lit(SHARED)) != 0
    known = owners.join(found, "version", "left").where(shared | F.col("passages").isNotNull()).select(
        "version", F.col("doc_id").alias("owner"), F.transform("passages", lambda p: F.struct(p["first"], p["last"])).alias("passages"))
    # Columns are carried by number, so that their names meet no others.
    whole = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("document"))
    joined = (whole.withColumn("version", F.xxhash64("document.text")).join(known, "version", "left")
              .select(*[F.col("document").getField(c).alias(f"_{i}") for i, c in enumerate(names)], (F.col("document.doc_id") > F.col("owner")).alias("copied"), "passages"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, stays = batch.column(where), np.ones(batch.num_rows, bool)
            copied = batch.column(batch.num_columns - 2).fill_null(False).to_numpy(zero_copy_only=False)
            passages = batch.column(batch.num_columns - 1)
            changed = copied | (passages.is_valid().to_numpy(zero_copy_only=False))
            if changed.any():
                left = texts.to_pylist()
                for i in np.flatnonzero(changed):
                    data = left[i].encode()
                    piece = TextSlice(0, np.frombuffer(data, np.uint8), np.array([0, len(data)]))
                    if copied[i]:
                        stays[i] = len(split_words(piece).row) < RUN_WORDS
                        continue
                    first, last = (np.array([list(p.values())[k] for p in passages[i].as_py()], np.int64) for k in (0, 1))
                    _, start, end = _byte_ranges(piece, np.array([0, len(first)]), first, last)
                    kept, done = [], 0
                    for a, b in zip(start.tolist(), end.tolist()):
                        kept.append(data[done:a])
                        done = b
                        while done < len(data) and not NOT_SPACE[data[done]]:
                            done += 1
                    left[i] = b"".join([*kept, data[done:]]).decode()
                    stays[i] = bool(left[i].strip())
                texts = pa.array(left, texts.type)
            columns = batch.columns[:-2]
            columns[where] = texts
            yield pa.RecordBatch.from_arrays(columns, names=names).filter(pa.array(stays))

    return joined.mapInArrow(cut, documents.schema)
