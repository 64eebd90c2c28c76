"""Token ids in compressed files, by bit-plane shuffling.

Ids are cut into blocks of fixed size.  A block is transposed into planes -- the
first byte (or bit) of all its ids, then the second, and so on -- and each plane
is compressed with zstandard: high planes hold little but zeros.  Each block
carries its index entry: the position of its first id and the documents that lie
in it.  The files are written and read through Spark as Parquet, so they work on
any store, a lost executor's block files are written anew, and readers of the
index skip the ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.llm.textscan import slices
from quayside.llm.wordtokens import SLICE_BYTES, tokenizer
from quayside.session import delete_own_path, work_dir

#: Ids in a block.
BLOCK_IDS = 1 << 16
LEVEL = 3


def to_planes(ids: np.ndarray, bits: int = 8) -> list[bytes]:
    """The compressed planes of up to 2**32 different ids: 4 byte planes, or 32 bit planes."""
    import zstandard

    if bits not in (1, 8):
        raise ValueError("planes hold 1 or 8 bits of each id")
    rows = np.ascontiguousarray(ids, dtype="<u4").view(np.uint8).reshape(-1, 4)
    if bits == 1:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
    squeeze = zstandard.ZstdCompressor(level=LEVEL).compress
    return [squeeze(np.packbits(plane).tobytes() if bits == 1 else plane.tobytes()) for plane in rows.T]


def from_planes(planes: list[bytes], count: int) -> np.ndarray:
    """The ids of a block of ``count``; the number of planes tells their kind."""
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    rows = [np.frombuffer(unpack(p), np.uint8) for p in planes]
    if len(planes) == 32:
        rows = np.packbits(np.stack([np.unpackbits(p, count=count) for p in rows]), axis=0, bitorder="little")
    return np.ascontiguousarray(np.stack(list(rows)).T).view("<u4").ravel()


def id_width(tokenizer_path: str, end_id: int) -> int:
    """Bytes that each id of a tokenizer takes on its way to the files."""
    return 2 if max(tokenizer(tokenizer_path).tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4


def encoded(documents: DataFrame, tokenizer_path: str, end_id: int, width: int = 4) -> DataFrame:
    """Each document's ids with ``end_id`` after them: doc_id, ids (little-endian, ``width`` bytes each)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_path)
        for batch in batches:
            for piece in slices(batch.column("text"), SLICE_BYTES):
                ids, first = words.encode(piece)
                ids = np.insert(ids, first[1:], np.uint32(end_id)).astype(f"<u{width}", copy=False)
                ends = width * (first + np.arange(len(first)))
                packed = pa.Array.from_buffers(pa.large_binary(), piece.rows, [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(piece.first, piece.rows), packed.cast(pa.binary())],
                                                 names=["doc_id", "ids"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, ids binary")


def _block_schema(kind: str) -> str:
    return (f"part int, first bigint, ids int, planes array<binary>, documents array<struct<doc_id:{kind},start:bigint,tokens:bigint>>")


def write_ids(documents: DataFrame, tokenizer_path: str, folder: str, end_id: int, bits: int = 8) -> None:
    """Tokenize whole texts and write them to a new ``folder`` in ascending order of doc_id.

    A null or empty text is ``end_id`` alone.  Documents without a doc_id come first;
    of several with one doc_id, the order follows their ids and is the same in every run.
    """
    # Stored first: a range partitioning reads its input twice, and tokenizing is the dear part.
    width, waiting_room = id_width(tokenizer_path, end_id), work_dir(documents.sparkSession, "token-ids")
    encoded(documents, tokenizer_path, end_id, width).withColumn("tie", F.xxhash64("ids")).write.parquet(waiting_room)
    ready = documents.sparkSession.read.parquet(waiting_room)
    ordered = ready.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "ids")
    kind = documents.schema["doc_id"].dataType.simpleString()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        waiting, held, first, total, inside = [], 0, 0, 0, []

        def block(ids: np.ndarray) -> pa.RecordBatch:
            # Python lists are made of the index alone; its entries may reach over the block's ends.
            where = pa.array([[{"doc_id": d, "start": s, "tokens": n} for d, s, n in inside]], type=index)
            return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([len(ids)], pa.int32()),
                                               pa.array([to_planes(ids, bits)], pa.list_(pa.binary())), where],
                                              names=["part", "first", "ids", "planes", "documents"])

        index = None
        for batch in batches:
            index = index or pa.list_(pa.struct([("doc_id", batch.schema.field("doc_id").type), ("start", pa.int64()), ("tokens", pa.int64())]))
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                ids = np.frombuffer(own.as_buffer(), f"<u{width}")
                inside.append((doc_id, total, len(ids)))
                total += len(ids)
                waiting.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    joined = np.concatenate(waiting)
                    for at in range(0, held - BLOCK_IDS + 1, BLOCK_IDS):
                        yield block(joined[at : at + BLOCK_IDS])
                        first += BLOCK_IDS
                        inside = [inside[-1]] if inside[-1][1] + inside[-1][2] > first else []
                    held %= BLOCK_IDS
                    waiting = [joined[len(joined) - held :].copy()]
        if held:
            yield block(np.concatenate(waiting))

    ordered.mapInArrow(blocks, _block_schema(kind)).write.parquet(folder)
    delete_own_path(documents.sparkSession, waiting_room)


def read_ids(spark: SparkSession, folder: str, kind: str = "bigint") -> DataFrame:
    """All documents of a folder that ``write_ids`` wrote, whole: doc_id, start, n_tokens, ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian, 4
    bytes each.  ``kind`` is the type of doc_id.  A document that lies in several blocks
    is put together from its pieces; no others are moved.
    """
    blocks = spark.read.schema(_block_schema(kind)).parquet(folder)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part file, read from the index columns alone.
    bases = (blocks.groupBy("part").agg(F.sum("ids").alias("size"))
             .select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base")))

    def pieces(whole: bool) -> DataFrame:
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(batch.num_rows):
                    first, count = batch.column("first")[row].as_py(), batch.column("ids")[row].as_py()
                    entries = batch.column("documents")[row].values
                    start, tokens = (entries.field(n).to_numpy() for n in ("start", "tokens"))
                    inside = (start >= first) & (start + tokens <= first + count)
                    chosen = np.flatnonzero(inside == whole)
                    if not len(chosen):
                        continue
                    ids = from_planes(batch.column("planes")[row].as_py(), count).tobytes()
                    a = np.maximum(start[chosen], first)
                    b = np.minimum(start[chosen] + tokens[chosen], first + count)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(chosen), batch.column("part")[row].as_py(), np.int32)), entries.field("doc_id").take(pa.array(chosen)),
                         pa.array(start[chosen]), pa.array(tokens[chosen]), pa.array(a),
                         pa.array([ids[4 * i : 4 * j] for i, j in zip((a - first).tolist(), (b - first).tolist())], pa.binary())],
                        names=["part", "doc_id", "start", "n_tokens", "at", "ids"])

        return blocks.mapInArrow(read, f"part int, doc_id {kind}, start bigint, n_tokens bigint, at bigint, ids binary")

    joined = (pieces(False).groupBy("part", "start").agg(F.first("doc_id").alias("doc_id"), F.first("n_tokens").alias("n_tokens"),
                                                         F.sort_array(F.collect_list(F.struct("at", "ids"))).alias("pieces"))
              .select("part", "doc_id", "start", "n_tokens",
                      F.unhex(F.array_join(F.transform("pieces", lambda p: F.hex(p["ids"])), "")).alias("ids")))
    return (pieces(True).drop("at").unionByName(joined).join(F.broadcast(bases), "part")
            .select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids"))
