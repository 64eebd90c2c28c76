"""Packing of token sequences by power-of-two decomposition.

A document's tokens are cut into pieces whose lengths are powers of two, the
longest first.  Every piece is a sequence of its own, so none crosses
documents and none needs padding; sequences of one length form a bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.textscan import slices
from quayside.llm.wordtokens import SLICE_BYTES, tokenizer

END_OF_DOCUMENT = 0


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """Powers of two that sum to ``tokens``: ``longest`` as often as it fits, then each smaller one at most once."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer_path: str, longest: int = 1024, with_ids: bool = True) -> DataFrame:
    """Cut every document (doc_id, text) into sequences of at most ``longest`` tokens, a power of two.

    A document is its text's ids and one id 0 to end it; a null or empty text is
    that id alone.  Returns for each piece doc_id, start, length, ids_crc32,
    doc_tokens, sequence_id, offset (always 0: a piece fills its sequence), bucket
    (the length) and, with ``with_ids``, the ids.  Repeated rows are packed each by
    itself.
    """
    if longest & (longest - 1) or longest < 1:
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = tokenizer(tokenizer_path)
        for batch in batches:
            for piece in slices(batch.column("text"), SLICE_BYTES):
                ids, first = words.encode(piece)
                rows, starts, lengths, checks, totals, tokens = [], [], [], [], [], []
                for row in range(piece.rows):
                    own = np.append(ids[first[row] : first[row + 1]], np.uint32(END_OF_DOCUMENT)).astype("<u4")
                    at = 0
                    for length in piece_lengths(len(own), longest):
                        part = own[at : at + length]
                        rows.append(piece.first + row)
                        starts.append(at)
                        lengths.append(length)
                        checks.append(zlib.crc32(part.tobytes()))
                        totals.append(len(own))
                        if with_ids:
                            tokens.append(part)
                        at += length
                columns = {"doc_id": batch.column("doc_id").take(pa.array(rows)), "start": pa.array(starts, pa.int64()),
                           "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(checks, pa.int64()),
                           "doc_tokens": pa.array(totals, pa.int64())}
                if with_ids:
                    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(ends, np.concatenate(tokens).astype(np.int32))
                yield pa.RecordBatch.from_pydict(columns)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    pieces = documents.select("doc_id", "text").mapInArrow(cut, schema + (", ids array<int>" if with_ids else ""))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens",
                         F.monotonically_increasing_id().alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"),
                         F.col("length").alias("bucket"), *(["ids"] if with_ids else []))
