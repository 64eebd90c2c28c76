"""Rendezvous hashing of records over weighted shards.

Every shard draws a pseudo-random number from a record's key, and the shard
with the best draw takes the record.  A draw depends on the record and that
one shard alone, so a further shard only takes records into itself, and a
removed one gives up only its own.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from quayside.llm.storage import numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard that takes ``key``; shares follow the weights.

    A draw is -ln(u) / weight with u uniform in (0, 1); the smallest wins.  Ties
    go to the lower shard.  A null key hashes like any other value.
    """
    if not weights or not all(w > 0 and math.isfinite(w) for w in weights):
        raise ValueError("shard weights must be positive numbers")
    draws = []
    for shard, weight in enumerate(weights):
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return F.array_min(F.array(*draws))["shard"]


def assign_shards(documents: DataFrame, shards: int, weights: Sequence[float] | None = None,
                  grown_weight: float | None = None) -> DataFrame:
    """Deal ``documents`` (doc_id, text) into ``shards`` shards by doc_id.

    Returns doc_id, size (UTF-8 bytes plus 8), text_crc32, law, shard, slot
    (numbered from 0 within the shard) and grown_shard (the shard once there is
    one more).  A null text counts no bytes; rows that repeat a doc_id share its
    shard and get slots of their own; a null doc_id is a key like any other.
    """
    weights = list(weights or [1.0] * shards)
    if len(weights) != shards:
        raise ValueError("one weight for each shard is needed")
    text = F.coalesce(documents["text"], F.lit(""))
    key = documents["doc_id"]
    placed = documents.select(
        key.alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, grown_weight or weights[-1]]).alias("grown_shard"))
    return (numbered(placed, "shard", ["doc_id", "text_crc32", "size"], "slot")
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
