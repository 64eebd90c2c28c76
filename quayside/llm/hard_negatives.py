"""Hard negatives for contrastive training, found by coordinate pruning.

Each task sorts its vectors by length into buckets and, within a bucket, lists
the unit vectors' entries in order for every coordinate.  An anchor that looks for
inner products above a bound needs a certain angle to a bucket's vectors at
least; each of its largest coordinates then allows only a range of values.  The
vectors that lie in all these ranges are compared exactly, and the best found so
far raise the bound for the buckets after.

Anchors go to all tasks in blocks of fixed size.  A first search over a part of
the rows gives every anchor a bound from below, so that the search over all rows
sends on few rows that others surpass; no row is left out by it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from quayside.llm.storage import stored
from quayside.llm.vectors import matrix

#: So many anchors are looked up in one pass over the rows.
ANCHORS_AT_ONCE = 20_000
#: Vectors in the largest bucket.
BUCKET_ROWS = 4096
#: A bucket's shortest vector has at least this share of its longest one's length.
LENGTH_RATIO = 0.9
#: Buckets are built from so many rows at once.
GATHERED_ROWS = 65_536
#: Coordinates of an anchor whose ranges are compared.
FOCUS = 4
#: One row in so many gives the first bound.
FIRST_SEARCH = 16

LOWEST = -(2**62)


class Bucket:
    """Vectors of similar length with an ordered list of their unit vectors' entries for each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = float(lengths[0])
        unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(unit, self.order.T, axis=0).T.copy()

    def candidates(self, unit: np.ndarray, length: float, focus: np.ndarray, least: float) -> np.ndarray | None:
        """Rows whose inner product with the anchor may reach ``least``; None for all rows."""
        reach = length * self.longest
        if least <= 0 or reach == 0:
            return None if least <= 0 else np.empty(0, np.int64)
        cosine = least / reach - 1e-9
        if cosine > 1:
            return np.empty(0, np.int64)
        # Two unit vectors with this angle differ by no more than it in their angle to any axis.
        angle, own = np.arccos(cosine), np.arccos(np.clip(unit[focus], -1, 1))
        low = np.cos(np.minimum(own + angle, np.pi)) - 1e-9
        high = np.cos(np.maximum(own - angle, 0)) + 1e-9
        inside = np.zeros(len(self.ids), np.uint8)
        for f, a, b in zip(focus, low, high):
            inside[self.order[f, np.searchsorted(self.values[f], a) : np.searchsorted(self.values[f], b, "right")]] += 1
        return np.flatnonzero(inside == len(focus))


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> Iterator[Bucket]:
    """Buckets by falling length."""
    lengths = np.sqrt((vectors**2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    ids, labels, vectors, lengths = ids[order], labels[order], vectors[order], lengths[order]
    first = 0
    while first < len(ids):
        last = int(np.searchsorted(-lengths, -LENGTH_RATIO * lengths[first], "right"))
        last = min(max(last, first + 1), first + BUCKET_ROWS)
        yield Bucket(ids[first:last], labels[first:last], vectors[first:last], lengths[first:last])
        first = last


class Search(NamedTuple):
    """Anchors and, for each, slots: the bounds between which it looks for its ``keep`` best rows."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    keep: int
    same_label: bool


def best_rows(search: Search, found: Iterator[Bucket]) -> tuple[np.ndarray, ...]:
    """Anchor number, slot, id and score of the best rows of each slot; of equal scores the smaller id is better."""
    low = search.low.copy()
    lengths = np.sqrt((search.vectors**2).sum(1))
    units = search.vectors / np.maximum(lengths, 1e-300)[:, None]
    focus = np.argsort(-np.abs(units), axis=1, kind="stable")[:, :FOCUS]
    best: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
    active = np.flatnonzero((low <= search.high).any(1))
    for bucket in found:
        for a in active:
            open_slots = np.flatnonzero(low[a] <= search.high[a])
            least = low[a][open_slots].min()
            rows = bucket.candidates(units[a], lengths[a], focus[a], float(least))
            if rows is not None and not len(rows):
                continue
            if rows is None or 2 * len(rows) > len(bucket.ids):
                scores, ids, labels = bucket.vectors @ search.vectors[a], bucket.ids, bucket.labels
            else:
                scores, ids, labels = bucket.vectors[rows] @ search.vectors[a], bucket.ids[rows], bucket.labels[rows]
            fits = (scores >= least) & ((labels == search.labels[a]) == search.same_label) & (ids != search.ids[a])
            if not fits.any():
                continue
            scores, ids = scores[fits].astype(np.int64), ids[fits]
            for slot in open_slots:
                own = (scores >= low[a, slot]) & (scores <= search.high[a, slot])
                if not own.any():
                    continue
                s, i = scores[own], ids[own]
                if (a, slot) in best:
                    s, i = np.append(best[a, slot][0], s), np.append(best[a, slot][1], i)
                order = np.lexsort((i, -s))[: search.keep]
                best[a, slot] = s[order], i[order]
                if len(order) == search.keep:
                    low[a, slot] = s[order[-1]]
    sizes = [len(s) for s, _ in best.values()]
    places = np.array(list(best), dtype=np.int64).reshape(-1, 2)
    join = lambda k: np.concatenate([b[k] for b in best.values()]) if best else np.empty(0, np.int64)
    return np.repeat(places[:, 0], sizes), np.repeat(places[:, 1], sizes), join(1), join(0)


def _searched(rows: DataFrame, search: Search) -> DataFrame:
    """The best rows of every slot among ``rows``: anchor, slot, id, score, rank from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(search)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = shared.value

        def gathered() -> Iterator[Bucket]:
            parts, count = [], 0
            for batch in batches:
                if batch.num_rows:
                    parts.append((batch.column(0).to_numpy(), batch.column(1).to_numpy(), matrix(batch.column(2), np.float64)))
                    count += batch.num_rows
                if count >= GATHERED_ROWS:
                    yield from buckets(*(np.concatenate(p) for p in zip(*parts)))
                    parts, count = [], 0
            if parts:
                yield from buckets(*(np.concatenate(p) for p in zip(*parts)))

        anchor, slot, ids, scores = best_rows(anchors, gathered())
        yield pa.RecordBatch.from_pydict({"anchor": anchor.astype(np.int32), "slot": slot.astype(np.int32), "id": ids, "score": scores})

    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(find, "anchor int, slot int, id bigint, score bigint")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= search.keep))


def _bounded(rows: DataFrame, search: Search) -> Search:
    """The search with bounds from below that a part of the rows already reaches."""
    part = rows.where(F.pmod(F.xxhash64("id"), F.lit(FIRST_SEARCH)) == 0)
    part = part.coalesce(max(1, rows.rdd.getNumPartitions() // FIRST_SEARCH))
    found = _searched(part, search).where(F.col("rank") == search.keep).select("anchor", "slot", "score").toPandas()
    low = search.low.copy()
    low[found["anchor"], found["slot"]] = found["score"]
    return search._replace(low=low)


def _mined(rows: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
           positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Hard negatives of one block of anchors, as a stored table."""
    spark = rows.sparkSession
    blank = np.full((len(ids), 1), LOWEST, np.int64)
    near = Search(ids, labels, vectors, blank, -blank, positives, True)
    found = _searched(rows, _bounded(rows, near)).select("anchor", "rank", "id", "score").toPandas()
    at = found["anchor"].to_numpy(), found["rank"].to_numpy() - 1
    score, partner = (np.zeros((len(ids), positives), np.int64) for _ in range(2))
    low, high = np.full(score.shape, 1, np.int64), np.zeros(score.shape, np.int64)
    score[at], partner[at] = found["score"], found["id"]
    # least * positive <= 100 * negative <= most * positive, in whole numbers.
    low[at], high[at] = -(-least * score[at] // 100), most * score[at] // 100
    far = Search(ids, labels, vectors, low, high, negatives, False)
    anchor, slot = np.nonzero(low <= high)
    pairs = spark.createDataFrame(pa.table({
        "anchor": anchor.astype(np.int32), "slot": slot.astype(np.int32), "anchor_id": ids[anchor],
        "positive_id": partner[anchor, slot], "positive_score": score[anchor, slot]}))
    return stored(_searched(rows, _bounded(rows, far)).join(F.broadcast(pairs), ["anchor", "slot"])
                  .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
                          F.col("score").alias("negative_score")), "hard-negatives")


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``rows`` and ``anchors`` have id, label and vector (whole numbers, all of one
    length, none null).  An anchor's positives are the ``positives`` rows of its label
    with the largest inner products; its negatives for one of them are the
    ``negatives`` best rows of other labels whose inner product is ``least`` to ``most``
    percent of the positive's.  A row with an anchor's own id is never its partner, and
    of equal scores the smaller id comes first.  Repeated rows count each, repeated
    anchors are answered each.  Without anchors or partners there are no rows.
    """
    spark = rows.sparkSession
    rows = stored(rows.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector"), "vectors")
    results, block = [], []
    answer = lambda: _mined(rows, np.array([r["id"] for r in block]), np.array([r["label"] for r in block]),
                            np.array([r["vector"] for r in block], dtype=np.float64), positives, negatives, least, most)
    for row in anchors.select(F.col("id").cast("bigint"), F.col("label").cast("bigint"), "vector").toLocalIterator():
        block.append(row)
        if len(block) == ANCHORS_AT_ONCE:
            results.append(answer())
            block = []
    if block:
        results.append(answer())
    nothing = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    return reduce(DataFrame.unionByName, results) if results else spark.createDataFrame([], nothing)
