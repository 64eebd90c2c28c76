"""Exact similarity join of word-shingle sets, by set-relation skipping.

Index level: a set's shingles, in one global order, are cut by position into
blocks, one more than the shingles by which two similar sets can differ.  Two
similar sets therefore agree on a whole block, and the index lists sets by
block: everything that differs in a block is skipped without a look.

Answer level: sets that may belong together meet in one task.  The overlaps of
one set with all others are counted from the lists of its shingles; for a set
highly similar to it they are derived from those, by the few shingles in which
the two differ.

Equal sets are joined as one.  Lists too long for a task are cut into slices
that meet pairwise, and what leaves a task are links that span each group,
never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from quayside.llm.components import connected_components, local_roots
from quayside.llm.storage import stored
from quayside.llm.textscan import TextSlice, distinct, mix, row_bounds, run_keys, slices, split_words

#: Sizes within a class differ by less than this factor.
CLASS_RATIO = 1.3
SKETCH_BITS = 1024
#: Sketches of the sets in groups too large for a task: short ones can't tell large sets apart.
LONG_SKETCH_BITS = 16384
#: Sets of one list, and shingles of one group, that meet in one task.
LIST_SLICE = 2048
GROUP_SHINGLES = 2_000_000


def shingle_sets(piece: TextSlice, words: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each row as sorted keys; a shorter text is one shingle, one without words none."""
    found = split_words(piece)
    runs = run_keys(found.key, words)
    bounds = row_bounds(found.row, piece.rows).tolist()
    for a, b in zip(bounds, bounds[1:]):
        if b - a >= words:
            yield distinct(runs[a : b - words + 1])
        elif b > a:
            yield run_keys(found.key[a:b], b - a) ^ np.uint64(b - a)
        else:
            yield runs[:0]


class SizeClasses:
    """Block counts by set size, for a similarity of ``percent`` / 100 or more."""

    def __init__(self, percent: int) -> None:
        self.percent = percent
        self.bounds = [1]
        self.blocks: list[tuple[int, int]] = []

    def _reach(self, size: int) -> None:
        while self.bounds[-1] <= size:
            low = self.bounds[-1]
            high = max(low + 1, int(low * max(CLASS_RATIO, 1.01 * 100 / self.percent)) + 1)
            differ = 2 * (high - 1) * (100 - self.percent) // (100 + self.percent)
            spare = 0
            for _ in range(4):  # blocks that chance leaves empty tell nothing, so there are a few more
                count = differ + 1 + spare
                empty = count * math.exp(-low * self.percent / 100 / count)
                spare = math.ceil(empty + 2 * math.sqrt(empty) - 0.5) if differ > 3 else 0
            self.blocks.append((differ, differ + 1 + spare))
            self.bounds.append(high)

    def of(self, size: int) -> list[int]:
        """The classes in which a set of this size looks for partners: its own and that of larger partners."""
        largest = size * 100 // self.percent
        self._reach(largest)
        own = int(np.searchsorted(self.bounds, size, side="right")) - 1
        return [own] if largest < self.bounds[own + 1] else [own, own + 1]

    def keys(self, shingles: np.ndarray, sums: np.ndarray, number: int) -> np.ndarray:
        """Keys of the set's blocks in one class.

        A set with more empty blocks than the class has to spare is also listed by
        its first shingles, of which any similar set shares one.
        """
        differ, count = self.blocks[number]
        if not differ:
            return shingles[:0]
        edges = np.searchsorted(shingles, (np.arange(1, count) * (2.0**64 / count)).astype(np.uint64))
        edges = np.concatenate([[0], edges, [len(shingles)]])
        full = np.flatnonzero(np.diff(edges))
        tag = np.uint64(number << 32)
        found = mix((sums[edges[full + 1]] - sums[edges[full]]) ^ mix(full.astype(np.uint64) + tag))
        if count - len(full) >= count - differ:
            first = len(shingles) - -(-len(shingles) * self.percent // 100) + 1
            found = np.append(found, mix(shingles[:first] ^ mix(np.array([tag + np.uint64(1 << 31)]))))
        return found


def _describe(documents: DataFrame, words: int, bits: int = SKETCH_BITS) -> DataFrame:
    """Size, digest and sketch of each row's set."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch.column("text")):
                sizes, digests, sketches = [], [], []
                for shingles in shingle_sets(piece, words):
                    mixed = mix(shingles)
                    sizes.append(len(shingles))
                    digests.append((mixed.sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(mixed), initial=np.uint64(0))))
                    parity = np.bincount((mixed & np.uint64(bits - 1)).astype(np.intp), minlength=bits) & 1
                    sketches.append(np.packbits(parity.astype(bool)).tobytes())
                digest = np.array(digests, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(piece.first, piece.rows), "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": digest[:, 0], "check": digest[:, 1], "sketch": pa.array(sketches, pa.binary())})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {kind}, n_shingles bigint, digest bigint, check bigint, sketch binary")


def _blocks(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Digest and block keys of each row's set.

    The keys take about as much room as the texts, so they are made where they are
    shuffled and not stored with the sets.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(percent)
        for batch in batches:
            for piece in slices(batch.column("text")):
                digests, blocks = [], []
                for shingles in shingle_sets(piece, words):
                    sums = np.append(np.uint64(0), np.cumsum(mix(shingles), dtype=np.uint64))
                    digests.append(sums[-1])
                    listed = [classes.keys(shingles, sums, c) for c in classes.of(len(shingles))] if len(shingles) else []
                    blocks.append(np.concatenate([*listed, shingles[:0]]))
                ends = np.append(0, np.cumsum([len(b) for b in blocks])).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(piece.first, piece.rows),
                    "digest": np.array(digests, dtype=np.uint64).view(np.int64),
                    "blocks": pa.ListArray.from_arrays(ends, np.concatenate(blocks).view(np.int64))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, digest bigint, blocks array<bigint>")


def _by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no cell is cut in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        cell = batch.column("cell").to_numpy()
        last = int(np.searchsorted(cell, cell[-1]))
        if last or held and held[-1].column("cell")[0].as_py() != cell[0]:
            if last or held:
                ready = [*held, batch.slice(0, last)]
                yield pa.Table.from_batches(ready)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _spanning(ids: pa.Array, a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Links that hold together what a-b links, one for each node but the first of a group."""
    used, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    root = local_roots(len(used), at[: len(a)], at[len(a) :])
    tied = np.flatnonzero(root != np.arange(len(used)))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(used[tied])), ids.take(pa.array(used[root[tied]]))], names=["a", "b"])


def _sliced(rows: DataFrame, key: str, slices_of: str, node: str) -> DataFrame:
    """Give each row its cells: one, or where a key has several slices one with each of them."""
    own = F.pmod(F.xxhash64(node), F.col(slices_of)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col(slices_of).cast("int") - 1))
    return (rows.withColumn("_own", own).withColumn("_other", other)
            .withColumn("cell", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other"))).drop("_own", "_other"))


def _neighbours(sets: DataFrame, blocks: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a block and may be similar by size and sketch."""
    own = blocks.join(sets.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi")
    # Dealt by block once: both sides of the join below read the same exchange.  The join would
    # add the filter to one side only, and then the two would differ.
    listed = (own.select(F.col("doc_id").alias("node"), F.explode("blocks").alias("block"))
              .where("block IS NOT NULL").repartition("block"))
    # Near copies agree on many blocks.  Lists with the same members tell the same, so one of them is enough.
    # Members are compared by two digests; the sum also tells apart lists in which a repeated row cancels out.
    lists = (listed.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"),
                                         F.sum(F.shiftright(F.xxhash64("node", F.lit(1)), 32)).alias("check"))
             .where("n > 1").groupBy("n", "members", "check").agg(F.min("block").alias("_block"))
             .select("_block", F.ceil(F.col("n") / LIST_SLICE).alias("parts")))
    members = listed.join(lists, F.col("block") == F.col("_block")).select("node", "block", "parts")
    cells = _sliced(members, "block", "parts", "node").select("node", "cell")
    return _close_pairs(cells, sets, percent)


def _close_pairs(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of one cell that may be similar by size and sketch."""
    described = cells.join(sets.select(F.col("doc_id"), "n_shingles", "sketch"), F.col("node") == F.col("doc_id")).drop("node")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_cell(batches):
            cell, size = table.column("cell").to_numpy(), table.column("n_shingles").to_numpy()
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(len(cell), -1)
            left, right, one, apart = [], [], np.arange(len(cell)), 0
            while len(one):
                apart += 1
                one = one[one + apart < len(cell)]
                two = one + apart
                # In a cell sizes ascend: once a partner is too large, all further ones are.
                near = (cell[one] == cell[two]) & (size[one] * 100 >= size[two] * percent)
                one, two = one[near], two[near]
                differ = np.bitwise_count(sketch[one] ^ sketch[two]).sum(axis=1, dtype=np.int64)
                close = differ * (100 + percent) <= (size[one] + size[two]) * (100 - percent)
                left.append(one[close])
                right.append(two[close])
            if any(map(len, left)):
                yield _spanning(table.column("doc_id").combine_chunks(), np.concatenate(left), np.concatenate(right))

    kind = sets.schema["doc_id"].dataType.simpleString()
    return described.repartition("cell").sortWithinPartitions("cell", "n_shingles", "doc_id").mapInArrow(compare, f"a {kind}, b {kind}")


def _narrowed(documents: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Part the groups that are too large for a task by longer sketches.

    Short sketches take any two large sets for similar, and one shared phrase then
    chains them to groups that hold a share of all texts.  A document left without
    a partner is in no group.
    """
    sized = groups.join(sets.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id"))
    crowded = (sized.groupBy(F.col("component").alias("_group")).agg(F.sum("n_shingles").alias("total"), F.count(F.lit(1)).alias("n"))
               .where(F.col("total") > GROUP_SHINGLES).select("_group", F.ceil(F.col("n") / LIST_SLICE).alias("parts")))
    crowd = stored(groups.join(crowded, F.col("component") == F.col("_group")).select("node", "component", "parts"), "crowded-groups")
    if crowd.isEmpty():
        return groups
    texts = documents.join(crowd.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    long = _describe(texts, words, LONG_SKETCH_BITS).join(sets.select("doc_id", "digest"), ["doc_id", "digest"], "left_semi")
    cells = _sliced(crowd, "component", "parts", "node").select("node", "cell")
    parted = connected_components(_close_pairs(cells, stored(long.dropDuplicates(["doc_id"]), "long-sketches"), percent))
    return groups.join(crowd.select("node"), "node", "left_anti").unionByName(parted)


def similar_pairs(sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the sets of a group that hold together all that are similar.

    Overlaps are counted through lists of sets by shingle.  A set linked to one
    already answered gets its overlaps from that answer, by the shingles in which
    the two differ.
    """
    size = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    term = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(term, kind="stable")
    lists, first = owner[order], np.append(0, np.cumsum(np.bincount(term)))
    own = np.split(term, np.cumsum(size)[:-1])

    def overlaps(terms: np.ndarray) -> np.ndarray:
        many = first[terms + 1] - first[terms]
        at = np.repeat(first[terms] - np.append(0, np.cumsum(many)[:-1]), many) + np.arange(many.sum())
        return np.bincount(lists[at], minlength=len(sets))

    left, right = [], []
    waiting, answered = np.ones(len(sets), bool), []
    for start in range(len(sets)):
        if not waiting[start]:
            continue
        waiting[start] = False
        answered = [(start, overlaps(own[start]))]
        while answered:
            one, shared = answered.pop()
            similar = np.flatnonzero(waiting & (shared * (100 + percent) >= percent * (size[one] + size)))
            waiting[similar] = False
            left.append(np.full(len(similar), one))
            right.append(similar)
            for two in similar:
                more, fewer = np.setdiff1d(own[two], own[one], True), np.setdiff1d(own[one], own[two], True)
                answered.append((two, shared + overlaps(more) - overlaps(fewer)))
    return np.concatenate(left), np.concatenate(right)


def _links(documents: DataFrame, sets: DataFrame, groups: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links within each group of possibly similar documents."""
    sized = groups.join(sets.select("doc_id", "n_shingles"), F.col("node") == F.col("doc_id")).drop("doc_id")
    parts = (sized.groupBy(F.col("component").alias("_group"))
             .agg(F.ceil(F.sum("n_shingles") / GROUP_SHINGLES).alias("parts")))
    cells = _sliced(sized.join(parts, F.col("component") == F.col("_group")), "component", "parts", "node").select("node", "cell")
    texts = cells.join(documents.select("doc_id", "text"), F.col("node") == F.col("doc_id")).drop("node")

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _by_cell(batches):
            cell = table.column("cell").to_numpy()
            sets = [s for piece in slices(table.column("text")) for s in shingle_sets(piece, words)]
            edges = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
            found = [(a, similar_pairs(sets[a:b], percent)) for a, b in zip(edges, edges[1:]) if b - a > 1]
            if found:
                yield _spanning(table.column("doc_id").combine_chunks(), np.concatenate([a + x for a, (x, _) in found]),
                                np.concatenate([a + y for a, (_, y) in found]))

    kind = sets.schema["doc_id"].dataType.simpleString()
    return texts.repartition("cell").sortWithinPartitions("cell", "doc_id").mapInArrow(verify, f"a {kind}, b {kind}")


def similarity_components(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group ``documents`` (doc_id, text) that links of similar shingle sets connect.

    Two documents link when the sets of their ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more.  Returns for each row doc_id, n_shingles
    and component_id, the smallest doc_id reachable.  A text without words has no
    shingles and is a component of its own, as is a row without a doc_id, whose
    component_id is null.  Repeated rows share their component.
    """
    sets = stored(_describe(documents, words), "shingle-sets")
    known = sets.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = stored(known.groupBy("digest", "check").agg(F.min("doc_id").alias("first_id")), "set-classes")
    first = known.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    unequal = stored(first.dropDuplicates(["doc_id"]), "unequal-sets")
    groups = connected_components(_neighbours(unequal, _blocks(documents, words, percent), percent))
    groups = _narrowed(documents, unequal, groups, words, percent)
    linked = connected_components(_links(documents, unequal, groups, words, percent))
    member = (classes.join(linked, F.col("first_id") == F.col("node"), "left")
              .select(F.col("digest").alias("_digest"), F.col("check").alias("_check"), F.coalesce("component", "first_id").alias("component")))
    same = (F.col("digest") == F.col("_digest")) & (F.col("check") == F.col("_check")) & (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return (sets.select("doc_id", "n_shingles", "digest", "check").join(member, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep of every group of near-duplicates the document with the smallest doc_id, with all its columns.

    Rows without a doc_id stay; of rows that repeat a doc_id one stays.
    """
    kept = (similarity_components(documents, words, percent).where("doc_id = component_id")
            .select(F.col("doc_id").alias("_doc_id")).distinct())
    one = documents.join(kept, documents["doc_id"] == kept["_doc_id"], "left_semi").dropDuplicates(["doc_id"])
    return one.union(documents.where("doc_id IS NULL"))
