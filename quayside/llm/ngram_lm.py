"""Scoring texts with a bigram language model smoothed by deleted interpolation.

The model mixes the maximum-likelihood estimates of a word given the one
before it, of the word alone, and a uniform one.  The mixture depends on how
often the preceding word was seen; its weights are learned by expectation
maximisation on documents that are deleted from the counts for that purpose.

Counting is spread over the corpus twice.  Texts are encoded in blocks, each
with its own list of words.  Every block asks for the counts of its distinct
words and word pairs, the requests meet by range of their hashed keys, and the
sums go back to the blocks that asked.  So a frequent word costs no more than
one request for each block, and no task or table holds the whole model.
Deleted documents have blocks of their own, so learning the mixture reads only those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from quayside.llm.storage import stored
from quayside.llm.textscan import TextSlice, mix, row_bounds, slices, split_words, text_key

BLOCK_BYTES = 5 << 20
#: Added to every word's count by the unigram baseline.
BASE_COUNT = 0.1

_END = np.uint64(text_key("</s>")) ^ np.uint64(1)
_START = np.uint64(text_key("<s>")) ^ np.uint64(1)
_CONTEXT_LEVELS = 24
#: The mixture is learned from ratios of estimates, rounded to this many steps for each factor e.
_STEPS = 5
_HELD_OUT, _DELETED, _LEARNED = 0, 1, 2

_BLOCK = "block bigint, deleted boolean, doc_ids array<{}>, roles binary, bounds binary, tokens binary, words binary"
_FACTS = ("distinct", "running", "kept_distinct", "kept_running")


_codec = pa.Codec("zstd", compression_level=1)


def _pack(values: np.ndarray) -> bytes:
    """Numbers byte by byte, the lowest of each first, compressed: small ones leave long runs of zeros."""
    data = values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(data).to_bytes(8, "little") + _codec.compress(data, asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    plain = _codec.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _planes(counts: np.ndarray) -> bytes:
    return _pack(counts.astype(np.uint32))


def _from_planes(data: bytes) -> np.ndarray:
    return _unpack(data, np.uint32).astype(np.int64)


def _pack_sorted(keys: np.ndarray) -> bytes:
    """Ascending keys by their steps, which are shorter."""
    return _pack(np.diff(keys, prepend=keys.dtype.type(0)))


def _unpack_sorted(data: bytes, kind: type) -> np.ndarray:
    return np.cumsum(_unpack(data, kind), dtype=kind)


def encode(documents: DataFrame, role: Column) -> DataFrame:
    """Texts as blocks of word numbers, every document closed by an end token."""
    def block(rows: pa.RecordBatch, piece: TextSlice, deleted: bool) -> pa.RecordBatch:
        found = split_words(piece)
        ends = row_bounds(found.row, piece.rows)[1:]
        words, tokens = np.unique(np.insert(found.key, ends, _END), return_inverse=True)
        return pa.RecordBatch.from_arrays([
            pa.array([deleted]), pa.ListArray.from_arrays(pa.array([0, piece.rows], pa.int32()), rows.column("doc_id")),
            pa.array([rows.column("role").to_numpy().astype(np.uint8).tobytes()], pa.binary()),
            pa.array([np.append(0, ends + np.arange(1, piece.rows + 1)).astype(np.int64).tobytes()], pa.binary()),
            pa.array([_planes(tokens)], pa.binary()), pa.array([_pack_sorted(words)], pa.binary())],
            names=["deleted", "doc_ids", "roles", "bounds", "tokens", "words"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for deleted in (False, True):
                rows = batch.filter(pa.array((batch.column("role").to_numpy() == _DELETED) == deleted))
                for piece in slices(rows.column("text"), BLOCK_BYTES):
                    yield block(rows.slice(piece.first, piece.rows), piece, deleted)

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = _BLOCK.format(kind)
    encoded = documents.select("doc_id", "text", role.cast("int").alias("role")).mapInArrow(blocks, schema.partition(", ")[2])
    return stored(encoded.select(F.monotonically_increasing_id().alias("block"), "*"), "token-blocks")


class _Block:
    """One encoded block: tokens, the role of each, and the keys of words and of word pairs."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.bounds = np.frombuffer(row["bounds"], np.int64)
        self.tokens = _from_planes(row["tokens"])
        self.words = _unpack_sorted(row["words"], np.uint64)
        self.roles = np.frombuffer(row["roles"], np.uint8)
        self.role = np.repeat(self.roles, np.diff(self.bounds))
        key = self.words[self.tokens]
        before = np.append(_START, key[:-1])
        before[self.bounds[:-1]] = _START
        self.pairs, self.pair = np.unique(mix(before * np.uint64(3) ^ mix(key)), return_inverse=True)

    def counts(self, of: np.ndarray, size: int, *roles: int) -> np.ndarray:
        return np.bincount(of[np.isin(self.role, roles)], minlength=size)


def _edges(keys: np.ndarray, ranges: int) -> np.ndarray:
    inner = (np.arange(1, ranges) * (2.0**64 / ranges)).astype(np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, inner), [len(keys)]])


def _requests(blocks: DataFrame, ranges: int) -> DataFrame:
    # Words keep all 64 bits of their keys, pairs the 32 bits below those that name their range.
    shift = np.uint64(max(0, 32 - ranges.bit_length() + 1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = _Block(row)
                for order, keys, of in ((1, block.words, block.tokens), (2, block.pairs, block.pair)):
                    learned = block.counts(of, len(keys), _DELETED, _LEARNED)
                    deleted = block.counts(of, len(keys), _DELETED)
                    edges = _edges(keys, ranges)
                    short = keys if order == 1 else (keys >> shift).astype(np.uint32)
                    cells = [(i, slice(a, b)) for i, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                    yield pa.RecordBatch.from_pydict({
                        "place": pa.array([order * ranges + i for i, _ in cells], pa.int64()),
                        "block": pa.array([row["block"]] * len(cells), pa.int64()),
                        "keys": pa.array([_pack_sorted(short[c]) for _, c in cells], pa.binary()),
                        "learned": pa.array([_planes(learned[c]) for _, c in cells], pa.binary()),
                        "deleted": pa.array([_planes(deleted[c]) for _, c in cells], pa.binary())})

    return blocks.mapInArrow(ask, "place bigint, block bigint, keys binary, learned binary, deleted binary")


def _answers(requests: DataFrame, ranges: int) -> DataFrame:
    """Sums over all blocks for every request; for each range of words also its distinct and running words."""
    def answer(table: pa.Table) -> pa.Table:
        place = table.column("place")[0].as_py()
        parts = [_unpack_sorted(k, np.uint64 if place < 2 * ranges else np.uint32) for k in table.column("keys").to_pylist()]
        keys, at = np.unique(np.concatenate(parts), return_inverse=True)
        sums = [np.bincount(at, np.concatenate([_from_planes(c) for c in table.column(name).to_pylist()]), len(keys)).astype(np.int64)
                for name in ("learned", "deleted")]
        ends = np.cumsum([len(p) for p in parts])[:-1]
        back = [[_planes(s) for s in np.split(total[at], ends)] for total in sums]
        blank = [0] * (len(parts) - 1)
        word = place < 2 * ranges
        kept = sums[0] - sums[1]
        facts = {"distinct": int((sums[0] > 0).sum()), "running": int(sums[0].sum()),
                 "kept_distinct": int((kept > 0).sum()), "kept_running": int(kept.sum())}
        return pa.table({"place": table.column("place"), "block": table.column("block"),
                         "learned": pa.array(back[0], pa.binary()), "deleted": pa.array(back[1], pa.binary()),
                         **{name: pa.array([n * word, *blank], pa.int64()) for name, n in facts.items()}})

    return requests.groupBy("place").applyInArrow(
        answer, "place bigint, block bigint, learned binary, deleted binary, " + ", ".join(f"{f} bigint" for f in _FACTS))


def count_blocks(blocks: DataFrame) -> DataFrame:
    """The corpus counts of the distinct words and pairs of each block, by range, and parts of the corpus totals."""
    ranges = max(1, blocks.count())
    return stored(_answers(_requests(blocks, ranges), ranges), "block-counts")


class _Counts:
    """Counts of every token of a block, its pair and the word before it."""

    def __init__(self, block: _Block, answers: pa.Table, without_deleted: bool) -> None:
        rows = sorted(answers.to_pylist(), key=lambda r: r["place"])
        counts = np.concatenate([_from_planes(r["learned"]) - (_from_planes(r["deleted"]) if without_deleted else 0) for r in rows])
        # The ranges of words come before those of pairs.
        found = np.split(counts, [len(block.words)])
        self.word = found[0][block.tokens]
        self.pair = found[1][block.pair]
        self.before = np.append(0, self.word[:-1])
        # Each document begins once and ends once.
        self.before[block.bounds[:-1]] = found[0][np.searchsorted(block.words, _END)]
        self.level = np.minimum(np.ceil(np.log2(self.before + 1)), _CONTEXT_LEVELS - 1).astype(np.int64)

    def estimates(self, running: int) -> tuple[np.ndarray, np.ndarray]:
        return self.pair / np.maximum(self.before, 1), self.word / max(1, running)


def _with_counts(blocks: DataFrame, counts: DataFrame, of: Callable[[_Block, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply a function to each block and the counts that it asked for."""
    empty = blocks.sparkSession.createDataFrame([], schema).toArrow()

    def apply(block: pa.Table, answers: pa.Table) -> pa.Table:
        return of(_Block(block.to_pylist()[0]), answers).cast(empty.schema) if block.num_rows else empty

    return (blocks.groupBy("block").cogroup(counts.select("block", "place", "learned", "deleted").groupBy("block"))
            .applyInArrow(apply, schema))


def learn_mixture(events: list[tuple[int, int, int, int]], rounds: int = 60) -> np.ndarray:
    """Weights of the pair, word and uniform estimates for each level of context frequency.

    ``events`` are (level, pair ratio, word ratio, count): rounded logarithms of
    the estimates over the uniform one, -1 for an estimate of zero.
    """
    weights = np.full((_CONTEXT_LEVELS, 3), 1 / 3)
    weights[0] = 0, 0.5, 0.5
    if not events:
        return weights
    level, pair, word, count = np.array(events, dtype=np.int64).T
    ratio = lambda r: np.where(r < 0, 0, np.exp((r - 0.5 * (r > 0)) / _STEPS - 5))
    estimates = np.stack([ratio(pair), ratio(word), np.ones(len(level))], axis=1)
    for _ in range(rounds):
        share = weights[level] * estimates
        share *= (count / share.sum(axis=1))[:, None]
        total = np.full((_CONTEXT_LEVELS, 3), 1 / 3)
        np.add.at(total, level, share)
        total[0, 0] = 0
        weights = total / total.sum(axis=1, keepdims=True)
    return weights


def score_documents(documents: DataFrame) -> DataFrame:
    """Score all whole texts of ``documents`` (doc_id, text) with a model of the same corpus.

    Documents whose crc32(doc_id) is a multiple of 10 are held out of everything
    learned; those with remainder 1 are deleted from the counts while the mixture is
    learned.  Words are runs between ASCII white space, A-Z folded, and an end token
    closes each text, so a null or empty text is that token alone.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by smoothed word counts) and score (by the model).
    A row without a doc_id counts as training text.  Word pairs are counted by hashed
    keys of 32 bits and more, single words by 64.
    """
    remainder = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(10))
    role = F.when(remainder == 0, _HELD_OUT).when(remainder == 1, _DELETED).otherwise(_LEARNED)
    kind = documents.schema["doc_id"].dataType.simpleString()
    blocks = encode(documents, role)
    counts = count_blocks(blocks)
    distinct, running, kept_distinct, kept_running = counts.agg(*[F.coalesce(F.sum(f), F.lit(0)) for f in _FACTS]).first()

    def observe(block: _Block, answers: pa.Table) -> pa.Table:
        seen = _Counts(block, answers, without_deleted=True)
        steps = []
        for estimate in seen.estimates(kept_running):
            ratio = np.log(np.maximum(estimate * (kept_distinct + 1), 1e-300))
            steps.append(np.where(estimate > 0, np.clip(np.ceil((ratio + 5) * _STEPS), 0, 250), -1).astype(np.int64))
        cell = (seen.level * 256 + steps[0] + 1) * 256 + steps[1] + 1
        cell, n = np.unique(cell, return_counts=True)
        return pa.table({"level": cell >> 16, "pair": (cell >> 8 & 255) - 1, "word": (cell & 255) - 1, "n": n})

    events = (_with_counts(blocks.where("deleted"), counts, observe, "level bigint, pair bigint, word bigint, n bigint")
              .groupBy("level", "pair", "word").agg(F.sum("n").alias("n")).collect())
    weights = learn_mixture([tuple(e) for e in events])

    def score(block: _Block, answers: pa.Table) -> pa.Table:
        seen = _Counts(block, answers, without_deleted=False)
        pair, word = seen.estimates(running)
        mixed = weights[seen.level]
        chance = mixed[:, 0] * pair + mixed[:, 1] * word + mixed[:, 2] / (distinct + 1)
        base = np.log10((seen.word + BASE_COUNT) / (running + BASE_COUNT * (distinct + 1)))
        total = lambda values: np.add.reduceat(values, block.bounds[:-1])
        return pa.table({
            "doc_id": pa.array(block.doc_ids), "held_out": block.roles == _HELD_OUT,
            "n_tokens": np.diff(block.bounds), "n_known": total((seen.word > 0).astype(np.int64)),
            "train_tokens": np.full(len(block.roles), running, np.int64), "base_score": total(base), "score": total(np.log10(chance))})

    return _with_counts(blocks, counts, score, f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, "
                                               "train_tokens bigint, base_score double, score double")
