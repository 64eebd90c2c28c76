"""Tokenizing whole texts, and token files written and read back."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quayside.llm import token_files, wordtokens
from quayside.llm.textscan import slices


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_texts_get_the_ids_that_the_tokenizer_gives_them(name):
    """Word cuts must not change a token: random strings (made up) of the characters at which words may end."""
    pick = random.Random(5)
    texts = ["".join(pick.choices("ab é×'s\n ,.!<|>1́漢\t-_$", k=30)) for _ in range(3000)]
    texts += ["don't stop!! it's\n\nnew\nline \n x", "<|endoftext|> x<|endoftext|>y", None, "", " ", "\n", "\u0085a ​,b"]
    own, library, at = wordtokens.WordTokenizer(tokenizer_file(name)), Tokenizer.from_file(tokenizer_file(name)), 0
    for piece in slices(pa.array(texts, pa.string()), 5000):
        ids, first = own.encode(piece)
        for row in range(piece.rows):
            assert ids[first[row] : first[row + 1]].tolist() == library.encode(texts[at] or "", add_special_tokens=False).ids
            at += 1


@pytest.mark.parametrize("bits", [1, 8])
@pytest.mark.parametrize("count", [0, 1, 13, 4096])
def test_planes_give_back_their_ids(bits, count):
    ids = np.random.default_rng(count).integers(0, 1 << 32, count, dtype=np.uint32)
    planes = token_files.to_planes(ids, bits)
    assert len(planes) == 32 // bits
    assert token_files.from_planes(planes, count).tolist() == ids.tolist()


@pytest.mark.parametrize("bits", [1, 8])
def test_files_hold_every_document_in_order(spark, documents, odd_rows, fresh_dir, monkeypatch, bits):
    """Blocks far smaller than the longest text, so that one document fills many and others share one."""
    monkeypatch.setattr(token_files, "BLOCK_IDS", 100)
    folder = f"{fresh_dir}/ids"
    token_files.write_ids(documents.repartition(4), tokenizer_file("word_bpe_49k.json"), folder, end_id=2, bits=bits)
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    expected = [(-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in odd_rows]
    expected.sort(key=lambda d: d[0])
    found = sorted(token_files.read_ids(spark, folder).collect(), key=lambda r: r["start"])
    at = 0
    for row, (doc_id, ids) in zip(found, expected, strict=True):
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (None if doc_id < 0 else doc_id, at, len(ids))
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        at += len(ids)


def test_an_empty_table_gives_files_without_documents(spark, nothing, fresh_dir):
    token_files.write_ids(nothing, tokenizer_file("word_bpe_49k.json"), f"{fresh_dir}/ids", end_id=2)
    assert token_files.read_ids(spark, f"{fresh_dir}/ids").count() == 0
