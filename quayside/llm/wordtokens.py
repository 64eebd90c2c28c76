"""Token ids of many whole texts, from a BPE tokenizer file.

Texts are cut where the tokenizer starts a new word anyway.  Each distinct
word is tokenized once in a process, and its ids are then copied to all its
places.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.textscan import TextSlice, marked, split_words

#: So much text is tokenized at once.
SLICE_BYTES = 2 << 20
#: So many words go to the tokenizer in one call.
AT_ONCE = 64
#: The memory of words is begun anew at this size.
REMEMBERED_WORDS = 1_500_000

_ALPHANUMERIC = np.zeros(256, bool)
_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII punctuation that ends a word: not an apostrophe, which may belong to it, nor the bar of special tokens.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{}~"]] = True


def word_edges(piece: TextSlice) -> np.ndarray:
    """Where a slice may be cut without changing its tokens.

    These are the texts' beginnings and, after a letter, digit or other visible
    character, the place before a space or line feed; the place before punctuation
    that follows a letter or digit; and that between a single line feed and a word.
    After a character that may be white space or a mark beyond ASCII there is no cut.
    """
    data = piece.data
    before, lead, after = data[:-1], np.append(np.uint8(0), data[:-2]), data[1:]
    latin = (before >= 0x80) & (lead == 0xC3) & (before != 0x97) & (before != 0xB7)
    visible = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead < 0xE0))
    break_here = visible & ((after == 0x20) | (after == 0x0A))
    cut = break_here | ((_ALPHANUMERIC[before] | latin) & _MARK[after])
    cut[1:] |= break_here[:-1] & (before[1:] == 0x0A) & _ALPHANUMERIC[after[1:]]
    return marked([piece.offsets, np.flatnonzero(cut) + 1], len(data))


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... for each range in turn."""
    shift = np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes)
    return shift + np.arange(len(shift))


class WordTokenizer:
    """A tokenizer file with a memory of the words that it has met."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.size = np.empty(0, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.used = 0

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        """Add words by their ascending keys; ids are appended, so only keys and places move."""
        sizes = np.zeros(len(words), np.int64)
        first = self.used
        for at in range(0, len(words), AT_ONCE):
            found = self.tokenizer.encode(words[at : at + AT_ONCE], is_pretokenized=True, add_special_tokens=False)
            ids = found.ids
            if ids:
                if self.used + len(ids) > len(self.ids):
                    self.ids = np.append(self.ids, np.empty(len(self.ids) + len(ids), np.uint32))
                self.ids[self.used : self.used + len(ids)] = ids
                self.used += len(ids)
                counts = np.bincount(found.word_ids)
                sizes[at : at + len(counts)] = counts
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.first = np.insert(self.first, place, first + np.cumsum(sizes) - sizes)
        self.size = np.insert(self.size, place, sizes)

    def encode(self, piece: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a slice, and where each text's ids begin, the end last."""
        if not len(piece.data):
            return np.empty(0, np.uint32), np.zeros(piece.rows + 1, np.int64)
        edges = word_edges(piece)
        whole = TextSlice(0, piece.data, edges)
        keys = split_words(whole, np.ones(256, bool), fold_case=False).key
        distinct, example, place = np.unique(keys, return_index=True, return_inverse=True)
        if len(self.keys) + len(distinct) > REMEMBERED_WORDS:
            self._forget()
        at = np.searchsorted(self.keys, distinct)
        new = np.append(self.keys, np.uint64(0))[at] != distinct
        new |= at == len(self.keys)
        if new.any():
            data = piece.data.tobytes()
            begins, ends = edges[example[new]].tolist(), edges[example[new] + 1].tolist()
            self._learn(distinct[new], [data[a:b].decode("utf-8", "replace") for a, b in zip(begins, ends)])
            at = np.searchsorted(self.keys, distinct)
        word = at[place]
        sizes = self.size[word]
        ends = np.append(0, np.cumsum(sizes))
        return self.ids[ranges(self.first[word], sizes)], ends[np.searchsorted(edges, piece.offsets)]


_tokenizers: dict[str, WordTokenizer] = {}


def tokenizer(path: str) -> WordTokenizer:
    """The process's own tokenizer for a file; it keeps its memory of words from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]
