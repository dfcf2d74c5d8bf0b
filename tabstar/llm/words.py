"""Token ids of whole texts by a word-level BPE file of the ``tokenizers`` library.

The library's own call spends most of its time on words it has not met yet. Here each distinct word
is encoded once per worker, and all new words of a batch merge side by side in numpy. Words outside
the Latin range, and very long ones, go through the library itself. Ids equal the library's.
"""

from __future__ import annotations

import json
from bisect import bisect_right

import numpy as np
import regex
from tokenizers import Tokenizer

SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
LATIN_END = "ɐ"
LONGEST = 32
SIDE_BY_SIDE = 16_384
MOST_WORDS = 1_000_000
NO_RANK = np.iinfo(np.int32).max


class WordEncoder:
    """Encodes texts word by word and remembers up to MOST_WORDS of them."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        vocab = model["vocab"]
        # Byte-level files write printable bytes as themselves and the others as letters from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        other = iter(range(256, 512))
        letters = [chr(b if b in printable else next(other)) for b in range(256)]
        self.inner = np.array([vocab[c] for c in letters], np.int32)
        self.last = np.array([vocab[c + model["end_of_word_suffix"]] for c in letters], np.int32)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (right >= 0), self.ranks[at], NO_RANK)

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of words of at most LONGEST bytes: every pass merges the best pair of each word."""
        size = np.array([len(w) for w in words])
        wide = int(size.max())
        flat = np.frombuffer(b"".join(w.ljust(wide, b"\0") for w in words), np.uint8).reshape(len(words), wide)
        column = np.arange(wide)
        ids = np.where(column < size[:, None] - 1, self.inner[flat], np.where(column < size[:, None], self.last[flat], -1))
        ranks = np.full(ids.shape, NO_RANK, np.int32)
        ranks[:, :-1] = self._rank(ids[:, :-1], ids[:, 1:])
        done, rows = ids.copy(), np.arange(len(words))
        while len(rows):
            best = ranks.argmin(1)
            rank = ranks[np.arange(len(rows)), best]
            open_ = rank < NO_RANK
            done[rows[~open_]] = ids[~open_]
            rows, ids, ranks, best, rank = rows[open_], ids[open_], ranks[open_], best[open_], rank[open_]
            if not len(rows):
                break
            shift = np.minimum(column + (column > best[:, None]), wide - 1)
            ids, ranks = np.take_along_axis(ids, shift, 1), np.take_along_axis(ranks, shift, 1)
            ids[:, -1], ranks[:, -1] = -1, NO_RANK
            at = np.arange(len(rows))
            ids[at, best] = self.merged[rank]
            after = np.where(best + 1 < wide, ids[at, np.minimum(best + 1, wide - 1)], -1)
            ranks[at, best] = self._rank(ids[at, best], after)
            before = best > 0
            ranks[at[before], best[before] - 1] = self._rank(ids[at[before], best[before] - 1], ids[at[before], best[before]])
        kept = done >= 0
        whole, ends = done[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [whole[a:b] for a, b in zip([0, *ends[:-1]], ends)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if max(w) < LATIN_END]
        parts = [SPLIT.findall(w.lower()) for w in plain]
        ids = {}
        coded = sorted({p.encode() for found in parts for p in found}, key=len)
        fitting = bisect_right(coded, LONGEST, key=len)
        for at in range(0, fitting, SIDE_BY_SIDE):
            ids.update(zip(coded[at : min(at + SIDE_BY_SIDE, fitting)], self._merge(coded[at : min(at + SIDE_BY_SIDE, fitting)])))
        for word, found in zip(plain, parts):
            merged = [ids.get(p.encode()) for p in found]
            if None not in merged:
                self.known[word] = b"".join(merged)
        for word in set(words).difference(self.known):
            self.known[word] = self._by_library(word)

    def _by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        # Python also splits at the separators \x1c to \x1f; special tokens may cross a split.
        whole = [any(c in text for c in "\x1c\x1d\x1e\x1f") or any(s in text for s in self.special) for text in texts]
        words = [[] if odd else text.split() for text, odd in zip(texts, whole)]
        met = {word for found in words for word in found}
        if len(self.known) + len(met) > MOST_WORDS:
            self.known.clear()
        if new := met.difference(self.known):
            self._learn(list(new))
        return [self._by_library(t) if odd else b"".join([self.known[w] for w in found]) for t, odd, found in zip(texts, whole, words)]
