"""Byte-level BPE: texts to token ids and back, by the ranks of a public tokenizer's file.

A text is split into words. Every distinct word is encoded once per worker: its bytes are folded by ranked merges,
each step joining the neighbouring pieces whose union has the lowest rank, until no union is in the vocabulary.
All new words of a batch are folded side by side. Decoding puts the ids' byte strings together.

Defined results: a null text encodes like an empty one, to no ids; very long words are encoded whole; repeated rows
each give a row.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.llm.packing import text_groups
from tabstar.llm.words import SIDE_BY_SIDE, WordEncoder

# White space as Unicode defines it. Python's \s also takes the separators \x1c to \x1f.
SPACE = r"\t-\r \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
SPLIT = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# Words of more bytes are folded one at a time.
LONGEST = 64
# Words a worker remembers, and rows decoded at a time.
WORDS_KEPT = 200_000
ROWS_DECODED = 500
# Characters encoded at a time.
TEXT_CHARS = 1_000_000


@lru_cache(maxsize=1)
def read_tokens(path: str) -> list[bytes]:
    """The bytes of each token of a ``.tiktoken`` file, by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class ByteEncoder(WordEncoder):
    """Encodes texts by the ranks of a ``.tiktoken`` file, and remembers the words it has met."""

    def __init__(self, path: str):
        tokens = read_tokens(path)
        self.ids = {token: rank for rank, token in enumerate(tokens) if token}
        self.inner = self.last = np.array([self.ids[bytes([b])] for b in range(256)], np.int32)
        # Every way to put a token together from two others.
        halves = ((self.ids.get(t[:k]), self.ids.get(t[k:]), rank) for t, rank in self.ids.items() for k in range(1, len(t)))
        self.unions = {(a << 32) | b: rank for a, b, rank in halves if a is not None and b is not None}
        keys = np.fromiter(self.unions.keys(), np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], np.fromiter(self.unions.values(), np.int32)[order]
        self.merged = np.arange(len(tokens), dtype=np.int32)
        self.known: dict[str, bytes] = {}

    def _fold(self, word: bytes) -> bytes:
        """Ids of one word of any length. Possible merges wait in a heap, so time hardly grows faster than the word."""
        ids = self.inner[np.frombuffer(word, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = []

        def propose(a):
            b = after[a] if a >= 0 else len(ids)
            if b < len(ids) and (rank := self.unions.get((ids[a] << 32) | ids[b])) is not None:
                heapq.heappush(heap, (rank, a, ids[a], b, ids[b]))

        for a in range(len(ids) - 1):
            propose(a)
        while heap:
            rank, a, left, b, right = heapq.heappop(heap)
            if ids[a] != left or after[a] != b or ids[b] != right:
                continue  # One of the two has been merged since.
            ids[a], ids[b], after[a] = rank, -1, after[b]
            if after[a] < len(ids):
                before[after[a]] = a
            propose(a)
            propose(before[a])
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        coded = sorted(((w.encode(), w) for w in words), key=lambda c: len(c[0]))
        short = []
        for raw, word in coded:
            if raw in self.ids:
                self.known[word] = self.ids[raw].to_bytes(4, "little")
            elif len(raw) > LONGEST:
                self.known[word] = self._fold(raw)
            else:
                short.append((raw, word))
        for at in range(0, len(short), SIDE_BY_SIDE):
            block = short[at : at + SIDE_BY_SIDE]
            self.known.update(zip([w for _, w in block], self._merge([raw for raw, _ in block])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        words = [SPLIT.findall(text) for text in texts]
        met = {word for found in words for word in found}
        if len(self.known) + len(met) > WORDS_KEPT:
            self.known.clear()
        if new := met.difference(self.known):
            self._learn(list(new))
        return [b"".join([self.known[w] for w in found]) for found in words]


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    """The encoder of a worker, which keeps it between tasks."""
    return ByteEncoder(path)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids``, the text's token ids as little-endian unsigned 32-bit integers.

    ``path`` names the tokenizer's file, readable on every executor.
    """

    def run(batches):
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            for a, b in text_groups(texts, TEXT_CHARS):
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], pa.array(encoder(path).encode(texts[a:b]), pa.binary())], ["doc_id", "ids"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, rows.select("doc_id").schema.add("ids", "binary"))


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``, the bytes that the ids stand for."""

    def run(batches):
        tokens = read_tokens(path)
        for batch in batches:
            for part in (batch.slice(a, ROWS_DECODED) for a in range(0, len(batch), ROWS_DECODED)):
                decoded = [b"".join([tokens[i] for i in np.frombuffer(ids, "<u4").tolist()]) for ids in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, rows.select("*").schema.add("decoded", "binary"))


def token_report(docs: DataFrame, path: str) -> DataFrame:
    """Per document: its number of tokens, and digests of its ids and of what they decode to."""
    return decode(encode(docs, path), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
