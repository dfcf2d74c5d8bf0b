"""Pack tokenised documents into training sequences with little padding.

Documents longer than a sequence are cut into full sequences and a rest. The counts of pieces per
length, at most one row per possible length, are packed on the driver: lengths are placed longest
first, each into the emptiest open pattern, and only the patterns' counts change. Pieces are then
numbered within their length in Spark and a join with the pattern table places them.

Defined results: a null text is an empty one and still has its end token; rows that repeat a doc_id
are pieces of their own; an empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstar.llm.words import WordEncoder
from tabstar.operators.storage import fresh_dir, materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Pieces numbered together. Many short runs keep a length that a third of all pieces share apart.
RUN_PIECES = 1000
TEXT_CHARS = 4_000_000


def text_groups(texts: list[str], most: int = TEXT_CHARS):
    """Index ranges of texts of bounded total length."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= most or i == len(texts) - 1:
            yield start, i + 1
            start, held = i + 1, 0


PIECE_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def token_pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """Every document's tokens in pieces of at most ``size``: where each starts, its length and checksum.

    With ``with_ids`` the token ids themselves follow. ``tokenizer`` is the path of a word-level BPE file, readable on every executor.
    """
    end = end_token.to_bytes(4, "little")
    schema = f"{PIECE_SCHEMA}, ids array<int>" if with_ids else PIECE_SCHEMA
    names = [column.split()[0] for column in schema.split(", ")]

    def run(batches):
        encoder = None
        for batch in batches:
            encoder = encoder or WordEncoder(tokenizer)
            texts, ids = [t or "" for t in batch.column("text").to_pylist()], batch.column("doc_id").to_pylist()
            for a, b in text_groups(texts):
                rows, pieces = [], []
                for doc, coded in zip(ids[a:b], encoder.encode(texts[a:b])):
                    coded += end
                    total = len(coded) // 4
                    for start in range(0, total, size):
                        piece = coded[4 * start : 4 * (start + size)]
                        rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
                        if with_ids:
                            pieces.append(piece)
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                if with_ids:
                    ends = np.cumsum([0, *columns[2].to_pylist()], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(pieces), "<i4")))
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, schema)


def pack_lengths(counts: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[list[tuple[int, int]], int]]:
    """Patterns ``([(length, copies), ...], sequences)`` that hold ``counts[length]`` pieces of each length.

    Longest lengths go first, each into the open pattern with most room left.
    """
    open_: dict[int, list] = defaultdict(list)
    full = []
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = max((r for r, found in open_.items() if found and r >= length), default=None)
            if room is None:
                # A new pattern takes as many copies as fit, so short lengths don't open one sequence each.
                copies = min(size // length, left)
                sequences = left // copies
                open_[size - copies * length].append(([(length, copies)], sequences))
                left -= copies * sequences
                continue
            pattern, sequences = open_[room].pop()
            used = min(sequences, left)
            if used < sequences:
                open_[room].append((pattern, sequences - used))
            copies = min(room // length, left // used)
            open_[room - copies * length].append(([*pattern, (length, copies)], used))
            left -= copies * used
    for found in open_.values():
        full.extend(found)
    return full


def place_table(patterns: list[tuple[list[tuple[int, int]], int]]) -> list[tuple[int, int, int, int, int, int]]:
    """Rows (length, first, last, copies, sequence, offset): where pieces ``first`` to ``last`` of a length go.

    Distinct lengths of a pattern add up to at most one sequence, which bounds the rows per pattern.
    """
    rows, placed, sequence = [], defaultdict(int), 0
    for pattern, sequences in patterns:
        offset = 0
        for length, copies in pattern:
            first = placed[length]
            placed[length] += copies * sequences
            rows.append((length, first, placed[length] - 1, copies, sequence, offset))
            offset += length * copies
        sequence += sequences
    return rows


def _ranked(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, in short runs whose counts give each run's first number."""
    runs = max(1, pieces.count() // RUN_PIECES)
    marked = pieces.withColumn("run", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(runs)))
    before = Window.partitionBy("length").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    firsts = marked.groupBy("length", "run").count().select("length", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first_rank"))
    within = Window.partitionBy("length", "run").orderBy("doc_id", "start", "ids_crc32")
    numbered = marked.withColumn("rank", F.row_number().over(within) - 1)
    return numbered.join(firsts, ["length", "run"]).withColumn("rank", F.col("rank") + F.col("first_rank"))


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document: its place in the document, and its sequence and offset there.

    With ``with_ids`` each row also holds the piece's token ids: in the order of their offsets, the pieces of a
    sequence are what a model trains on.
    """
    spark = docs.sparkSession
    pieces = token_pieces(docs, tokenizer, size, end_token, with_ids)
    if with_ids:
        # As Parquet, ids take half the space of a checkpoint.
        path = fresh_dir(spark, "token-pieces")
        pieces.write.parquet(path)
        pieces = spark.read.parquet(path)
    else:
        pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places = spark.createDataFrame(
        place_table(pack_lengths(counts, size)), "length long, first long, last long, copies long, sequence long, base long"
    )
    at = F.col("rank") - F.col("first")
    return (
        _ranked(pieces)
        .join(F.broadcast(places), "length")
        .where(F.col("rank").between(F.col("first"), F.col("last")))
        .select(
            "doc_id", "start", "length", "ids_crc32", "doc_tokens",
            (F.col("sequence") + F.floor(at / F.col("copies"))).alias("sequence_id"),
            (F.col("base") + F.pmod(at, F.col("copies")) * F.col("length")).alias("offset"), *(["ids"] if with_ids else []),
        )
    )
