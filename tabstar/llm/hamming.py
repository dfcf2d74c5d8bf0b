"""Exact nearest neighbours of binary codes by multi-index hashing.

A code of one or more 64-bit words is cut into segments, and every segment indexes all codes. Two codes that differ in at
most ``segments * (radius + 1) - 1`` bits agree on some segment up to ``radius`` bits. So queries look
up all values within a small radius of their segments, verify the whole distance of what they find,
and leave the search once their k-th distance is covered in this sense. The rest go on with a
larger radius.

Defined results: vectors that are null or empty or hold null or NaN components take no part; components
that a shorter vector lacks count as not positive; ties go to the smaller id; a query has fewer than k answers only if there are fewer other rows.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from math import log2
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstar.llm.nearest import answers, nearest_lists, smallest_ids
from tabstar.operators.storage import materialize

WORD_BITS = 64
NEIGHBOURS = 20


def sign_codes(vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``code``, an array of 64-bit words: bit i of word w tells whether component 64 w + i is positive."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)) & (F.size(vector) > 0)
    zero = F.lit(0).cast("long")

    def word(w: Column) -> Column:
        part = F.slice(vector, w * WORD_BITS + 1, F.lit(WORD_BITS))
        bits = F.transform(part, lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(zero))
        return F.aggregate(bits, zero, lambda a, b: a.bitwiseOR(b))

    last = F.floor((F.size(vector) - 1) / WORD_BITS).cast("int")
    return vectors.where(usable).select(F.col(id_col).alias("id"), F.transform(F.sequence(F.lit(0), last), word).alias("code"))


def segment_edges(rows: int, words: int = 1) -> list[tuple[int, int, int]]:
    """Word, first bit and width of each segment; about 16 codes share a value of one."""
    count = round(WORD_BITS / max(8.0, log2(max(rows, 2)) - 4))
    edges = np.linspace(0, WORD_BITS, count + 1).astype(int).tolist()
    return [(w, a, b - a) for w in range(words) for a, b in zip(edges, edges[1:])]


def _word(code: str, w: int) -> Column:
    return F.coalesce(F.get(code, F.lit(w)), F.lit(0).cast("long"))


def _flipped(masks: Column, own: Column, segment: int) -> Column:
    return F.transform(masks, lambda m: F.struct(F.lit(segment).alias("segment"), own.bitwiseXOR(m).alias("value")))


def _values(code: str, edges: list[tuple[int, int, int]], flips: int) -> Column:
    """Segment number and value for every value within ``flips`` bits of the code's own segments."""
    parts = []
    for i, (w, first, width) in enumerate(edges):
        own = F.shiftrightunsigned(_word(code, w), first).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << b for b in bits) for n in range(min(flips, width) + 1) for bits in combinations(range(width), n)]
        near = F.split(F.lit(",".join(map(str, masks))), ",").cast("array<long>")
        parts.append(_flipped(near, own, i))
    return F.concat(*parts)


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The k nearest of ``codes(id, code)`` to each of ``queries(query_id, code)``, itself excluded.

    Returns query_id, rank, id and the Hamming distance ``far``.
    """
    ids = materialize(smallest_ids(codes, "id", "code", k + 1))
    distinct = ids.groupBy("code").agg(F.count("*").alias("copies"))
    size = distinct.agg(F.count("*").alias("rows"), F.max(F.size("code")).alias("words")).first()
    words = max(size["words"] or 1, queries.agg(F.max(F.size("code"))).first()[0] or 1)
    edges, all_bits = segment_edges(size["rows"], words), words * WORD_BITS
    index = materialize(distinct.select(F.col("code").alias("found"), "copies", F.explode(_values("code", edges, 0)).alias("at")).select("found", "copies", "at.*"))
    pending = materialize(queries.select("code").distinct())
    done, radius, widest = None, 0, max(width for *_, width in edges)
    while not pending.isEmpty():
        covered = all_bits if radius >= widest else len(edges) * (radius + 1) - 1
        probes = pending.select("code", F.explode(_values("code", edges, radius)).alias("at")).select("code", "at.*")
        far = reduce(add, [F.bit_count(_word("code", w).bitwiseXOR(_word("found", w))) for w in range(words)])
        near = probes.join(index, ["segment", "value"]).withColumn("far", far).where(F.col("far") <= covered).select("code", "found", "far", "copies").distinct()
        near = materialize(near)
        enough = near.groupBy("code").agg(F.sum("copies").alias("n")).where(F.col("n") > (k if covered < all_bits else 0)).select("code")
        settled = near.join(enough, "code", "left_semi").select("code", "found", "far")
        done = settled if done is None else done.union(settled)
        pending = materialize(pending.join(enough, "code", "left_anti"))
        if covered == all_bits:
            break
        radius += 1
    if done is None:
        done = index.select(F.col("found").alias("code"), "found", F.lit(0).alias("far")).limit(0)
    found = done.join(ids.withColumnRenamed("code", "found"), "found").select("code", "far", "id")
    return answers(queries, nearest_lists(found, "code", k + 1), "code", k)
