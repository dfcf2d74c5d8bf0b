"""Approximate nearest neighbours by inner product along several Hilbert curves.

Vectors are projected to a few dimensions in several random ways, each shifted by a random offset,
and ordered along a Hilbert curve. Each order is cut into ranges of about equal size. A query is
compared with its own range and the two beside it on every curve; what the curves find is merged and
ranked by the inner product of the original vectors in double precision.

Searching for the largest inner product is turned into a search by angle: vectors get one more
component that brings all of them to the same length, and queries get a zero there.

Defined results: vectors that are null, zero, or hold null or non-finite components take no part;
shorter vectors read as if filled up with zeros; ties go to the smaller id.

A range is a fixed share of all rows, since the vectors at hand have no low-dimensional structure
that smaller ranges could use. Work therefore grows with queries times rows; ``ranges`` and
``curves`` trade it against recall.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.llm.nearest import answers, nearest_lists, smallest_ids
from tabstar.operators.storage import materialize

NEIGHBOURS = 20
CURVES = 20
RANGES = 50
DIMENSIONS = 8
LEVEL_BITS = 4
SEED = 11
# Keys that place the ends of the ranges, and rows compared at a time.
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 4096


def hilbert_keys(cells: np.ndarray, bits: int = LEVEL_BITS) -> np.ndarray:
    """Positions along the Hilbert curve of integer points, one point per row.

    Works down the levels of the grid: at each level the quadrant's bits, seen in the orientation
    that the levels above left, give the next digit as a Gray code.
    """
    n, dims = cells.shape
    keys = np.zeros(n, np.uint64)
    entry, axis = np.zeros(n, np.int64), np.zeros(n, np.int64)
    whole = (1 << dims) - 1

    def turn(v, by):
        return ((v >> by) | (v << (dims - by))) & whole

    for level in range(bits - 1, -1, -1):
        quadrant = ((cells >> level & 1) << np.arange(dims)).sum(1)
        gray = turn(quadrant ^ entry, (axis + 1) % dims)
        digit = gray.copy()
        for shift in (1, 2, 4, 8, 16):
            digit ^= digit >> shift
        keys = keys << np.uint64(dims) | digit.astype(np.uint64)
        # Where the curve enters the chosen quadrant, and along which axis it leaves it.
        before = np.maximum((digit - 1) & ~1, 0)
        start = np.where(digit == 0, 0, before ^ before >> 1)
        flips = np.where(digit % 2 == 0, digit - 1, digit)
        ones = np.where(digit == 0, 0, np.bitwise_count(flips & ~(flips + 1)).astype(np.int64)) % dims
        entry ^= turn(start, (dims - axis - 1) % dims)
        axis = (axis + ones + 1) % dims
    return keys


def _curve_keys(points: np.ndarray, curves: int) -> np.ndarray:
    """A key per point and curve. Points have at most unit length."""
    rng = np.random.default_rng(SEED)
    width = points.shape[1]
    levels = 1 << LEVEL_BITS
    keys = []
    for _ in range(curves):
        turn = rng.normal(size=(width, DIMENSIONS)) / np.sqrt(width)
        shift = rng.random(DIMENSIONS)
        # Projections of unit vectors spread by 1/sqrt(width); six of these span the grid.
        places = (points @ turn) * np.sqrt(width) * levels / 6 + levels / 2 + shift - 0.5
        keys.append(hilbert_keys(np.clip(places, 0, levels - 1).astype(np.int64)))
    return np.stack(keys, 1)


def _unpack(column, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column), "<f8").reshape(-1, width)


def _lifted(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Queries at unit length, others at most; the added component evens out the lengths."""
    squares = (vectors**2).sum(1)
    if query:
        return np.column_stack([vectors / np.sqrt(squares)[:, None], np.zeros(len(vectors))])
    return np.column_stack([vectors / longest, np.sqrt(np.maximum(0.0, 1 - squares / longest**2))])


def _compare(rows: pd.DataFrame, queries: pd.DataFrame, k: int, width: int) -> pd.DataFrame:
    """The k nearest of a block of rows to each query of a block."""
    if rows.empty or queries.empty:
        return pd.DataFrame({"query": [], "id": [], "far": []})
    x, q, ids = _unpack(rows["vector"], width), _unpack(queries["vector"], width), rows["id"].to_numpy()
    most = min(2 * k, len(x))
    near = np.argpartition(-(q @ x.T), most - 1, axis=1)[:, :most]
    # Summed again in one fixed order, so that equal vectors get equal scores in every block.
    score = np.stack([(x[near[i]] * q[i]).sum(1) for i in range(len(q))])
    best = np.lexsort((ids[near], -score), axis=1)[:, :k]
    near, score = np.take_along_axis(near, best, 1), np.take_along_axis(score, best, 1)
    return pd.DataFrame({"query": np.repeat(queries["id"].to_numpy(), near.shape[1]), "id": ids[near].ravel(), "far": -score.ravel()})


def _packed(vectors: DataFrame, id_col: str, vector: str) -> tuple[DataFrame, int, float]:
    """Usable vectors as bytes of doubles, their width and the greatest length."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable).select(F.col(id_col).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    width, longest = rows.agg(F.max(F.size("v")), F.sqrt(F.max(length))).first()

    def run(batches):
        for batch in batches:
            packed = [np.pad(np.asarray(v, "<f8") + 0.0, (0, width - len(v))).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], ["id", "vector"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, vector binary"), width or 0, longest or 0.0


def _blocks(placed: DataFrame, places: list[str], name: str) -> DataFrame:
    """Into how many blocks each range of each curve is split. One row per range and curve."""
    return placed.groupBy(places).agg(F.ceil(F.count("*") / BLOCK_ROWS).alias(name))


def _dealt(placed: DataFrame, own: str, own_block: str, other: str, other_block: str) -> DataFrame:
    """Each row in one block of its own side, copied for every block of the other."""
    dealt = placed.withColumn(own_block, F.pmod(F.xxhash64("id"), F.col(own)))
    return dealt.withColumn(other_block, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop(own, other)


def nearest_by_product(
    vectors: DataFrame, is_query, id_col: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, curves: int = CURVES, ranges: int = RANGES
) -> DataFrame:
    """For each row where the condition ``is_query`` holds, the k other rows of largest inner product.

    Returns query_id, rank, id and the inner product ``score``.
    """
    everything, width, longest = _packed(vectors, id_col, vector)
    everything = materialize(everything)
    asking = everything.join(vectors.where(is_query).select(F.col(id_col).alias("id")).distinct(), "id", "left_semi")
    asking = asking.withColumnRenamed("id", "query_id").distinct()
    # Rows of equal vectors: only the smallest ids can be answers, and one query speaks for all.
    rows = materialize(smallest_ids(everything, "id", "vector", k + 1))
    speakers = materialize(asking.groupBy("vector").agg(F.min("query_id").alias("id")))
    total = rows.count()
    ranges = max(1, min(ranges, total // (4 * k)))

    def keys(column, query):
        return _curve_keys(_lifted(_unpack(column, width), longest, query), curves)

    sample = rows.orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).toPandas()
    ends = np.quantile(keys(sample["vector"], False), np.arange(1, ranges) / ranges, axis=0, method="nearest") if total else None

    def placed(query):
        def run(batches):
            for batch in batches:
                found = keys(batch.column("vector").to_pylist(), query) if len(batch) else np.zeros((0, curves))
                for curve in range(curves):
                    at = np.searchsorted(ends[:, curve], found[:, curve], side="right")
                    columns = [batch.column("id"), batch.column("vector"), pa.array(np.full(len(at), curve)), pa.array(at)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "curve", "range"])

        return run

    schema = f"id {rows.schema['id'].dataType.simpleString()}, vector binary, curve long, range long"
    placed_rows = rows.select("id", "vector").mapInArrow(placed(False), schema)
    windows = F.explode(F.sequence(F.col("range") - 1, F.col("range") + 1))
    placed_queries = speakers.select("id", "vector").mapInArrow(placed(True), schema).withColumn("range", windows)
    # Full ranges are split into blocks on both sides, and every block of one meets every block of the other.
    places = ["curve", "range"]
    sizes = F.broadcast(_blocks(placed_rows, places, "row_blocks").join(_blocks(placed_queries, places, "query_blocks"), places))
    left = _dealt(placed_rows.join(sizes, places), "row_blocks", "a", "query_blocks", "b").groupBy(*places, "a", "b")
    right = _dealt(placed_queries.join(sizes, places), "query_blocks", "b", "row_blocks", "a").groupBy(*places, "a", "b")
    kind = rows.schema["id"].dataType.simpleString()
    found = left.cogroup(right).applyInPandas(lambda a, b: _compare(a, b, k + 1, width), f"query {kind}, id {kind}, far double")
    lists = nearest_lists(found.distinct(), "query", k + 1)
    by_vector = speakers.join(lists, speakers["id"] == lists["query"]).select("vector", "near")
    return answers(asking, by_vector, "vector", k).select("query_id", "rank", "id", (-F.col("far")).alias("score"))
