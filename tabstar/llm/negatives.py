"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Each anchor's positives are the rows of its own label that score highest. A positive's hard negatives are
the highest rows of other labels within a window of scores that ends at the positive's own score. The
windows of one anchor overlap. Their upper limits split the scores into disjoint slots, so each row of
another label belongs to one slot, and only the highest few of a slot can be answers. Every task keeps these
per slot, and so does the step that combines the tasks. A positive's answers then lie in its own slot and the
slots below it, read from the top until the window ends.

Anchors are sent to the rows in groups of bounded size, and the rows are read where they are stored.

Scores are inner products of whole numbers: each component counts in steps of 1/256, rounded down. Higher
scores come first, ties by smaller id.

Defined results: rows without an id, label or vector, or with null or non-finite components, take no part; shorter
vectors read as if filled up with zeros; a row that repeats is a candidate each time, but never a positive
of its own id, and an anchor that repeats is searched once; anchors without positives, and positives without
negatives in their window, have no rows. Scores must fit into 50 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.storage import fresh_dir, materialize

POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this share of its positive, in percent.
LEAST_PERCENT = 80
STEPS = 256
# Anchors sent to the tasks at once, and how many anchors and rows a task compares at once.
ANCHORS_SENT = 8192
ANCHOR_BLOCK = 512
ROW_BLOCK = 4096
NOTHING = np.iinfo(np.int64).min

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, id_col: str, label: str, vector: str) -> DataFrame:
    """Usable rows as ``id``, ``label`` and ``vector``, the components as packed whole numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & finite)

    def run(batches):
        for batch in batches:
            packed = [np.floor(STEPS * np.asarray(v, "<f8")).tobytes() for v in batch.column("vector").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(packed, pa.binary())], ["id", "label", "vector"])

    chosen = usable.select(F.col(id_col).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    return chosen.mapInArrow(run, "id long, label long, vector binary")


def matrix(packed: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in packed), "<f8").reshape(len(packed), width)


def highest_per_slot(scores: np.ndarray, limits: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and columns of the ``most`` highest entries of each row in each slot, the first column of equals first.

    ``limits`` holds each row's upper limits from the highest down; a slot lies between one limit and the next.
    Entries to leave out are NOTHING. So are the places of slots that hold fewer.
    """
    width = scores.shape[1]
    # Column numbers break ties, so every key is unique and one sort settles all slots.
    keys = np.where(scores > NOTHING, scores * width + np.arange(width)[::-1], NOTHING)
    keys.sort(axis=1)
    ends = np.stack([(keys < (limit[:, None] + 1) * width).sum(1) for limit in limits.T], 1)
    ends = np.column_stack([ends, (keys == NOTHING).sum(1)])
    at = ends[:, :-1, None] - 1 - np.arange(most)
    found = np.take_along_axis(keys, np.maximum(at, 0).reshape(len(keys), -1), 1).reshape(at.shape)
    inside = at >= np.maximum(ends[:, 1:], ends[:, -1:])[:, :, None]
    return np.where(inside, found // width, NOTHING), np.where(inside, width - 1 - found % width, 0)


def best_in_slots(rows: DataFrame, anchors: pa.Table, limits: np.ndarray, same_label: bool, most: int) -> DataFrame:
    """The ``most`` highest rows per anchor and slot, of the anchor's label or of all others.

    Returns anchor (its place in ``anchors``), slot, rank, id and score.
    """
    width = max((len(v) // 8 for v in anchors["vector"].to_pylist()), default=0)
    sent = rows.sparkSession.sparkContext.broadcast(
        (anchors["id"].to_numpy(), anchors["label"].to_numpy(), matrix(anchors["vector"].to_pylist(), width), limits)
    )

    def run(batches):
        own, labels, vectors, tops = sent.value
        score = np.full((*tops.shape, most), NOTHING)
        ids = np.zeros_like(score)
        for batch in batches:
            order = np.argsort(batch.column("id").to_numpy(), kind="stable")
            for block in np.split(order, range(ROW_BLOCK, len(order), ROW_BLOCK)):
                part = batch.take(pa.array(block))
                others, kinds = part.column("id").to_numpy(), part.column("label").to_numpy()
                # Components beyond an anchor's width meet zeros.
                near = matrix([v[: 8 * width] for v in part.column("vector").to_pylist()], width).T
                for a in range(0, len(own), ANCHOR_BLOCK):
                    b = slice(a, a + ANCHOR_BLOCK)
                    fits = (labels[b, None] == kinds) == same_label
                    products = np.where(fits & (own[b, None] != others), np.rint(vectors[b] @ near).astype(np.int64), NOTHING)
                    new, at = highest_per_slot(products, tops[b], most)
                    both, both_ids = np.concatenate([score[b], new], 2), np.concatenate([ids[b], others[at]], 2)
                    # Nothing must stay last: its negative would overflow.
                    first = np.lexsort((both_ids, -np.maximum(both, NOTHING + 1)), axis=2)[:, :, :most]
                    score[b], ids[b] = np.take_along_axis(both, first, 2), np.take_along_axis(both_ids, first, 2)
        anchor, slot, place = np.nonzero(score > NOTHING)
        columns = [anchor, slot, ids[anchor, slot, place], score[anchor, slot, place]]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["anchor", "slot", "id", "score"])

    found = rows.mapInArrow(run, "anchor long, slot long, id long, score long")
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search(rows: DataFrame, anchors: pa.Table, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """The hard negatives of one group of anchors."""
    everything = np.full((len(anchors), 1), 1 << 50)
    chosen = materialize(best_in_slots(rows, anchors, everything, True, positives))
    # At most ``positives`` rows for each anchor sent.
    pairs = chosen.select("anchor", "rank", "score").toArrow()
    limits = np.full((len(anchors), positives), -(1 << 50))
    limits[pairs["anchor"].to_numpy(), pairs["rank"].to_numpy() - 1] = pairs["score"].to_numpy()
    slots = best_in_slots(rows, anchors, limits, False, negatives)
    held = slots.groupBy("anchor").agg(F.collect_list(F.struct((-F.col("score")).alias("under"), "id", "slot")).alias("held"))
    names = rows.sparkSession.createDataFrame(pa.table({"anchor": np.arange(len(anchors)), "anchor_id": anchors["id"]}))
    pairs = chosen.select("anchor", (F.col("rank") - 1).alias("own"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    fits = F.filter("held", lambda n: (n["slot"] >= F.col("own")) & (-100 * n["under"] >= least_percent * F.col("positive_score")))
    answers = F.slice(F.sort_array(fits), 1, negatives)
    # As many rows as anchors sent.
    found = pairs.join(held, "anchor").join(F.broadcast(names), "anchor").select("anchor_id", "positive_id", "positive_score", F.posexplode(answers).alias("place", "n"))
    return found.select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("negative_id"), "positive_score", (-F.col("n.under")).alias("negative_score"))


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", label: str = "label", vector: str = "embedding",
    positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT, sent: int = ANCHORS_SENT,
) -> DataFrame:
    """For every row where ``is_anchor`` (a condition on ``id``) holds: its positives, and the hard negatives of each."""
    spark = rows.sparkSession
    usable = materialize(whole_vectors(rows, id_col, label, vector))
    asking = usable.where(is_anchor).distinct()
    # Groups by hash, on average half as large as may be sent.
    groups = -(-2 * asking.count() // sent)
    path = fresh_dir(spark, "hard-negatives")
    for group in range(groups):
        anchors = asking.where(F.pmod(F.xxhash64("id", "label", "vector"), F.lit(groups)) == group).toArrow()
        if len(anchors):
            _search(usable, anchors, positives, negatives, least_percent).write.mode("append").parquet(path)
    return spark.read.schema(RESULT).parquet(path) if groups else spark.createDataFrame([], RESULT)
