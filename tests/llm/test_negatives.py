"""Hard negatives against brute force, on small made-up vectors."""

import numpy as np
from pyspark.sql import functions as F

from tabstar.llm.negatives import hard_negatives, highest_per_slot, NOTHING

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int"


def expected(rows, is_anchor, positives=5, negatives=5):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    points = np.stack([np.floor(256 * np.pad(np.array(r[1], "f4").astype(float), (0, 8 - len(r[1])))) for r in rows]).astype(int)
    for a in np.flatnonzero(is_anchor(ids)):
        score = points @ points[a]
        order = np.lexsort((ids, -score))
        for p in [i for i in order if labels[i] == labels[a] and ids[i] != ids[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            yield from ((ids[a], ids[p], n + 1, ids[i], score[p], score[i]) for n, i in enumerate(fits[:negatives]))


def test_equals_brute_force(spark):
    """Clustered vectors with ties, a large group of copies, and rows that take no part."""
    rng = np.random.default_rng(3)
    points = (rng.normal(size=(6, 8))[rng.integers(0, 6, 900)] + 0.3 * rng.normal(size=(900, 8))).round(1).astype("f4")
    points[300:600] = points[0]
    rows = [(i, p.tolist(), int(rng.integers(0, 3))) for i, p in enumerate(points)]
    rows += [(2001, points[1, :3].tolist(), 1), (2002, [], 2), (2010, [0.0] * 8, 1)]
    odd = [(3000, None, 1), (3010, [float("nan")] * 8, 1), (3020, [None] * 8, 1), (3030, [float("inf")] * 8, 1), (3040, [1.0] * 8, None), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA).repartition(5)
    want = sorted(tuple(map(int, r)) for r in expected(rows, lambda i: i % 10 == 0))
    assert len(want) > 500
    assert sorted(map(tuple, hard_negatives(table, F.col("id") % 10 == 0).collect())) == want
    # Several groups of anchors give the same rows as one.
    assert sorted(map(tuple, hard_negatives(table, F.col("id") % 10 == 0, sent=60).collect())) == want


def test_slots():
    scores = np.array([[5, 9, 9, 3, NOTHING, 7, 1]])
    found, columns = highest_per_slot(scores, np.array([[9, 7, 7, 2]]), 2)
    assert found.tolist() == [[[9, 9], [NOTHING, NOTHING], [7, 5], [1, NOTHING]]]
    assert columns[0, 0].tolist() == [1, 2]


def test_no_rows_no_anchors_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hard_negatives(empty, F.col("id") % 10 == 0).count() == 0
    alone = spark.createDataFrame([(i, [1.0, 2.0], 1, "x", 1) for i in range(5)], SCHEMA)
    assert hard_negatives(alone, F.col("id") > 10).count() == 0
    assert hard_negatives(alone, F.col("id") == 1).count() == 0
