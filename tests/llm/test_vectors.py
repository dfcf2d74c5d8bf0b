"""Vector searches on small made-up vectors, against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstar.llm.hamming import nearest_codes, sign_codes
from tabstar.llm.hilbert import hilbert_keys, nearest_by_product

SCHEMA = "vec_id long, embedding array<float>, vector string, id int"


@pytest.fixture(scope="module")
def vectors(spark):
    """Random vectors, many copies of one, and rows that take no part; column names clash on purpose."""
    rng = np.random.default_rng(1)
    points = rng.normal(size=(600, 64)).astype("f4")
    points[200:300] = points[0]
    odd = [(1001, None), (1002, [0.0] * 64), (1003, [float("nan")] * 64), (1004, [None] * 64), (1005, []), (1, points[1].tolist())]
    rows = [*((i, p.tolist()) for i, p in enumerate(points)), *odd]
    return points, spark.createDataFrame([(*r, "x", 5) for r in rows], SCHEMA)


@pytest.mark.parametrize("dims, bits", [(2, 4), (3, 3), (8, 1)])
def test_curve_visits_neighbours(dims, bits):
    grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims, indexing="ij"), -1).reshape(-1, dims)
    keys = hilbert_keys(grid, bits)
    assert sorted(keys) == list(range(len(grid)))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_products_reach_high_recall(vectors):
    points, table = vectors
    found = {}
    for r in nearest_by_product(table, F.col("vec_id") % 20 == 0, k=5).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = r["id"]
    score = points.astype(float) @ points.astype(float).T
    np.fill_diagonal(score, -np.inf)
    hits = [len({*np.lexsort((np.arange(600), -score[q]))[:5]} & {*found[q].values()}) for q in range(0, 600, 20)]
    assert np.mean(hits) / 5 >= 0.9
    assert [found[200][i] for i in range(1, 6)] == [0, 201, 202, 203, 204]


def test_codes_are_exact(vectors, spark):
    points, table = vectors
    codes = sign_codes(table).where("id < 1000")
    found = {}
    for r in nearest_codes(codes, codes.where("id % 20 = 0").withColumnRenamed("id", "query_id"), k=5).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r["far"], r["id"]))
    far = (points[:, None] > 0) ^ (points[None] > 0)
    far = far.sum(2)
    for q in range(0, 600, 20):
        others = [i for i in np.lexsort((np.arange(600), far[q])) if i != q][:5]
        assert sorted(found[q]) == [(n + 1, far[q][i], i) for n, i in enumerate(others)]


def test_codes_hold_every_component(spark):
    """Vectors of 130 components that differ only after the 64th."""
    points = np.random.default_rng(2).normal(size=(60, 130))
    points[:, :64] = 1.0
    codes = sign_codes(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"))
    found = {(r.query_id, r["rank"]): (r.far, r.id) for r in nearest_codes(codes, codes.where("id < 3").withColumnRenamed("id", "query_id"), k=4).collect()}
    far = ((points[:3, None] > 0) ^ (points[None] > 0)).sum(2)
    assert found == {(q, n + 1): pair for q in range(3) for n, pair in enumerate(sorted((far[q][i], i) for i in range(60) if i != q)[:4])}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert nearest_by_product(empty, F.col("vec_id") % 20 == 0).count() == 0
    codes = sign_codes(empty)
    assert nearest_codes(codes, codes.withColumnRenamed("id", "query_id")).count() == 0
