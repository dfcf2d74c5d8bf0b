"""Null-safe merges, measure merges, surrogate keys and key extension."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tabstar.operators.joins import hot_keys, merge_measures, merge_null_safe
from tabstar.operators.keys import dense_keys, distributed_keys, extend_keys


def test_hot_keys_are_split_and_rows_stay_the_same(spark):
    """Half of both sides has null keys; one hot key lies on the left alone and one on the right alone."""
    left = spark.range(400).selectExpr("if(id % 2 = 0, null, if(id < 100, 7, id)) as k", "id % 3 as m", "id as a")
    right = spark.range(300).selectExpr("if(id % 2 = 0, null, if(id < 80, 8, id)) as k", "id % 3 as m", "id as b")
    plain, split = (merge_null_safe(left, right, ["k", "m"], hot_rows=n) for n in (10_000, 10))
    assert sorted(plain.collect(), key=str) == sorted(split.collect(), key=str)
    grid = {(r._key.k, r._key.m): (r._l, r._r) for r in hot_keys(left, right, ["k", "m"], 10).collect()}
    assert grid[None, 0] == (7, 5) and grid[7, 0][1] == 0 and grid[8, 0][0] == 0


def test_null_safe_merge_multiplies_like_a_relational_join(spark):
    left = spark.createDataFrame([(None, 1), (None, 2), (None, 3), (10, 4)], "k int, a int")
    right = spark.createDataFrame([(None, 5), (None, 6), (None, 7), (20, 8)], "k int, b int")
    assert merge_null_safe(left, right, ["k"]).count() == 11
    assert left.join(right, "k", "full").count() == 8


def test_merge_measures_one_row_per_key(spark):
    a = spark.createDataFrame([(1, 10), (2, 20), (2, 20)], "k int, value bigint")
    b = spark.createDataFrame([(2, 200), (3, 300)], "k int, value bigint")
    got = sorted(tuple(r) for r in merge_measures({"a": a, "b": b}, ["k"]).collect())
    assert got == [(1, 10, None), (2, 20, 200), (3, None, 300)]


def test_merge_measures_rejects_conflicts(spark):
    a = spark.createDataFrame([(1, 10), (1, 11)], "k int, value bigint")
    with pytest.raises(Exception, match="conflicting"):
        merge_measures({"a": a}, ["k"]).collect()


def test_distributed_keys_equal_global_numbering(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice("abcde"), rnd.randint(0, 10_000), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, i int")
    order = [F.col("g"), F.col("v"), F.col("i")]
    got = {r["i"]: r["k"] for r in distributed_keys(df, order, "k", partitions=7).collect()}
    want = {r["i"]: r["k"] for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))


def test_dense_keys_are_one_to_n(spark):
    df = spark.createDataFrame([("b",), ("a",), ("č",), ("Z",)], "n string")
    got = [r["n"] for r in dense_keys(df, [F.col("n")], "k").orderBy("k").collect()]
    assert got == ["Z", "a", "b", "č"]


def test_extend_keys_keeps_existing(spark):
    existing = spark.createDataFrame([(1, "b", 1), (2, "d", 2)], "municipality_id bigint, obcina string, region_id bigint")
    cand = spark.createDataFrame([("a", 3), ("b", 1), ("c", 1), ("d", 2)], "obcina string, region_id bigint")
    out = {r["obcina"]: r["municipality_id"] for r in extend_keys(existing, cand, "municipality_id", "obcina",
                                                                 [F.col("obcina")]).collect()}
    assert out == {"b": 1, "d": 2, "a": 3, "c": 4}
