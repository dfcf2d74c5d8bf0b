"""Fill-down against a brute-force forward fill, with blocks small enough to matter."""

import random

import pandas as pd

from tabstar.operators.fill import fill_down


def brute(rows):
    df = pd.DataFrame(rows, columns=["g", "pos", "v"]).sort_values(["g", "pos"])
    df["f"] = df.groupby("g")["v"].ffill()
    return {(r.g, r.pos): (None if pd.isna(r.f) else r.f) for r in df.itertuples()}


def test_fill_down_example(spark):
    rows = [("a", 1, None), ("a", 2, "x"), ("a", 3, None), ("a", 4, "y"), ("a", 5, None), ("b", 1, None)]
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    out = {(r["g"], r["pos"]): r["v"] for r in fill_down(df, "v", ["pos"], ["g"], block_size=2).collect()}
    assert out == {("a", 1): None, ("a", 2): "x", ("a", 3): "x", ("a", 4): "y", ("a", 5): "y", ("b", 1): None}


def test_fill_down_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for g in ["f1", "f2", "f3"]:
        for pos in rnd.sample(range(1, 2000), 300):
            rows.append((g, pos, rnd.choice([None] * 9 + [f"v{pos}"])))
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    expected = brute(rows)
    for block in (1, 7, 64, 5000):
        got = {(r["g"], r["pos"]): r["f"] for r in fill_down(df, "v", ["pos"], ["g"], out="f", block_size=block).collect()}
        assert got == expected


def test_fill_down_independent_of_partitioning(spark):
    rows = [("a", i, f"v{i}" if i % 5 == 0 else None) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    a = sorted(fill_down(df.repartition(1), "v", ["pos"], ["g"], block_size=16).collect())
    b = sorted(fill_down(df.repartition(13), "v", ["pos"], ["g"], block_size=16).collect())
    assert a == b
