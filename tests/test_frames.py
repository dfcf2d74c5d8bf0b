"""Generic table operators against plain-Python versions on small built rows, odd rows included."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tabstar.operators import frames


def rows(df, *cols):
    """The rows as a multiset, so order and nulls never matter to a comparison."""
    return Counter(tuple(r) for r in df.select(*(cols or df.columns)).collect())


def bag(items):
    return Counter(tuple(x) for x in items)


def test_rename_by_name_and_position(spark):
    df = spark.createDataFrame([(1, "a")], "x int, y string")
    assert frames.rename(df, {"x": "k"}).columns == ["k", "y"]
    assert frames.rename(df, ["p", "q"]).columns == ["p", "q"]
    with pytest.raises(ValueError):
        frames.rename(df, ["only_one"])


def test_cast_keys_lenient_and_strict(spark):
    df = spark.createDataFrame([("1",), ("x",), (None,), (" 7 ",)], "k string")
    assert rows(frames.cast_keys(df, ["k"], strict=False)) == bag([(1,), (None,), (None,), (7,)])
    good = spark.createDataFrame([("1",), (None,)], "k string")
    assert rows(frames.cast_keys(good, ["k"], strict=True), "k") == bag([(1,), (None,)])
    with pytest.raises(Exception):
        frames.cast_keys(df, ["k"], strict=True).collect()


def test_drop_blank_keep_matching_and_distinct_members(spark):
    data = [(" Bled ",), ("",), ("  ",), (None,), (":",), ("nan",), ("Bled",), ("Piran",)]
    df = spark.createDataFrame(data, "c string")
    kept = rows(frames.drop_blank(df, "c", (":", "nan")))
    assert kept == bag((v,) for (v,) in data if v is not None and v.strip() and v.strip() not in (":", "nan"))
    assert rows(frames.distinct_members(df, "c", (":", "nan"))) == bag([("Bled",), ("Piran",)])
    codes = spark.createDataFrame([("2021M01",), ("2021M1",), ("x2021M01",), (None,), ("2025M12",)], "p string")
    assert rows(frames.keep_matching(codes, "p", r"\d{4}M\d{2}")) == bag([("2021M01",), ("2025M12",)])


def test_exclude_totals_wide_and_long(spark):
    wide = spark.createDataFrame([(1, 2, 3)], "`0 SKUPAJ` int, a int, `2 TUJI` int")
    assert frames.exclude_totals(wide, ["0 SKUPAJ", "2 TUJI"]).columns == ["a"]
    long = spark.createDataFrame([(" 0 SKUPAJ",), ("a",), (None,)], "h string")
    assert rows(frames.exclude_totals(long, ["0 SKUPAJ"], "h"), "h") == bag([("a",), (None,)])


def test_split_rows_routes_null_to_false(spark):
    df = spark.createDataFrame([(1,), (5,), (None,)], "v int")
    yes, no = frames.split_rows(df, F.col("v") > 2)
    assert rows(yes) == bag([(5,)])
    assert rows(no) == bag([(1,), (None,)])


def test_unpivot_members_and_years(spark):
    df = spark.createDataFrame([("2021M01", "Bled", 9, 1, None), ("2021M02", "Piran", 3, None, 4)],
                               "period string, loc string, total int, `Austria` int, `Italy` int")
    out = rows(frames.unpivot_members(df, ["period", "loc"], ["total"], "origin", "value"))
    assert out == bag((p, l, o, None if v is None else str(v)) for p, l, _, a, i in
                      [("2021M01", "Bled", 9, 1, None), ("2021M02", "Piran", 3, None, 4)]
                      for o, v in (("Austria", a), ("Italy", i)))
    wide = spark.createDataFrame([("Austria", "1,5", ":", "x")], "label string, `2020` string, `2021` string, note string")
    assert rows(frames.unpivot_years(wide, ["label"])) == bag([("Austria", 2020, "1,5"), ("Austria", 2021, ":")])


def test_enrich_and_lookup_coarse(spark):
    facts = spark.createDataFrame([("SI",), ("AT",), ("XX",), (None,)], "c string")
    other = spark.createDataFrame([("SI", 2), ("SI", 1), ("AT", 5)], "c string, v int")
    got = rows(frames.enrich(facts, other, ["c"], ["v"]))
    assert got == bag([("SI", 1), ("AT", 5), ("XX", None), (None, None)])
    cal = spark.createDataFrame([(2021, None, 1), (2021, 1, 2), (2021, 2, 3), (2022, None, 14)],
                                "leto int, mesec int, sk int")
    yearly = spark.createDataFrame([(2021,), (2023,)], "leto int")
    out = frames.lookup_coarse(yearly, cal, ["leto"], "sk", F.struct(F.col("mesec")))
    assert rows(out) == bag([(2021, 1), (2023, None)])


def test_bounds_and_month_grid(spark):
    df = spark.createDataFrame([(2021,), (2019,), (None,), (2021,)], "y int")
    assert rows(frames.bounds(df, "y")) == bag([(2019, 2021)])
    grid = rows(frames.month_grid(df, "y"))
    assert grid == bag((y, m) for y in range(2019, 2022) for m in range(1, 13))
    empty = spark.createDataFrame([(None,)], "y int")
    assert frames.month_grid(empty, "y").count() == 0


def test_conform_members_priority_and_flags(spark):
    surs = spark.createDataFrame([("Austria", "Avstrija"), ("italy", "Italija")], "name string, name_sl string")
    euro = spark.createDataFrame([("AUSTRIA",), ("Italy",), ("Malta",), (None,)], "name string")
    out = frames.conform_members([("surs", surs), ("euro", euro)], "name", ["name_sl"])
    assert rows(out) == bag(
        [("Austria", "Avstrija", 1, 1), ("italy", "Italija", 1, 1), ("Malta", None, 0, 1)])


def test_dedupe_first_last_and_latest_value(spark):
    data = [("a", 1, 10), ("a", 3, 30), ("a", 2, None), ("b", 5, 50), ("b", 5, 50), ("c", 1, None)]
    df = spark.createDataFrame(data, "k string, t int, v int")
    first = rows(frames.dedupe(df, ["k"], [F.col("t")], "first"), "k", "t")
    assert first == bag([("a", 1), ("b", 5), ("c", 1)])
    last = rows(frames.dedupe(df, ["k"], [F.col("t")], "last"), "k", "t")
    assert last == bag([("a", 3), ("b", 5), ("c", 1)])
    latest = rows(frames.latest_value(df, ["k"], "t", "v"))
    brute = {}
    for k, t, v in data:
        if v is not None and (k not in brute or t > brute[k][0]):
            brute[k] = (t, v)
    assert latest == bag((k, tv[1]) for k, tv in brute.items())
    with pytest.raises(ValueError):
        frames.dedupe(df, ["k"], [F.col("t")], "middle")


def test_row_counts_and_unions(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string")
    b = spark.createDataFrame([(2,), (3,)], "id int")
    assert rows(frames.row_counts({"a": a, "b": b})) == bag([("a", 2), ("b", 2)])
    assert rows(frames.union_all([a, b])) == bag(
        [(1, "x"), (2, "y"), (2, None), (3, None)])
    assert rows(frames.union_distinct([b, b]), "id") == bag([(2,), (3,)])


def test_append_ordered_by_position(spark):
    head = spark.createDataFrame([("f2", 7), ("f1", 9), ("f1", 5)], "file string, row int")
    tail = spark.createDataFrame([("g", 1), ("a", 2)], "other string, n int").repartition(3)
    out = frames.append_ordered(head, tail, ["file", "row"])
    assert out.columns == ["seq", "file", "row"]
    got = [tuple(r) for r in out.orderBy("seq").collect()]
    assert got == [(1, "f1", 5), (2, "f1", 9), (3, "f2", 7), (4, "a", 2), (5, "g", 1)]
