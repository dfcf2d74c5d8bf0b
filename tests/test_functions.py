"""Scalar cleaning, parsing and classification rules on hand-picked values."""

import pytest
from pyspark.sql import functions as F

from tabstar.functions.classify import continent, destination_type, is_aggregate
from tabstar.functions.numbers import business_id, count_status, parse_count, parse_local_number
from tabstar.functions.periods import month_name, parse_period, quarter_of, season_of
from tabstar.functions.text import clean_text, fold_text, match_key, strip_accents, strip_outline


def one(spark, value, expr_fn, dtype="string"):
    df = spark.createDataFrame([(value,)], f"x {dtype}")
    return df.select(expr_fn(F.col("x")).alias("y")).collect()[0]["y"]


@pytest.mark.parametrize(
    "raw, key",
    [
        (" Češka  Republika ", "ceska republika"),
        ("Bosnia-Herzegovina", "bosniaherzegovina"),
        ("a - b", "a  b"),
        ("Türkiye", "turkiye"),
        (" Germany ", "germany"),
        ("Kosovo*", "kosovo"),
        ("Đakovo", "akovo"),
    ],
)
def test_match_key(spark, raw, key):
    assert one(spark, raw, match_key) == key


def test_fold_keeps_accents_and_case_never_matters(spark):
    assert one(spark, "  Češka \t Republika ", fold_text) == "češka republika"
    assert one(spark, "ČEŠKA REPUBLIKA", match_key) == one(spark, "\tčeška republika ", match_key)


def test_clean_text_strips_unicode_space(spark):
    assert one(spark, "  Bled \t", clean_text) == "Bled"
    assert one(spark, "a b", clean_text) == "a b"


def test_strip_accents(spark):
    assert one(spark, "čšžćÜñ", strip_accents) == "cszcUn"


@pytest.mark.parametrize(
    "raw, dotted, expected",
    [
        ("2.1 Avstrija", True, "Avstrija"),
        ("2.1 Avstrija", False, "Avstrija"),
        ("2 TUJI", False, "TUJI"),
        ("2 TUJI", True, "2 TUJI"),
        ("2.1.3 X", True, "2.1.3 X"),
        (" 2.14 Latvija ", True, "Latvija"),
    ],
)
def test_strip_outline(spark, raw, dotted, expected):
    assert one(spark, raw, lambda c: strip_outline(c, require_dot=dotted)) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("Other Asian countries", True), ("Netherlands", False), ("Država - SKUPAJ", False),
     ("Euro area – 20 countries (from 2023)", True), ("Druge evropske države", True)],
)
def test_is_aggregate(spark, raw, expected):
    assert one(spark, raw, is_aggregate) is expected


@pytest.mark.parametrize(
    "raw, expected",
    [("Turkey", "Azija"), ("Russia", "Evropa"), ("Atlantis", "Evropa"), ("South Africa", "Afrika"),
     ("Other countries of Oceania", "Oceanija"), ("United States", "Amerika"), ("Australia", "Oceanija")],
)
def test_continent(spark, raw, expected):
    assert one(spark, raw, continent) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("Kranjska Gora", "GORSKA"), ("Kranj", "MESTNA"), ("Dol pri Ljubljani", "OSTALO"), ("Slovenija", "OSTALO"),
     ("SLOVENIJA", "NACIONALNO"), ("Piran-Stara Ostakce", "OBMORSKA")],
)
def test_destination_type(spark, raw, expected):
    assert one(spark, raw, destination_type) == expected


def test_business_id_never_truncates(spark):
    assert one(spark, 7, lambda c: business_id(c, "DRZ", 4), "int") == "DRZ_0007"
    assert one(spark, 12345, lambda c: business_id(c, "DRZ", 4), "int") == "DRZ_12345"


@pytest.mark.parametrize(
    "raw, expected",
    [("0", 0), ("z", None), ("-", None), ("abc", None), ("1,5", None), (" 17 ", 17), ("12.0", 12),
     ("12.5", None), (" 42", 42), ("", None), ("+5", 5)],
)
def test_parse_count(spark, raw, expected):
    assert one(spark, raw, parse_count) == expected


def test_markers_are_known_before_any_cast(spark):
    """A failed cast costs a hundred times as much as a successful one, and most cells can be markers."""
    plan = spark.range(1).select(F.col("id").cast("string").alias("x")).select(parse_count("x"))._jdf.queryExecution().analyzed().toString()
    assert plan.index(" IN (z,-)") < plan.index("try_cast")


@pytest.mark.parametrize(
    "raw, expected",
    [("12", "value"), (" z ", "missing"), ("-", "missing"), ("12,5", "rejected"), ("n/a", "rejected")],
)
def test_count_status(spark, raw, expected):
    assert one(spark, raw, count_status) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1 234,5", 1234.5), ("1,234", 1.234), ("1.234,5", None), ("119 p", None), (":", None), ("", None),
     ("90,5", 90.5), ("1 23,4", 123.4), ("NaN", None), ("inf", None)],
)
def test_parse_local_number(spark, raw, expected):
    got = one(spark, raw, parse_local_number)
    assert got == pytest.approx(expected) if expected is not None else got is None


def test_periods(spark):
    df = spark.createDataFrame([("2020M01",), ("2020M12",), ("2025M13",), ("junk",), (" 2021M07 ",)], "code string")
    p = parse_period("code")
    rows = df.select(
        "code", p["year"].alias("y"), p["month"].alias("m"),
        quarter_of(p["month"]).alias("q"), season_of(p["month"]).alias("s"), month_name(p["month"]).alias("n"),
    ).collect()
    got = {r["code"]: (r["y"], r["m"], r["q"], r["s"], r["n"]) for r in rows}
    assert got["2020M01"] == (2020, 1, 1, "Zima", "Januar")
    assert got["2020M12"] == (2020, 12, 4, "Zima", "December")
    assert got["2025M13"] == (None, None, None, None, None)
    assert got["junk"] == (None, None, None, None, None)
    assert got[" 2021M07 "] == (2021, 7, 3, "Poletje", "Julij")
