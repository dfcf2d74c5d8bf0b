"""Keys that survive new names: registers, refreshes and monthly deliveries, on made-up workbooks."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from small_workbooks import INDICATOR_ROWS, cells, codes, indicator
from tabstar.operators.registers import read_register, register_names
from tabstar.plans.deliveries import delivered_fact, delivered_names, load_deliveries
from tabstar.plans.warehouse import Warehouse
from tabstar.sources.tables import TourismInputs

LISTING = "file_path string, length long, modified_at timestamp_ntz"


def warehouse(spark, table):
    return Warehouse(TourismInputs(tourism_cells=table, indicator_cells=indicator(spark, INDICATOR_ROWS), country_codes=codes(spark)))


def listing(spark, **months):
    names = {"a": "prihodi/a.xlsx", "b": "prenocitve/b.xlsx", "c": "prihodi/c.xlsx", "d": "prihodi/d.xlsx"}
    return spark.createDataFrame([(names[n], 1, datetime(2024, m, 5)) for n, m in months.items()], LISTING)


def another(table, name, **changes):
    """A copy of the arrivals workbook with some cell texts changed."""
    text = F.col("cell_text")
    for old, new in changes.items():
        text = F.when(F.trim("cell_text") == old, new).otherwise(text)
    copy = table.where("file_path = 'prihodi/a.xlsx'").withColumn("file_path", F.lit(f"prihodi/{name}.xlsx"))
    return copy.withColumn("cell_text", text)


def named(fact, municipalities, countries):
    """Fact rows with names in place of keys."""
    rows = fact.join(municipalities.toDF("municipality_id", "m"), "municipality_id").join(countries.toDF("country_id", "c"), "country_id")
    return {(r.time_id, r.c, r.m, r.arrivals, r.overnights) for r in rows.collect()}


def by_name(wh, fact):
    return named(fact, wh.municipalities.select("municipality_id", "obcina"), wh.countries.select("country_id", "drzava"))


def register(spark, root, name):
    return {r.name: r.key for r in read_register(spark, root, name).collect()}


def test_registers_only_grow(spark, scratch):
    def add(*names):
        rows = spark.createDataFrame([(n, i % 2) for i, n in enumerate(names)], "name string, since int")
        return {r.name: r.key for r in register_names(rows, scratch, "r", F.lower).collect()}

    # "m", "c" and "C" came first, then "b"; "c" and "C" are one name.
    assert add("m", "b", "c", None, "C") == {"C": 1, "m": 2, "b": 3}
    assert add("M", "a", "b") == {"C": 1, "m": 2, "b": 3, "a": 4} == add("a") == add()
    assert register(spark, scratch, "r") == add()


def test_deliveries_in_steps_and_at_once(spark, scratch):
    """The later workbook wins where counts differ; a count it hides stays; its names get later keys."""
    first = cells(spark)
    table = first.unionByName(another(first, "c", Kranj="Aaa", **{"10": "11", "7": "z"})).unionByName(another(first, "d", **{"10": "99"}))
    state = {step: f"{scratch}/{step}" for step in ("steps", "once")}
    for months in ({"a": 1}, {"a": 1, "b": 2}, {"a": 1, "b": 2, "c": 3}, {"a": 1, "b": 2, "c": 3}):
        loaded = load_deliveries(table, codes(spark), listing(spark, **months), state["steps"])
    assert loaded == 0
    assert load_deliveries(table, codes(spark), listing(spark, a=1, b=2, c=3), state["once"]) == 3
    places = {"Bled": 1, "Kranj": 2, "Aaa": 3}
    facts = []
    for root in state.values():
        assert register(spark, root, "municipalities") == places
        municipalities, countries = delivered_names(spark, root)
        facts.append(named(delivered_fact(spark, root), municipalities.select("key", "name"), countries.select("key", "name")))
    assert facts[0] == facts[1] == {
        (202001, "Austria", "Bled", 11, 25), (202001, "Czechia", "Bled", None, 12), (202001, "Austria", "Kranj", 0, 0),
        (202001, "Austria", "Aaa", 0, None), (202002, "Austria", "Bled", 7, None), (202002, "Czechia", "Bled", 3, 6),
    }


def test_deliveries_equal_the_full_build_by_name(spark, data_root, scratch):
    wh = Warehouse.from_folder(spark, os.path.join(data_root, "sf0.001"))
    load_deliveries(wh.cells, wh.codes, wh.inputs.source_files, scratch)
    municipalities, countries = delivered_names(spark, scratch)
    found = named(delivered_fact(spark, scratch), municipalities.select("key", "name"), countries.select("key", "name"))
    assert found == by_name(wh, wh.fact) and found
