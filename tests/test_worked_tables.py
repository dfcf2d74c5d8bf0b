"""Dimensions, staging tables and reports on the small hand-made cross-tabs, worked out by hand from their cells."""

import pytest

from small_workbooks import INDICATOR_ROWS, cells, codes, indicator
from tabstar.plans import  names
from tabstar.plans import indicator as sheet
from tabstar.plans.facts import with_values
from tabstar.plans.warehouse import Warehouse
from tabstar.sources.tables import CELL_SCHEMA, TourismInputs

AUSTRIA, CZECHIA, OTHERS = "Avstrija", "Češka republika", "Druge evropske države"


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse(TourismInputs(tourism_cells=cells(spark), indicator_cells=indicator(spark, INDICATOR_ROWS), country_codes=codes(spark)))


def rows(df):
    """The rows as sorted tuples; repeated rows count."""
    return sorted((tuple(r) for r in df.collect()), key=repr)


def same(df, expected):
    return rows(df) == sorted(expected, key=repr)


def workbook(spark, path, lines):
    """Cells of a data sheet from ``{row: {column: text}}``."""
    return spark.createDataFrame([(path, "S", 1, r, c, text) for r, line in lines.items() for c, text in line.items()], CELL_SCHEMA)


def test_staging_keeps_national_rows_and_groups_of_countries(wh):
    months = {r.oznaka_casa: r.dim_cas_sk for r in wh.calendar.collect()}
    places = {r.lokacija_naziv: r.dim_lokacija_sk for r in wh.locations.collect()}
    countries = {r.drzava_naziv_sl: r.dim_drzava_sk for r in wh.origins.collect()}
    arrivals = [
        (5, 6, "2020M01", "SLOVENIJA", AUSTRIA, 30), (5, 7, "2020M01", "SLOVENIJA", CZECHIA, 9), (5, 8, "2020M01", "SLOVENIJA", OTHERS, 4),
        (6, 6, "2020M01", "Bled", AUSTRIA, 10), (6, 8, "2020M01", "Bled", OTHERS, 4), (7, 6, "2020M01", "Kranj", AUSTRIA, 0),
        (9, 6, "2020M02", "Bled", AUSTRIA, 7), (9, 7, "2020M02", "Bled", CZECHIA, 3),
    ]
    expected = [("arrivals", "prihodi/a.xlsx", r, c, months[t], places[p], countries[o], v) for r, c, t, p, o, v in arrivals]
    assert same(wh.measures_staging.where("measure = 'arrivals'"), expected)


def test_yearly_values_join_the_mixed_fact_without_a_place(wh):
    """Names that differ from the dimension's English name get no key, and their values stay."""
    years = {r.leto: r.dim_cas_sk for r in wh.calendar.where("granularnost = 'LETO'").collect()}
    keys = {r.drzava_naziv_en: r.dim_drzava_sk for r in wh.origins.collect()}
    expected = [
        (11, 2019, "European Union", 100.0), (11, 2020, "European Union", 100.0), (12, 2019, "Austria", 120.0), (12, 2020, "Austria", 118.0),
        (13, 2019, "Czech Republic", 90.5), (14, 2019, "Türkiye", 60.0), (14, 2020, "Türkiye", 61.0),
    ]
    assert same(wh.indicator_facts, [(r, y, label, years[y], keys.get(label), None, v) for r, y, label, v in expected])
    yearly = wh.mixed_fact.where("pps is not null")
    assert same(yearly, [(years[y], None, keys.get(label), None, None, v) for _, y, label, v in expected])
    assert wh.mixed_fact.where("pps is null").count() == 9


def test_indicator_sheet_keeps_raw_texts(wh):
    found = sheet.indicator_wide(wh.indicator_cells)
    assert found.columns == ["row_no", "label", "pps_2019", "pps_2020"]
    assert same(found, [(r, label, a, b) for r, (label, a, b, _) in INDICATOR_ROWS.items()])


def test_country_attributes(wh):
    found = names.country_attributes(wh.cells, wh.indicator_cells, wh.codes)
    assert same(found, [
        ("Austria", "AT", "AUT", "DA"), ("Czechia", "CZ", "CZE", "DA"), ("Turkey", "TR", "TUR", "NE"), ("Japan", None, None, "NE"),
        ("European Union", None, None, "NEZNANO"), ("Other European countries", None, None, "NEZNANO"),
    ])


def test_small_dimensions(wh):
    seasons = {12: "Zima", 3: "Pomlad", 6: "Poletje", 9: "Jesen"}
    months = [(202000 + m, 2020, m, (m + 2) // 3, seasons[m // 3 * 3 or 12]) for m in range(1, 13)]
    assert same(wh.time, months)
    assert [(r.sezona, r.meseci) for r in wh.seasons.orderBy("dim_sezona_sk").collect()] == [
        ("Zima", "12,1,2"), ("Pomlad", "3,4,5"), ("Poletje", "6,7,8"), ("Jesen", "9,10,11")]
    assert same(wh.origin_regions, [(1, "REG_001", "Azija"), (2, "REG_002", "Evropa")])
    assert same(wh.flat_locations, [(1, "Bled", "GORSKA", "GORSKA"), (2, "Kranj", "MESTNA", "MESTNA")])
