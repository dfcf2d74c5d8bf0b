"""The whole chain on a hand-made pair of cross-tabs with known results."""

from pyspark.sql import functions as F

from small_workbooks import INDICATOR_ROWS, cells, codes, indicator
from tabstar.plans import staging
from tabstar.plans.warehouse import Warehouse
from tabstar.sources.tables import TourismInputs


def warehouse(spark, with_indicator=True):
    ind = indicator(spark, INDICATOR_ROWS if with_indicator else {})
    return Warehouse(TourismInputs(tourism_cells=cells(spark), indicator_cells=ind, country_codes=codes(spark)))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_model_fact(spark):
    wh = warehouse(spark)
    countries = {r["drzava"]: r["country_id"] for r in wh.countries.collect()}
    munis = {r["obcina"]: r["municipality_id"] for r in wh.municipalities.collect()}
    assert munis == {"Bled": 1, "Kranj": 2}
    assert countries == {"Austria": 1, "Czechia": 2}
    got = sorted(tuple(r) for r in wh.fact.collect())
    a, c = countries["Austria"], countries["Czechia"]
    bled, kranj = munis["Bled"], munis["Kranj"]
    assert got == sorted([
        (202001, a, bled, 10, 25),
        (202001, c, bled, None, 12),
        (202001, a, kranj, 0, 0),
        (202002, a, bled, 7, None),
        (202002, c, bled, 3, 6),
    ])


def test_mixed_fact_without_indicator(spark):
    wh = warehouse(spark, with_indicator=False)
    rows = wh.mixed_fact.collect()
    assert len(rows) == 9
    assert all(r["pps"] is None for r in rows)


def test_latest_indicator_and_countries(spark):
    wh = warehouse(spark)
    pps = {r["drzava"]: r["pps"] for r in wh.countries.collect()}
    assert pps == {"Austria": 118.0, "Czechia": 90.5}
    origins = {r["drzava_kanonicna"]: r for r in wh.origins.collect()}
    assert origins["Turkey"]["source_eurostat"] == 1 and origins["Turkey"]["source_surs"] == 0
    assert origins["Other European countries"]["je_agregat"] == 1
    assert origins["Other European countries"]["eu_clanica"] == "NEZNANO"
    assert origins["European Union"]["je_agregat"] == 1
    assert "Japan" not in origins
    keys = [r["dim_drzava_sk"] for r in sorted(origins.values(), key=lambda r: r["dim_drzava_sk"])]
    assert keys == list(range(1, len(keys) + 1))
    agg_flags = [r["je_agregat"] for r in sorted(origins.values(), key=lambda r: r["dim_drzava_sk"])]
    assert agg_flags == sorted(agg_flags)


def test_calendar_with_extra_years(spark):
    wh = warehouse(spark)
    cal = wh.calendar.collect()
    years = sorted(r["leto"] for r in cal if r["granularnost"] == "LETO")
    months = [r for r in cal if r["granularnost"] == "MESEC"]
    assert years == [2019, 2020]
    assert len(months) == 12
    order = [r["cas_id"] for r in sorted(cal, key=lambda r: r["dim_cas_sk"])]
    assert order == sorted(order) and order[0] == 201900 and order[1] == 202000


def test_locations_and_regions(spark):
    wh = warehouse(spark)
    locs = {r["lokacija_naziv"]: r for r in wh.locations.collect()}
    assert set(locs) == {"Bled", "Kranj", "SLOVENIJA"}
    assert locs["SLOVENIJA"]["nivo"] == "DRZAVA" and locs["SLOVENIJA"]["tip_destinacije"] == "NACIONALNO"
    assert locs["Bled"]["tip_destinacije"] == "GORSKA" and locs["Kranj"]["tip_destinacije"] == "MESTNA"
    assert [r["regija"] for r in wh.regions.orderBy("region_id").collect()] == ["GORSKA", "MESTNA", "NACIONALNO"]


def test_fact_laws(spark):
    wh = warehouse(spark)
    fact = wh.fact
    assert fact.count() == fact.select("time_id", "country_id", "municipality_id").distinct().count()
    long = wh.measures_model.groupBy("measure").agg(F.sum("value").alias("s")).collect()
    sums = {r["measure"]: r["s"] for r in long}
    totals = fact.agg(F.sum("arrivals"), F.sum("overnights")).collect()[0]
    assert (totals[0], totals[1]) == (sums["arrivals"], sums["overnights"])


def test_national_rows_are_found_without_gathering_all_others(spark, monkeypatch):
    monkeypatch.setattr(staging, "ROW_LABELS_BROADCAST_ROWS", 1)
    wh = warehouse(spark)
    national = sorted(map(str, wh.observations.where(F.col("location") == wh.profile.national_label).collect()))
    monkeypatch.setattr(staging, "ROW_LABELS_BROADCAST_ROWS", 2)
    found = wh.national_observations
    assert national and sorted(map(str, found.collect())) == national
    assert "collect_list" not in plan(found)
