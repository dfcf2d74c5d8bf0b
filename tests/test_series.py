"""Forecasts, unusual months, report dates and purchasing power on made-up series, against plain Python."""

import math
import random
from datetime import date, datetime
from statistics import median

import numpy as np
import pandas as pd
import pytest

from tabstar.plans.effects import _moments, purchasing_power_effect
from tabstar.plans.series import forecast_overnights, unusual_months
from tabstar.plans.vintages import revision_triangle

FACT = "time_id long, country_id long, municipality_id long, arrivals long, overnights long"
MONTHS = [y * 100 + m for y in range(2019, 2024) for m in range(1, 13)]


@pytest.fixture(scope="module")
def series():
    """Three seasonal municipalities with two countries each; the second has a month ten times too high."""
    rng = random.Random(4)
    rows = []
    for place in (1, 2, 3):
        for t in MONTHS:
            usual = 100 * place * (2 + math.sin(t % 100 / 12 * 2 * math.pi)) * (10 if (place, t) == (2, 202105) else 1)
            rows += [(t, c, place, round(usual * rng.uniform(0.9, 1.1)), round(2 * usual * rng.uniform(0.9, 1.1))) for c in (1, 2)]
    # A new municipality with two months, one without any value, and one that ended long ago.
    return rows + [(202211, 1, 4, 5, 0), (202212, 1, 4, 5, 40), (202301, 1, 5, 9, None), (201901, 1, 6, 9, 9)]


def test_forecast(spark, series):
    found = {(r.municipality_id, r.time_id): r for r in forecast_overnights(spark.createDataFrame(series, FACT)).collect()}
    assert {m for m, _ in found} == {1, 2, 3, 4} and len(found) == 48
    actual = {(p, t): sum(r[4] for r in series if r[0] == t and r[2] == p) for p in (1, 2, 3) for t in MONTHS}
    ahead = [k for k in actual if k[1] > 202300]
    assert all(found[k].actual == actual[k] for k in ahead) and found[4, 202301].actual is None
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in found.values())
    assert sum(abs(found[k].forecast - actual[k]) for k in ahead) <= sum(abs(actual[k[0], k[1] - 100] - actual[k]) for k in ahead)
    # What comes after the last month changes nothing.
    cut = spark.createDataFrame([r if r[0] < 202300 else (*r[:4], 1) for r in series], FACT)
    assert {k: r.forecast for k, r in found.items()} == {(r.municipality_id, r.time_id): r.forecast for r in forecast_overnights(cut, 202212).collect()}


def test_unusual_months(spark, series):
    found = {(r.measure, r.municipality_id, r.time_id): (r.value, r.ratio, r.score) for r in unusual_months(spark.createDataFrame(series, FACT)).collect()}
    want = {}
    for measure, column in (("arrivals", 3), ("overnights", 4)):
        for place in range(1, 7):
            values = {}
            for r in series:
                if r[2] == place and r[column] is not None:
                    values[r[0]] = values.get(r[0], 0) + r[column]
            x = {t: math.log1p(v) for t, v in values.items()}
            flat = {t: x[t] - median(x[u] for u in x if u // 100 == t // 100) for t in x}
            rest = {t: flat[t] - median(flat[u] for u in x if u % 100 == t % 100) for t in x}
            spread = max(0.05, median(map(abs, rest.values()))) if rest else 1
            want |= {(measure, place, t): (values[t], math.exp(r), r / spread) for t, r in rest.items() if abs(r / spread) > 6}
    assert ("arrivals", 2, 202105) in found and found.keys() == want.keys()
    assert all(found[k] == pytest.approx(want[k]) for k in want)


def test_revision_triangle(spark):
    """Every report date and month against a look at all versions."""
    rng = random.Random(2)
    time = lambda: datetime(2023, rng.randint(1, 9), rng.choice([1, 1, 15]), rng.choice([0, 12]))
    versions = []
    for i in range(300):
        start, end = sorted([time(), time()])
        versions.append((rng.choice(["arrivals", "overnights"]), rng.choice([202212, 202303, 202306]), 1, i, rng.choice([None, 5, i]), rng.choice([None, start]), rng.choice([None, end])))
    schema = "measure string, time_id long, country_id long, municipality_id long, value long, valid_from timestamp_ntz, valid_to timestamp_ntz"
    found = {tuple(r) for r in revision_triangle(spark.createDataFrame(versions, schema)).collect()}
    times = [t for v in versions for t in v[5:] if t]
    dates = [datetime(2023, m, 1) for m in range(1, 12)]
    dates = [d for d in dates if d >= min(times) and d <= min(x for x in dates if x >= max(times))]
    want = set()
    for d in dates:
        for key in {v[:2] for v in versions}:
            held = [v[4] for v in versions if v[:2] == key and (v[5] is None or v[5] <= d) and (v[6] is None or v[6] > d)]
            year, month = divmod(key[1], 100)
            if held and datetime(year + month // 12, month % 12 + 1, 1) <= d:
                values = [v for v in held if v is not None]
                want.add((date(d.year, d.month, 1), *key, sum(values) if values else None, len(values)))
    assert found == want and len(want) > 20
    still = spark.createDataFrame([("arrivals", 202212, 1, 1, 5, None, None)], schema)
    assert revision_triangle(still).count() == revision_triangle(still.limit(0)).count() == 0


def test_purchasing_power_effect(spark):
    """One regression with a column for every constant gives the same slope."""
    rng = np.random.default_rng(1)
    pps = {(y, c): float(rng.uniform(50, 150)) for y in range(2019, 2024) for c in range(1, 7)}
    rows = [(y * 100 + 5, c, m, int(500 * m * (pps[y, c] / 100) ** 1.5 * rng.uniform(0.5, 2)), None) for y, c in pps for m in (1, 2) if rng.random() < 0.9]
    rows += [(201905, 1, 3, 7, 9), (202005, 9, 3, 7, 9), (202105, 1, 3, 0, None)]
    panel = spark.createDataFrame([(y, c, p) for (y, c), p in pps.items()] + [(2020, 9, None)], "leto int, country_id long, pps double")
    places = spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], "municipality_id long, obcina string, region_id long")
    regions = spark.createDataFrame([(1, "MESTNA"), (2, "GORSKA")], "region_id long, tip_destinacije string")
    found = {(r.measure, r.tip_destinacije): (r.effect, r.observations) for r in purchasing_power_effect(spark.createDataFrame(rows, FACT), panel, places, regions).collect()}
    used = [r for r in rows if r[2] < 3]
    groups = [sorted({key(r) for r in used}) for key in (lambda r: (r[2], r[1]), lambda r: (r[2], r[0]))]
    design = [[math.log(pps[r[0] // 100, r[1]]), *((r[2], r[1]) == g for g in groups[0]), *((r[2], r[0]) == g for g in groups[1])] for r in used]
    slope = np.linalg.lstsq(np.array(design, float), np.log([r[3] for r in used]), rcond=None)[0][0]
    assert found == {("arrivals", "MESTNA"): (pytest.approx(slope), len(used)), ("arrivals", "GORSKA"): (None, 1), ("overnights", "GORSKA"): (None, 1)}


def test_municipalities_are_cleared_of_their_constants_together():
    """Both have the same two countries and years; each gives the moments it has alone."""
    one = pd.DataFrame({"measure": "arrivals", "leto": [2020, 2020, 2021, 2021], "country_id": [1, 2, 1, 2], "pps": [90.0, 110, 100, 105], "value": [5, 9, 8, 7]})
    places = [one.assign(municipality_id=m, value=one["value"] ** m) for m in (1, 2)]
    together = _moments(pd.concat(places))
    assert len(together) == 2
    pd.testing.assert_frame_equal(together, pd.concat([_moments(p) for p in places], ignore_index=True))
