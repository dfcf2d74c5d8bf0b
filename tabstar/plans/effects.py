"""How guests react to the purchasing power of their country."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEASURES = ("arrivals", "overnights")
# Purchasing power that varies less than this, relative to its size, after the constants is taken not to vary.
LEAST_VARIATION = 1e-9
# Municipalities with neighbouring keys that are cleared of their constants together.
PLACES_TOGETHER = 100


def remainder(values: np.ndarray, place: np.ndarray, country: np.ndarray, year: np.ndarray) -> np.ndarray:
    """What is left of each column of ``values`` once every country and every year of a place has a constant of its own.

    Countries are taken out by their means. What the years add to that is a small system of equations for each place,
    as wide as there are years; those of all places are solved together.
    """
    place, year = pd.factorize(place)[0], pd.factorize(year)[0]
    years, pair = year.max() + 1, pd.factorize(place * (country.max() + 1) + country)[0]
    size = np.bincount(pair).astype(float)

    def less_means(x: np.ndarray) -> np.ndarray:
        return x - (np.bincount(pair, x) / size)[pair]

    def per_year(x: np.ndarray) -> np.ndarray:
        return np.bincount(place * years + year, x, (place.max() + 1) * years).reshape(-1, years)

    system = np.stack([per_year(less_means((year == y).astype(float))) for y in range(years)], axis=2)
    inverse = np.linalg.pinv(system, rcond=LEAST_VARIATION, hermitian=True)
    left = []
    for x in map(less_means, values.T):
        constants = np.einsum("pij,pj->pi", inverse, per_year(x))
        left.append(less_means(x - constants[place, year]))
    return np.column_stack(left)


def _moments(panel: pd.DataFrame) -> pd.DataFrame:
    """Each municipality's share in the sums that give the slope."""
    logs = np.log(panel[["pps", "value"]].to_numpy(float))
    x, y = remainder(logs, panel["municipality_id"].to_numpy(), pd.factorize(panel["country_id"])[0], panel["leto"].to_numpy()).T
    terms = panel[["measure", "municipality_id"]].assign(xx=x * x, xy=x * y, size=logs[:, 0] ** 2, observations=1)
    return terms.groupby(["measure", "municipality_id"], as_index=False).sum()


def purchasing_power_effect(fact: DataFrame, panel: DataFrame, municipalities: DataFrame, regions: DataFrame) -> DataFrame:
    """The elasticity of both measures per destination type, by least squares.

    Constants for each municipality and country, and for each municipality and year, take out what is usual between
    the two and what a year did to all guests. They concern one municipality each, with a few hundred rows, so a
    hundred municipalities at a time are cleared of them. The slope follows from sums over municipalities.
    """
    yearly = fact.groupBy(F.floor(F.col("time_id") / 100).cast("int").alias("leto"), "country_id", "municipality_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    rows = yearly.unpivot(["leto", "country_id", "municipality_id"], list(MEASURES), "measure", "value").where("value > 0")
    rows = rows.join(F.broadcast(panel.where("pps > 0").select("leto", "country_id", "pps")), ["leto", "country_id"])
    moments = rows.groupBy("measure", F.floor(F.col("municipality_id") / PLACES_TOGETHER)).applyInPandas(_moments, "measure string, municipality_id bigint, xx double, xy double, size double, observations bigint")
    types = municipalities.join(regions.select("region_id", "tip_destinacije"), "region_id").select("municipality_id", "tip_destinacije")
    summed = moments.join(F.broadcast(types), "municipality_id").groupBy("measure", "tip_destinacije").agg(*[F.sum(c).alias(c) for c in ("xx", "xy", "size", "observations")])
    effect = F.when(F.col("xx") > LEAST_VARIATION * F.col("size"), F.col("xy") / F.col("xx"))
    return summed.select("measure", "tip_destinacije", effect.alias("effect"), "observations")
