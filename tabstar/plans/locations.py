"""Location dimensions: staging locations, flat locations, regions and municipalities.

Members are the distinct trimmed labels of column B; a few hundred per
country, so numbering them in one task is the right plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.classify import destination_type, location_level
from tabstar.functions.numbers import business_id
from tabstar.functions.text import clean_text
from tabstar.operators.keys import dense_keys, extend_keys
from tabstar.plans.staging import data_sheet
from tabstar.profile import DEFAULT_PROFILE, TourismProfile


def location_labels(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct trimmed, non-blank column-B labels of the data rows: ``location``."""
    p = profile
    b = data_sheet(cells, p).where((F.col("row_no") >= p.first_data_row) & (F.col("col_no") == p.location_col))
    return b.select(clean_text("cell_text").alias("location")).where(F.col("location") != "").distinct()


def classify_destinations(labels: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return labels.select(
        "location",
        destination_type("location", profile).alias("tip_destinacije"),
        location_level("location", profile).alias("nivo"),
    )


def build_locations(labels: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Staging locations sorted by code point, with level, country and destination type."""
    p = profile
    prefix, width = p.location_code
    keyed = dense_keys(labels, [F.col("location")], "dim_lokacija_sk", key_type="int")
    return keyed.select(
        "dim_lokacija_sk",
        business_id("dim_lokacija_sk", prefix, width).alias("lokacija_id"),
        F.col("location").alias("lokacija_naziv"),
        location_level("location", p).alias("nivo"),
        F.lit(p.country_label).alias("drzava"),
        F.lit(None).cast("string").alias("statisticna_regija"),
        destination_type("location", p).alias("tip_destinacije"),
    )


def local_members(locations: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return locations.where(F.col("nivo") == profile.level_local)


def build_flat_locations(locations: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Locations without the national row, renumbered; region equals the destination type."""
    loc = local_members(locations, profile).select(F.col("lokacija_naziv").alias("obcina"), "tip_destinacije")
    keyed = dense_keys(loc, [F.col("obcina")], "location_id")
    return keyed.select("location_id", "obcina", F.col("tip_destinacije").alias("regija"), "tip_destinacije")


def build_regions(locations: DataFrame) -> DataFrame:
    """Distinct destination types, the national one included, sorted and keyed."""
    types = locations.select("tip_destinacije").distinct()
    keyed = dense_keys(types, [F.col("tip_destinacije")], "region_id")
    return keyed.select("region_id", F.col("tip_destinacije").alias("regija"), "tip_destinacije")


def municipality_members(locations: DataFrame, regions: DataFrame, profile: TourismProfile = DEFAULT_PROFILE):
    loc = local_members(locations, profile).select(F.col("lokacija_naziv").alias("obcina"), "tip_destinacije")
    return loc.join(F.broadcast(regions.select("tip_destinacije", "region_id")), "tip_destinacije", "left").select(
        "obcina", "region_id"
    )


def build_municipalities(locations: DataFrame, regions: DataFrame, profile: TourismProfile = DEFAULT_PROFILE):
    """Locations without the national row, with the key of their region; sorted by name."""
    members = municipality_members(locations, regions, profile)
    keyed = dense_keys(members, [F.col("obcina")], "municipality_id")
    return keyed.select("municipality_id", "obcina", F.col("region_id").cast("bigint").alias("region_id"))


def extend_municipalities(existing: DataFrame, locations: DataFrame, regions: DataFrame,
                          profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Add municipalities not in ``existing`` after its largest key; existing keys never change."""
    members = municipality_members(locations, regions, profile)
    out = extend_keys(existing, members, "municipality_id", "obcina", [F.col("obcina")])
    return out.select("municipality_id", "obcina", F.col("region_id").cast("bigint").alias("region_id"))
