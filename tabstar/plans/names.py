"""Name-level reports over origin headers, indicator labels and the code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.plans import origins
from tabstar.plans.staging import data_sheet
from tabstar.profile import DEFAULT_PROFILE, TourismProfile
from tabstar.sources.cells import header_members


def list_header_members(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Origin columns of every workbook (row 3 from column F) with cleaned origin names."""
    p = profile
    return header_members(data_sheet(cells, p), p.header_row, p.first_origin_col, require_dot=False)


def header_names(cells: DataFrame, indicator_cells: DataFrame, codes: DataFrame | None,
                 profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every distinct name to match: header origins, raw indicator labels, and optionally code-list names."""
    heads = list_header_members(cells, profile).select("origin")
    return origins.all_names(heads, indicator_cells, codes, profile)


def normalize_name_keys(cells, indicator_cells, codes, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return origins.name_keys(header_names(cells, indicator_cells, codes, profile))


def canonical_country_names(cells, indicator_cells, codes, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return origins.canonical_names(header_names(cells, indicator_cells, None, profile), codes)


def classify_aggregates(cells, indicator_cells, codes, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    canon = canonical_country_names(cells, indicator_cells, codes, profile)
    return origins.classify_aggregates(canon, profile)


def classify_continents(cells, indicator_cells, codes, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    canon = canonical_country_names(cells, indicator_cells, codes, profile)
    return origins.classify_continents(canon, profile)


def country_attributes(cells, indicator_cells, codes, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    canon = canonical_country_names(cells, indicator_cells, codes, profile)
    return origins.country_attributes(canon, codes, profile)


def business_ids(origin_dim: DataFrame, locations: DataFrame, profile: TourismProfile = DEFAULT_PROFILE):
    """Business codes of the origin and location surrogate keys."""
    drz = origin_dim.select(F.lit(profile.origin_code[0]).alias("kind"), F.col("dim_drzava_sk").alias("sk"),
                            F.col("drzava_id").alias("code"))
    lok = locations.select(F.lit(profile.location_code[0]).alias("kind"), F.col("dim_lokacija_sk").alias("sk"),
                           F.col("lokacija_id").alias("code"))
    return drz.unionByName(lok).select("kind", F.col("sk").cast("int").alias("sk"), "code")
