"""Country-of-origin names: matching keys, canonical names, classification and dimensions.

Names come from two sources that spell countries differently: Slovenian
origin headers of the tourism workbooks and English labels of the indicator
sheet. Both are conformed to one canonical English name through the country
code list (exact Slovenian name first, then a matching key over English names
and aliases), then classified by keyword rules. The code list is a bounded
table of countries, so it is broadcast to every lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.classify import continent, eu_status, europe_label, is_aggregate
from tabstar.functions.numbers import business_id
from tabstar.functions.text import clean_text, fold_text, match_key
from tabstar.operators.keys import dense_keys
from tabstar.plans.indicator import indicator_sheet, indicator_values, latest_by_row
from tabstar.profile import DEFAULT_PROFILE, TourismProfile


def name_keys(names: DataFrame, col: str = "name") -> DataFrame:
    """Trimmed, folded and accent-free matching forms of each name."""
    return names.select(
        F.col(col).alias("name"),
        clean_text(col).alias("trimmed"),
        fold_text(col).alias("folded"),
        match_key(col).alias("match_key"),
    )


def key_catalog(codes: DataFrame) -> DataFrame:
    """Matching key -> canonical English name, from every ``name_en`` and alias."""
    own = codes.select(match_key("name_en").alias("key"), F.col("name_en"), F.lit(0).alias("_alias"))
    alias = codes.select(F.explode("aliases").alias("_a"), "name_en").select(
        match_key("_a").alias("key"), "name_en", F.lit(1).alias("_alias")
    )
    both = own.unionByName(alias).where(F.col("key") != "")
    # Prefer an English name's own key over another country's alias.
    return both.groupBy("key").agg(F.min_by("name_en", F.struct("_alias", "name_en")).alias("canonical_en"))


def translation_table(codes: DataFrame) -> DataFrame:
    """Slovenian name -> English name, exact."""
    return codes.where(F.col("name_sl").isNotNull()).groupBy("name_sl").agg(F.min("name_en").alias("name_en"))


def canonicalize(df: DataFrame, col: str, codes: DataFrame, translate: bool = True) -> DataFrame:
    """Add ``translated`` and ``canonical`` for the names in ``col``.

    ``translated`` is the English name whose Slovenian name equals the trimmed
    name exactly, else the trimmed name; ``canonical`` is the English name whose
    matching key (or an alias's) equals the key of ``translated``, else
    ``translated``.
    """
    out = df.withColumn("_trim", clean_text(col))
    if translate:
        tr = translation_table(codes).select(F.col("name_sl").alias("_trim"), F.col("name_en").alias("_tr"))
        out = out.join(F.broadcast(tr), "_trim", "left").withColumn("translated", F.coalesce("_tr", "_trim"))
        out = out.drop("_tr")
    else:
        out = out.withColumn("translated", F.col("_trim"))
    cat = key_catalog(codes).select(F.col("key").alias("_key"), "canonical_en")
    out = out.withColumn("_key", match_key("translated")).join(F.broadcast(cat), "_key", "left")
    return out.withColumn("canonical", F.coalesce("canonical_en", "translated")).drop("_trim", "_key", "canonical_en")


def all_names(origins: DataFrame, indicator_cells: DataFrame, codes: DataFrame | None,
              profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct origin names, raw indicator column-A texts from the first data row, and code-list names."""
    p = profile
    ind = indicator_sheet(indicator_cells, p).where(
        (F.col("row_no") >= p.indicator_first_row) & (F.col("col_no") == p.indicator_label_col)
    )
    parts = [origins.select(F.col("origin").alias("name")), ind.select(F.col("cell_text").alias("name"))]
    if codes is not None:
        parts.append(codes.select(F.col("name_en").alias("name")))
        parts.append(codes.select(F.explode("aliases").alias("name")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.where(F.col("name").isNotNull()).distinct()


def canonical_names(names: DataFrame, codes: DataFrame) -> DataFrame:
    """``name, translated, canonical, matched`` for every name."""
    out = canonicalize(names, "name", codes)
    known = codes.select(F.col("name_en").alias("canonical"), F.lit(True).alias("_known"))
    out = out.join(F.broadcast(known), "canonical", "left")
    return out.select("name", "translated", "canonical", F.coalesce("_known", F.lit(False)).alias("matched"))


def classify_aggregates(canon: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return canon.select("name", "canonical", is_aggregate("canonical", profile).alias("is_aggregate"))


def classify_continents(canon: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    c = canon.select("canonical").distinct()
    cont = continent("canonical", profile)
    return c.select("canonical", cont.alias("continent"), europe_label(cont, profile).alias("europe_label"))


def country_attributes(canon: DataFrame, codes: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """ISO codes and EU status of each distinct canonical name."""
    c = canon.select("canonical").distinct().withColumn("_agg", is_aggregate("canonical", profile))
    attrs = codes.select(F.col("name_en").alias("canonical"), "iso2", "iso3", "eu_member")
    out = c.join(F.broadcast(attrs), "canonical", "left")
    return out.select(
        "canonical",
        F.when(~F.col("_agg"), F.col("iso2")).alias("iso2"),
        F.when(~F.col("_agg"), F.col("iso3")).alias("iso3"),
        eu_status("eu_member", "_agg", profile).alias("eu_clanica"),
    )


def tourism_origin_names(origins: DataFrame) -> DataFrame:
    """Distinct origin names of the model origin columns."""
    return origins.select("origin").where(F.col("origin") != "").distinct()


def indicator_member_labels(indicator_cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Indicator labels (trimmed) of rows that have at least one readable year value."""
    return indicator_values(indicator_cells, profile).select("label").distinct()


def build_origins(origins: DataFrame, indicator_cells: DataFrame, codes: DataFrame,
                  profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Conformed country-of-origin dimension, real countries first, then aggregates, each by name."""
    p = profile
    surs = canonicalize(tourism_origin_names(origins), "origin", codes).select(
        "canonical", F.col("origin").alias("name_sl"), F.lit(1).alias("surs"), F.lit(0).alias("eurostat")
    )
    euro = canonicalize(indicator_member_labels(indicator_cells, p), "label", codes, translate=False).select(
        "canonical", F.lit(None).cast("string").alias("name_sl"), F.lit(0).alias("surs"), F.lit(1).alias("eurostat")
    )
    both = surs.unionByName(euro).withColumn("_low", F.lower("canonical"))
    members = both.groupBy("_low").agg(
        F.min_by("canonical", F.struct(-F.col("surs"), F.col("canonical"))).alias("drzava_kanonicna"),
        F.min("name_sl").alias("drzava_naziv_sl"),
        F.max("surs").alias("source_surs"),
        F.max("eurostat").alias("source_eurostat"),
    )
    attrs = codes.select(F.col("name_en").alias("drzava_kanonicna"), "iso2", "iso3", "eu_member")
    members = members.join(F.broadcast(attrs), "drzava_kanonicna", "left")
    agg = is_aggregate("drzava_kanonicna", p)
    members = members.withColumn("je_agregat", agg.cast("int"))
    keyed = dense_keys(members, [F.col("je_agregat"), F.col("drzava_kanonicna")], "dim_drzava_sk", key_type="int")
    prefix, width = p.origin_code
    return keyed.select(
        "dim_drzava_sk",
        business_id("dim_drzava_sk", prefix, width).alias("drzava_id"),
        "drzava_kanonicna",
        "drzava_naziv_sl",
        F.col("drzava_kanonicna").alias("drzava_naziv_en"),
        F.col("source_surs").cast("int").alias("source_surs"),
        F.col("source_eurostat").cast("int").alias("source_eurostat"),
        F.when(F.col("je_agregat") == 0, F.col("iso2")).alias("iso2"),
        F.when(F.col("je_agregat") == 0, F.col("iso3")).alias("iso3"),
        eu_status("eu_member", F.col("je_agregat") == 1, p).alias("eu_clanica"),
        continent("drzava_kanonicna", p).alias("regija_izvora"),
        "je_agregat",
    )


def build_origin_regions(origin_dim: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    regions = origin_dim.select("regija_izvora").distinct()
    keyed = dense_keys(regions, [F.col("regija_izvora")], "dim_regija_sk", key_type="int")
    prefix, width = profile.region_code
    return keyed.select(
        "dim_regija_sk", business_id("dim_regija_sk", prefix, width).alias("regija_id"), "regija_izvora"
    )


def build_countries(origin_dim: DataFrame, indicator_cells: DataFrame, codes: DataFrame,
                    profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Model countries: real origin countries of the tourism data with a Europe label and latest indicator."""
    p = profile
    members = origin_dim.where((F.col("source_surs") == 1) & (F.col("je_agregat") == 0)).select(
        F.col("drzava_kanonicna").alias("drzava"), "regija_izvora"
    )
    rows = latest_by_row(indicator_values(indicator_cells, p))
    rows = canonicalize(rows, "label", codes, translate=False).withColumn("_low", F.lower("canonical"))
    pps = rows.groupBy("_low").agg(F.max_by("pps", "row_no").alias("pps"))
    out = members.withColumn("_low", F.lower("drzava")).join(F.broadcast(pps), "_low", "left")
    keyed = dense_keys(out, [F.col("drzava")], "country_id")
    return keyed.select(
        "country_id",
        "drzava",
        europe_label("regija_izvora", p).alias("regija_evrope"),
        F.col("pps").cast("double").alias("pps"),
        F.col("pps").cast("double").alias("gdp_per_capita"),
    )


def country_lookup(countries: DataFrame, codes: DataFrame) -> DataFrame:
    """Slovenian origin name -> model ``country_id`` (exact name, then English name)."""
    tr = translation_table(codes)
    return tr.join(countries.select(F.col("drzava").alias("name_en"), "country_id"), "name_en").select(
        F.col("name_sl").alias("origin"), "country_id"
    )


__all__ = ["fold_text", "name_keys"]
