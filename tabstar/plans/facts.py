"""Measure loaders and fact tables.

The model loader turns every origin cell of every data row into a keyed
observation ``(measure, time_id, municipality_id, country_id, value)`` and
drops anything that misses a dimension. The model fact merges both measures
into one row per key with a single aggregation: partial aggregation runs
before the shuffle, so repeated keys (copies of a workbook) and hot keys are
combined map-side, and a key that arrives with two different values fails the
job instead of being silently double counted.

The staging loader keeps unmatched rows with null keys, and the staging fact
joins the measures the relational way, null keys equal, as the staging layer
is defined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.classify import measure_of_path
from tabstar.functions.numbers import parse_count
from tabstar.functions.periods import MONTH_CODE, period_month, period_year, period_key
from tabstar.operators.joins import lookup_key, merge_null_safe, bounded_broadcast
from tabstar.operators.storage import materialize
from tabstar.plans.staging import label_values, value_cells
from tabstar.profile import DEFAULT_PROFILE, TourismProfile

FACT_KEYS = ["time_id", "country_id", "municipality_id"]
STAGING_KEYS = ["dim_cas_sk", "dim_lokacija_sk", "dim_drzava_sk"]


def with_values(obs: DataFrame) -> DataFrame:
    """Observations whose cell reads as a whole number, with ``value`` bigint."""
    return obs.withColumn("value", parse_count("cell_text")).where(F.col("value").isNotNull())


def with_time_id(obs: DataFrame) -> DataFrame:
    valid = F.col("period").rlike(MONTH_CODE)
    return obs.withColumn(
        "time_id", F.when(valid, period_key(period_year("period"), period_month("period")))
    )


def keyed_rows(rows: DataFrame, time_dim: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Data rows with their model keys: ``time_id`` (null unless a month of the time dimension) and municipality.

    Keys are looked up once per sheet row, not once per cell.
    """
    r = with_time_id(rows)
    # The time dimension holds at most twelve rows per year: a bounded broadcast.
    months = time_dim.select("time_id", F.lit(True).alias("_known_month"))
    r = r.join(F.broadcast(months), "time_id", "left")
    r = lookup_key(r, municipalities, [(F.col("location"), "obcina")], ["municipality_id"], how="left")
    return r.select(
        "file_path", "row_no", F.when(F.col("_known_month"), F.col("time_id")).alias("time_id"),
        F.col("_known_month").isNotNull().alias("known_month"), "municipality_id",
    )


def keyed_columns(origins: DataFrame, countries_by_origin: DataFrame,
                  profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Origin columns with the measure of their workbook and the model country of their header."""
    c = origins.withColumn("measure", measure_of_path("file_path", profile))
    # One row per Slovenian name of the code list: bounded by the list.
    c = c.join(F.broadcast(countries_by_origin.select("origin", "country_id")), "origin", "left")
    return c.select("file_path", "col_no", "measure", "country_id")


def keyed_cells(cells: DataFrame, rows_k: DataFrame, cols_k: DataFrame,
                profile: TourismProfile = DEFAULT_PROFILE, loadable: bool = False) -> DataFrame:
    """Every origin cell of every data row with its model keys, value and the reason it cannot load (or null).

    Reasons, first that applies: ``missing_value``, ``bad_period``, ``unknown_location``, ``unknown_origin``.
    With ``loadable`` only cells without a reason are returned; the others are left out before any shuffle.
    """
    value = parse_count("cell_text", profile.missing_markers)
    vals = value_cells(cells, profile).select("file_path", "row_no", "col_no", value.alias("value"))
    cols_k = cols_k.where(F.col("measure").isNotNull())
    if loadable:
        vals = vals.where("value is not null")
        rows_k = rows_k.where("known_month and municipality_id is not null")
        cols_k = cols_k.where("country_id is not null")
    # By municipality alone, most reports on the fact need no other shuffle. Unknown municipalities would be one group.
    v = label_values(vals, rows_k, cols_k, ["municipality_id"] if loadable else ["time_id", "municipality_id"])
    reason = (
        F.when(F.col("value").isNull(), F.lit("missing_value"))
        .when(~F.col("known_month"), F.lit("bad_period"))
        .when(F.col("municipality_id").isNull(), F.lit("unknown_location"))
        .when(F.col("country_id").isNull(), F.lit("unknown_origin"))
    )
    return v.select("measure", "file_path", "row_no", "col_no", "time_id", "municipality_id", "country_id", "value",
                    reason.alias("reason"))


def _conflict_checked(lo, hi, what):
    msg = F.concat(F.lit(f"conflicting {what} values for key "), F.col("time_id").cast("string"), F.lit("/"),
                   F.col("country_id").cast("string"), F.lit("/"), F.col("municipality_id").cast("string"))
    return F.when(lo != hi, F.raise_error(msg)).otherwise(lo)


def load_measures_model(keyed: DataFrame) -> DataFrame:
    """Keyed long rows per measure; identical repeats count once, conflicting values fail the job."""
    grouped = keyed.where(F.col("reason").isNull()).groupBy("measure", *FACT_KEYS).agg(
        F.min("value").alias("_lo"), F.max("value").alias("_hi")
    )
    return grouped.select(
        "measure",
        F.col("time_id").cast("bigint").alias("time_id"),
        F.col("municipality_id").cast("bigint").alias("municipality_id"),
        F.col("country_id").cast("bigint").alias("country_id"),
        _conflict_checked(F.col("_lo"), F.col("_hi"), "measure").cast("bigint").alias("value"),
    )


def pivot_measures(long: DataFrame, measures=("arrivals", "overnights")) -> DataFrame:
    """One row per fact key with one column per measure (null when the measure has no row)."""
    aggs = [F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in measures]
    return long.groupBy(*FACT_KEYS).agg(*aggs)


def build_fact(keyed: DataFrame, measures=("arrivals", "overnights")) -> DataFrame:
    """Model fact: one row per (time_id, country_id, municipality_id) with arrivals and overnights.

    One aggregation straight from the keyed cells: per key and measure the
    minimum and maximum value must agree (identical copies collapse, conflicts
    raise), so loading and merging the measures share one shuffle, and partial
    aggregation combines copies before it.
    """
    aggs = []
    for m in measures:
        v = F.when(F.col("measure") == m, F.col("value"))
        aggs += [F.min(v).alias(f"_{m}_lo"), F.max(v).alias(f"_{m}_hi")]
    grouped = keyed.where(F.col("reason").isNull()).groupBy(*FACT_KEYS).agg(*aggs)
    cols = [F.col(k).cast("bigint").alias(k) for k in FACT_KEYS]
    for m in measures:
        cols.append(_conflict_checked(F.col(f"_{m}_lo"), F.col(f"_{m}_hi"), m).cast("bigint").alias(m))
    return grouped.select(*cols)


def observed_fact(keyed: DataFrame, measures=("arrivals", "overnights")):
    """The fact plus two observations filled while it is computed, for the dropped-rows report.

    Returns ``(fact, inputs, outputs)``: ``inputs`` counts the keyed cells per
    measure by drop reason (and the candidates that load), ``outputs`` counts
    the non-null measure values of the fact. No extra pass over the data.
    """
    from pyspark.sql import Observation

    inputs, outputs = Observation("fact_inputs"), Observation("fact_outputs")
    exprs = []
    for m in measures:
        is_m = F.col("measure") == m
        exprs.append(F.count(F.when(is_m, 1)).alias(f"{m}__present"))
        exprs.append(F.count(F.when(is_m & F.col("reason").isNull(), 1)).alias(f"{m}__candidates"))
        for r in ("missing_value", "bad_period", "unknown_location", "unknown_origin"):
            exprs.append(F.count(F.when(is_m & (F.col("reason") == r), 1)).alias(f"{m}__{r}"))
    fact = build_fact(keyed.observe(inputs, *exprs), measures)
    fact = fact.observe(outputs, *[F.count(F.col(m)).alias(m) for m in measures])
    return fact, inputs, outputs


def load_measures_staging(cells: DataFrame, rows: DataFrame, columns: DataFrame, calendar: DataFrame, locations: DataFrame,
                          origin_dim: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per value cell with nullable staging keys; national rows and copies are kept.

    Keys are looked up once per sheet row and column, not once per cell, so the cells need no shuffle.
    """
    months = calendar.where(F.col("granularnost") == profile.grain_month)
    keyed_rows = lookup_key(rows, months, [(F.col("period"), "oznaka_casa")], ["dim_cas_sk"])
    keyed_rows = lookup_key(keyed_rows, locations, [(F.col("location"), "lokacija_naziv")], ["dim_lokacija_sk"])
    slo = origin_dim.where(F.col("drzava_naziv_sl").isNotNull())
    columns = columns.withColumn("measure", measure_of_path("file_path", profile)).where(F.col("measure").isNotNull())
    keyed_columns = lookup_key(columns, slo, [(F.col("origin"), "drzava_naziv_sl")], ["dim_drzava_sk"])
    vals = with_values(value_cells(cells, profile)).drop("cell_text")
    keyed_rows = keyed_rows.select("file_path", "row_no", "dim_cas_sk", "dim_lokacija_sk")
    keyed_columns = keyed_columns.select("file_path", "col_no", "measure", "dim_drzava_sk")
    keyed = label_values(vals, keyed_rows, keyed_columns, ["dim_cas_sk", "dim_lokacija_sk"])
    return keyed.select(
        "measure",
        "file_path",
        "row_no",
        "col_no",
        F.col("dim_cas_sk").cast("bigint").alias("dim_cas_sk"),
        F.col("dim_lokacija_sk").cast("bigint").alias("dim_lokacija_sk"),
        F.col("dim_drzava_sk").cast("bigint").alias("dim_drzava_sk"),
        F.col("value").cast("bigint").alias("value"),
    )


def load_indicator(values: DataFrame, calendar: DataFrame, origin_dim: DataFrame,
                   profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Yearly indicator rows with the calendar's year key, the origin key by English name, no location."""
    years = calendar.where(F.col("granularnost") == profile.grain_year).select(
        F.col("leto").alias("year"), "dim_cas_sk"
    )
    out = values.join(F.broadcast(years), "year", "left")
    names = origin_dim.select(F.col("drzava_naziv_en").alias("label"), "dim_drzava_sk")
    out = out.join(bounded_broadcast(names), "label", "left")
    return out.select(
        "row_no",
        F.col("year").cast("int").alias("year"),
        "label",
        F.col("dim_cas_sk").cast("bigint").alias("dim_cas_sk"),
        F.col("dim_drzava_sk").cast("bigint").alias("dim_drzava_sk"),
        F.lit(None).cast("bigint").alias("dim_lokacija_sk"),
        F.col("pps").cast("double").alias("pps"),
    )


def build_mixed_fact(staging: DataFrame, indicator: DataFrame) -> DataFrame:
    """Staging fact: arrivals, overnights and the yearly indicator merged on nullable keys.

    Full outer joins with null keys equal and repeated keys multiplying, each
    output key the coalesced key of the joined sides.
    """
    staging = materialize(staging.select("measure", *STAGING_KEYS, "value"))
    arr = staging.where(F.col("measure") == "arrivals").select(*STAGING_KEYS, F.col("value").alias("prihodi"))
    ovn = staging.where(F.col("measure") == "overnights").select(*STAGING_KEYS, F.col("value").alias("prenocitve"))
    both = materialize(merge_null_safe(arr, ovn, STAGING_KEYS))
    pps = indicator.select(*STAGING_KEYS, "pps")
    out = merge_null_safe(both, pps, STAGING_KEYS)
    return out.select(
        *[F.col(k).cast("bigint").alias(k) for k in STAGING_KEYS],
        F.col("prihodi").cast("bigint").alias("prihodi"),
        F.col("prenocitve").cast("bigint").alias("prenocitve"),
        F.col("pps").cast("double").alias("pps"),
    )
