"""Calendar, time and season dimensions.

The staging calendar has one row per year seen in the data and twelve month
rows for every year from the first to the last month code, gaps included. The
model time dimension keeps the month rows keyed ``yyyymm``. Both are bounded
by the year range (at most 13 rows per year), so their global numbering runs
in one task by design.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.periods import (
    MONTH_CODE,
    month_name,
    period_code,
    period_key,
    period_month,
    period_year,
    quarter_of,
    season_of,
)
from tabstar.functions.numbers import business_id
from tabstar.functions.text import clean_text
from tabstar.operators.keys import dense_keys
from tabstar.plans.staging import data_sheet
from tabstar.profile import DEFAULT_PROFILE, TourismProfile


def period_codes(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Distinct trimmed, non-empty column-A texts of the data rows: ``code``."""
    p = profile
    a = data_sheet(cells, p).where((F.col("row_no") >= p.first_data_row) & (F.col("col_no") == p.period_col))
    code = clean_text("cell_text")
    return a.select(code.alias("code")).where(F.col("code") != "").distinct()


def parse_periods(codes: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Calendar attributes of each period code; invalid codes keep only ``code``."""
    y, m = period_year("code"), period_month("code")
    return codes.select(
        "code",
        y.alias("year"),
        m.alias("month"),
        F.when(m.isNotNull(), period_key(y, m)).alias("period_key"),
        quarter_of(m).alias("quarter"),
        season_of(m, profile.seasons).alias("season"),
        month_name(m, profile.month_names).alias("month_name"),
    )


def build_calendar(codes: DataFrame, extra_years: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Staging calendar from month codes (``code``) and extra years (``year``).

    Month rows: all twelve months of every year from the least to the greatest
    month-code year. Year rows: one per year with a month code or an extra year.
    Ordered by year, the year row before its months; ``dim_cas_sk`` numbers rows
    1..N in that order.
    """
    p = profile
    valid = codes.where(clean_text("code").rlike(MONTH_CODE)).select(period_year("code").alias("leto"))
    span = valid.agg(F.min("leto").alias("lo"), F.max("leto").alias("hi"))
    months = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("leto")
    ).select("leto", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("mesec"))
    month_rows = months.select(
        period_key("leto", "mesec").alias("cas_id"),
        period_code("leto", "mesec").alias("oznaka_casa"),
        F.col("leto").cast("int").alias("leto"),
        F.col("mesec").cast("int").alias("mesec"),
        month_name("mesec", p.month_names).alias("naziv_meseca"),
        quarter_of("mesec").cast("int").alias("kvartal"),
        season_of("mesec", p.seasons).alias("sezona"),
        F.lit(p.grain_month).alias("granularnost"),
    )
    years = valid.unionByName(extra_years.select(F.col("year").cast("int").alias("leto"))).distinct()
    year_rows = years.where(F.col("leto").isNotNull()).select(
        period_key("leto").alias("cas_id"),
        period_code("leto").alias("oznaka_casa"),
        F.col("leto").cast("int").alias("leto"),
        F.lit(None).cast("int").alias("mesec"),
        F.lit(None).cast("string").alias("naziv_meseca"),
        F.lit(None).cast("int").alias("kvartal"),
        F.lit(None).cast("string").alias("sezona"),
        F.lit(p.grain_year).alias("granularnost"),
    )
    cal = month_rows.unionByName(year_rows)
    cal = dense_keys(cal, [F.col("cas_id")], "dim_cas_sk", key_type="int")
    return cal.select(
        "dim_cas_sk",
        F.col("cas_id").cast("int").alias("cas_id"),
        "oznaka_casa",
        "leto",
        "mesec",
        "naziv_meseca",
        "kvartal",
        "sezona",
        "granularnost",
    )


def build_time(calendar: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Month rows of the calendar keyed by ``yyyymm``."""
    return calendar.where(F.col("granularnost") == profile.grain_month).select(
        F.col("cas_id").cast("bigint").alias("time_id"), "leto", "mesec", "kvartal", "sezona"
    )


def build_seasons(calendar: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Seasons present in the calendar with their months, in the profile's season order.

    ``meseci`` lists the months as text in season order (``12,1,2`` for winter).
    """
    p = profile
    order = {name: i + 1 for i, (name, _) in enumerate(p.seasons)}
    months = {name: ",".join(str(m) for m in ms) for name, ms in p.seasons}
    rank = F.create_map(*[x for n, i in order.items() for x in (F.lit(n), F.lit(i))])
    lists = F.create_map(*[x for n, s in months.items() for x in (F.lit(n), F.lit(s))])
    seen = calendar.where(F.col("sezona").isNotNull()).select("sezona").distinct()
    seen = seen.select(rank[F.col("sezona")].alias("_rank"), "sezona", lists[F.col("sezona")].alias("meseci"))
    seen = dense_keys(seen, [F.col("_rank")], "dim_sezona_sk", key_type="int")
    prefix, width = p.season_code
    return seen.select(
        "dim_sezona_sk", business_id("dim_sezona_sk", prefix, width).alias("sezona_id"), "sezona", "meseci"
    )
