"""The yearly indicator sheet: year columns, parsed values, latest value per label.

The sheet has years as column headers on row 9 (flag columns without a header
in between) and one country or aggregate per row from row 11. It is small and
of fixed size, but every step is still a plain filter, join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.numbers import parse_local_number
from tabstar.sources.cells import label_rows, select_sheet, wide_by_year, year_columns
from tabstar.profile import DEFAULT_PROFILE, TourismProfile


def indicator_sheet(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    return select_sheet(cells, name=profile.indicator_sheet)


def indicator_years(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """``file_path, col_no, year`` of every row-9 header that is exactly four digits."""
    return year_columns(indicator_sheet(cells, profile), profile.indicator_year_row)


def parse_indicator_values(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every data-area cell of a year column with its value read as a local number."""
    p = profile
    sheet = indicator_sheet(cells, p)
    years = indicator_years(cells, p)
    body = sheet.where(F.col("row_no") >= p.indicator_first_row).join(F.broadcast(years), ["file_path", "col_no"])
    return body.select(
        "file_path", "row_no", "col_no", "year", "cell_text",
        parse_local_number("cell_text", p.indicator_missing).alias("value"),
    )


def indicator_labels(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Data rows: label cell non-blank after trimming and not a missing marker."""
    p = profile
    return label_rows(indicator_sheet(cells, p), p.indicator_first_row, p.indicator_label_col, p.indicator_missing)


def indicator_values(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """One row per data row and year whose cell parses: ``file_path, row_no, label, year, pps``."""
    labels = indicator_labels(cells, profile)
    vals = parse_indicator_values(cells, profile).where(F.col("value").isNotNull())
    return labels.join(vals, ["file_path", "row_no"]).select(
        "file_path", "row_no", "raw_label", "label", "year", F.col("value").alias("pps")
    )


def latest_by_row(values: DataFrame) -> DataFrame:
    """Per data row, the value of its greatest year with a value."""
    return values.groupBy("file_path", "row_no", "label", "raw_label").agg(
        F.max("year").alias("year"), F.max_by("pps", "year").alias("pps")
    )


def latest_indicator(values: DataFrame, label_col: str = "label") -> DataFrame:
    """Per label, the row with the greatest row number that has a value, and its latest year."""
    rows = latest_by_row(values)
    best = rows.groupBy(label_col).agg(F.max_by(F.struct("year", "pps"), F.struct("row_no")).alias("_b"))
    return best.select(F.col(label_col).alias("label"), F.col("_b.year").alias("year"), F.col("_b.pps").alias("pps"))


def indicator_wide(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE, prefix: str = "pps_") -> DataFrame:
    """One row per labelled data row with one raw text column per year, in ascending year order.

    The output columns depend on the years in the sheet, so the (bounded)
    list of year headers is read first.
    """
    p = profile
    years_df = indicator_years(cells, p)
    years = sorted({r["year"] for r in years_df.select("year").distinct().collect()})
    sheet = indicator_sheet(cells, p)
    wide = wide_by_year(sheet, years, years_df, p.indicator_first_row, p.indicator_label_col, prefix)
    return wide.select("row_no", "label", *[f"{prefix}{y}" for y in years])
