"""Readers over the cell table: one row per non-empty cell of a workbook.

A workbook arrives as ``(file_path, sheet_name, sheet_index, row_no, col_no,
cell_text)`` with 1-based positions. These functions select sheets and
ranges, promote header rows and reshape ranges into rows, all as filters and
aggregations that Spark pushes into the Parquet scan where it can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.text import clean_text, strip_outline

YEAR_HEADER = r"^[0-9]{4}$"


def select_sheet(cells: DataFrame, name: str | None = None, index: int | None = None) -> DataFrame:
    """Cells of one sheet, by name or by 1-based position (the first sheet by default)."""
    if name is not None:
        return cells.where(F.col("sheet_name") == name)
    return cells.where(F.col("sheet_index") == (index or 1))


def read_range(
    cells: DataFrame, first_row: int, cols: list[int], names: list[str] | None = None, last_row: int | None = None
) -> DataFrame:
    """Headerless positional read: one row per sheet row from ``first_row``, one text column per listed column.

    Rows with no cell in any listed column do not appear; a missing cell is null.
    """
    names = names or [f"c{c}" for c in cols]
    sel = cells.where((F.col("row_no") >= first_row) & F.col("col_no").isin(*cols))
    if last_row is not None:
        sel = sel.where(F.col("row_no") <= last_row)
    aggs = [F.max(F.when(F.col("col_no") == c, F.col("cell_text"))).alias(n) for c, n in zip(cols, names)]
    return sel.groupBy("file_path", "sheet_index", "row_no").agg(*aggs)


def header_cells(cells: DataFrame, header_row: int, first_col: int = 1) -> DataFrame:
    """The header row as ``(file_path, sheet_index, col_no, header)``."""
    return cells.where((F.col("row_no") == header_row) & (F.col("col_no") >= first_col)).select(
        "file_path", "sheet_index", "col_no", F.col("cell_text").alias("header")
    )


def header_members(cells: DataFrame, header_row: int, first_col: int, require_dot: bool = False) -> DataFrame:
    """Member columns of a cross-tab: ``(file_path, col_no, header, origin)``.

    Keeps header cells from ``first_col`` that are non-blank after trimming;
    ``origin`` is the header with its outline number removed and trimmed.
    """
    h = header_cells(cells, header_row, first_col)
    return h.where(clean_text("header") != "").select(
        "file_path", "col_no", "header", strip_outline("header", require_dot=require_dot).alias("origin")
    )


def year_columns(cells: DataFrame, header_row: int) -> DataFrame:
    """Header cells holding exactly four digits (no trimming): ``(file_path, col_no, year)``."""
    h = header_cells(cells, header_row)
    return h.where(F.col("header").rlike(YEAR_HEADER)).select(
        "file_path", "col_no", F.col("header").cast("int").alias("year")
    )


def label_rows(cells: DataFrame, first_row: int, label_col: int = 1, missing: tuple = ()) -> DataFrame:
    """Rows from ``first_row`` whose label cell is non-blank after trimming (and not a missing marker)."""
    lab = clean_text("cell_text")
    rows = cells.where((F.col("row_no") >= first_row) & (F.col("col_no") == label_col)).where(lab != "")
    if missing:
        rows = rows.where(~lab.isin(*missing))
    return rows.select("file_path", "row_no", F.col("cell_text").alias("raw_label"), lab.alias("label"))


def cells_in_columns(cells: DataFrame, columns: DataFrame, first_row: int) -> DataFrame:
    """Cells from ``first_row`` that lie in the columns listed in ``columns`` (by file and column)."""
    body = cells.where(F.col("row_no") >= first_row)
    return body.join(columns, ["file_path", "col_no"], "inner")


def wide_by_year(cells: DataFrame, years: list[int], year_cols: DataFrame, first_row: int, label_col: int,
                 prefix: str) -> DataFrame:
    """One row per labelled data row, one raw text column ``<prefix><year>`` per listed year."""
    labels = label_rows(cells, first_row, label_col)
    vals = cells_in_columns(cells, year_cols, first_row).select("file_path", "row_no", "year", "cell_text")
    aggs = [F.max(F.when(F.col("year") == y, F.col("cell_text"))).alias(f"{prefix}{y}") for y in years]
    wide = vals.groupBy("file_path", "row_no").agg(*aggs)
    return labels.join(wide, ["file_path", "row_no"], "left")
