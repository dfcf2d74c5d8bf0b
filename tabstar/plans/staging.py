"""From the tourism cell table to labelled observations.

A monthly cross-tab sheet has the period in column A (written once per block
and merged down), the location in column B, subtotal columns C to E and one
column per country of origin from F, headed on row 3. ``data_rows`` fills the
period down and keeps rows with a location; ``origin_columns`` cleans the
header row; ``observations`` attaches both to every value cell.

Scale: the fill-down runs on the column A and B cells only (a tiny share of
the cells, selected in the Parquet scan) and is bounded per block of rows, so
one very large workbook does not become one very large task. Row labels and
origin headers are broadcast to the value cells after a size check. Beyond it
the cells of a sheet row are gathered into one row, which meets its labels in a
shuffle join on the numbers of its workbook and row, and is dealt out by what
the cells will be grouped by. So cells are only apart again where they are
added up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.functions.classify import measure_of_path
from tabstar.functions.text import clean_text, has_outline, strip_outline
from tabstar.operators.fill import fill_down
from tabstar.operators.joins import bounded_broadcast
from tabstar.operators.keys import dense_keys
from tabstar.operators.storage import materialize
from tabstar.profile import DEFAULT_PROFILE, TourismProfile

# Largest number of labelled sheet rows sent to every task instead of shuffling the value cells.
ROW_LABELS_BROADCAST_ROWS = 100_000
# Sheet rows per task once they are dealt out; with 50 or more cells each, a task's groups fit in memory.
ROWS_PER_TASK = 20_000
# Largest number of headed workbook columns sent to every task; they are found by two numbers, so they take little memory.
COLUMN_LABELS_BROADCAST_ROWS = 5_000_000


def data_sheet(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Cells of the data sheet of every tourism workbook."""
    return cells.where(F.col("sheet_index") == profile.data_sheet_index)


def label_cells(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """The data-sheet cells every label and dimension comes from: the header row, and columns A and B of data rows.

    A small share of all cells (two columns of 50 or more, plus one row per
    sheet); reading them once and reusing them keeps the dimension builders
    off the full cell table. Same columns as the cell table.
    """
    p = profile
    return data_sheet(cells, p).where(
        (F.col("row_no") == p.header_row)
        | ((F.col("row_no") >= p.first_data_row) & F.col("col_no").isin(p.period_col, p.location_col))
    )


def filled_label_cells(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Column A and B cells of data rows with the period filled down.

    Output: ``file_path, row_no, col_no, cell_text, period_raw`` where
    ``period_raw`` is the last column-A text at or above the cell (same file),
    column A of the same row included.
    """
    p = profile
    marks = data_sheet(cells, p).where(
        (F.col("row_no") >= p.first_data_row) & F.col("col_no").isin(p.period_col, p.location_col)
    ).select("file_path", "row_no", "col_no", "cell_text")
    marks = marks.withColumn(
        "_a", F.when((F.col("col_no") == p.period_col) & (F.col("cell_text") != ""), F.col("cell_text"))
    )
    # Order inside a row: column A before column B, so a row's own period counts.
    return fill_down(marks, "_a", ["row_no", "col_no"], ["file_path"], out="period_raw").drop("_a")


def data_rows(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Rows with a non-blank location: ``file_path, row_no, period_raw, period, location_raw, location``."""
    p = profile
    filled = filled_label_cells(cells, p)
    rows = filled.where(F.col("col_no") == p.location_col).select(
        "file_path",
        "row_no",
        "period_raw",
        clean_text("period_raw").alias("period"),
        F.col("cell_text").alias("location_raw"),
        clean_text("cell_text").alias("location"),
    )
    return rows.where(F.col("location") != "")


def header_row(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE, first_col: int | None = None) -> DataFrame:
    """Header cells of row 3: ``file_path, col_no, header``."""
    p = profile
    return data_sheet(cells, p).where(
        (F.col("row_no") == p.header_row) & (F.col("col_no") >= (first_col or p.first_value_col))
    ).select("file_path", "col_no", F.col("cell_text").alias("header"))


def origin_columns(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Origin columns: headers from column F that read ``<digits>.<digits> <name>``.

    Output ``file_path, col_no, header, origin`` with ``origin`` the trimmed name.
    """
    p = profile
    h = header_row(cells, p, p.first_origin_col)
    return h.where(has_outline("header", require_dot=True)).select(
        "file_path", "col_no", "header", strip_outline("header", require_dot=True).alias("origin")
    )


def value_cells(cells: DataFrame, profile: TourismProfile = DEFAULT_PROFILE, first_col: int | None = None) -> DataFrame:
    """Data-sheet cells from row 5 and the given first column (default: first origin column)."""
    p = profile
    return data_sheet(cells, p).where(
        (F.col("row_no") >= p.first_data_row) & (F.col("col_no") >= (first_col or p.first_origin_col))
    ).select("file_path", "row_no", "col_no", "cell_text")


def label_values(values: DataFrame, labels: DataFrame, columns: DataFrame, deal_by: list[str]) -> DataFrame:
    """Value cells with the labels of their sheet row and of their column; cells without either are left out.

    With many rows, the result is dealt out by ``deal_by``, columns of ``labels``: groupings by these and further
    columns need no other shuffle.
    """
    key = ["file_path", "row_no"]
    count = labels.count()
    if count <= ROW_LABELS_BROADCAST_ROWS:
        return values.join(F.broadcast(labels), key).join(bounded_broadcast(columns), ["file_path", "col_no"])
    # One row per workbook.
    books = bounded_broadcast(materialize(dense_keys(columns.select("file_path").distinct(), ["file_path"], "_book", "int")))
    line = F.shiftleft(F.col("_book").cast("bigint"), 32) + F.col("row_no")
    cells = F.collect_list(F.struct(*[c for c in values.columns if c not in key])).alias("_cells")
    gathered = values.join(books, "file_path").groupBy(line.alias("_line")).agg(cells)
    rows = gathered.join(labels.join(books, "file_path").withColumn("_line", line), "_line")
    rows = rows.repartition(count // ROWS_PER_TASK + 1, *deal_by)
    apart = rows.select("_book", *labels.columns, F.inline("_cells"))
    heads = columns.join(books, "file_path").drop("file_path")
    return apart.join(bounded_broadcast(heads, COLUMN_LABELS_BROADCAST_ROWS), ["_book", "col_no"]).drop("_book")


def observations(
    cells: DataFrame,
    profile: TourismProfile = DEFAULT_PROFILE,
    rows: DataFrame | None = None,
    origins: DataFrame | None = None,
    first_col: int | None = None,
) -> DataFrame:
    """Every origin cell of every data row, with its labels. ``origins`` may name other columns from ``first_col`` on.

    Output: ``measure, file_path, row_no, col_no, period_raw, period, location,
    origin, header, cell_text``; ``measure`` is the model measure name taken
    from the workbook folder (null for other folders).
    """
    p = profile
    rows = rows if rows is not None else data_rows(cells, p)
    origins = origins if origins is not None else origin_columns(cells, p)
    labels = rows.select("file_path", "row_no", "period_raw", "period", "location")
    obs = label_values(value_cells(cells, p, first_col), labels, origins, ["period", "location"])
    return obs.select(
        measure_of_path("file_path", p).alias("measure"),
        "file_path",
        "row_no",
        "col_no",
        "period_raw",
        "period",
        "location",
        "origin",
        "header",
        "cell_text",
    )
