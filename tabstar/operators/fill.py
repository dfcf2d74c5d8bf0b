"""Fill-down (last non-null value carried forward) that scales past one task per group.

A plain ``last(c, ignorenulls=True)`` over ``Window.partitionBy(file)`` sends
every row of a workbook to one task, so one huge workbook becomes one huge
task. Here the order column is cut into blocks of ``block_size`` consecutive
positions: rows are filled inside their ``(group, block)`` window, which is
bounded by the block size, and the value entering each block comes from a
small carry table with one row per block. The carry table is joined back on
``(group, block)``, the partitioning the filled rows already have, so only the
small side moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 4096


def fill_down(
    df: DataFrame,
    col: str,
    order_by: list[str],
    partition_by: list[str],
    out: str | None = None,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` (default: replace ``col``) holding the last non-null ``col`` at or before each row.

    ``order_by[0]`` must be an integer position (such as a row number); further
    order columns break ties inside a position. Leading nulls stay null and
    nothing carries across ``partition_by`` groups.
    """
    out = out or col
    first = order_by[0]
    blk = "_fill_block"
    val = "_fill_value"
    ordered = [F.col(c) for c in order_by]
    base = df.withColumn(blk, F.floor(F.col(first) / F.lit(block_size)))
    keys = [*partition_by, blk]

    inside = Window.partitionBy(*keys).orderBy(*ordered).rowsBetween(Window.unboundedPreceding, 0)
    filled = base.withColumn(val, F.last(F.col(col), ignorenulls=True).over(inside))

    # Last value of every block, then the value carried into each block from the
    # blocks before it. One row per block: ``rows / block_size`` rows in all.
    present = F.col(col).isNotNull()
    block_last = base.groupBy(*keys).agg(
        F.max_by(F.col(col), F.when(present, F.struct(*ordered))).alias("_block_last")
    )
    before = Window.partitionBy(*partition_by).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = block_last.select(
        *keys,
        F.last(F.col("_block_last"), ignorenulls=True).over(before).alias("_carry"),
    )
    result = filled.join(carry, keys, "left").withColumn(out, F.coalesce(F.col(val), F.col("_carry")))
    return result.drop(blk, val, "_carry")
