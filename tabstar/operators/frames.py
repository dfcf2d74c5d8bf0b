"""Generic table operators for reports read into DataFrames.

The warehouse plans apply these steps to the tourism layout; here they take
any DataFrame, so a new family of reports can reuse them. Everything stays a
DataFrame plan: filters push into the scan, aggregations combine before their
shuffle, and a side is broadcast only after its row count has been checked.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstar.functions.text import clean_text
from tabstar.operators.joins import bounded_broadcast, first_by
from tabstar.operators.keys import distributed_keys

YEAR_NAME = re.compile(r"^\d{4}$")


def rename(df: DataFrame, mapping: dict[str, str] | list[str]) -> DataFrame:
    """Rename columns by name (``{old: new}``) or by position (a full list of new names)."""
    if isinstance(mapping, dict):
        return df.withColumnsRenamed(mapping)
    if len(mapping) != len(df.columns):
        raise ValueError(f"{len(mapping)} names for {len(df.columns)} columns")
    return df.toDF(*mapping)


def cast_keys(df: DataFrame, cols: list[str], strict: bool = True, to: str = "bigint") -> DataFrame:
    """Cast ``cols`` to an integer type.

    ``strict`` fails the job on the first value that is present but not a
    number of that type; otherwise such values become null. Either way the
    result does not depend on the session's ANSI setting.
    """
    out = df
    for c in cols:
        cast = F.col(c).try_cast(to)
        if strict:
            bad = F.col(c).isNotNull() & cast.isNull()
            msg = F.concat(F.lit(f"cannot cast {c} to {to}: "), F.col(c).cast("string"))
            cast = F.when(bad, F.raise_error(msg).cast(to)).otherwise(cast)
        out = out.withColumn(c, cast)
    return out


def drop_blank(df: DataFrame, col: str, markers: tuple[str, ...] = ()) -> DataFrame:
    """Rows whose ``col``, trimmed, is neither null, empty, nor one of ``markers``."""
    t = clean_text(col)
    keep = t.isNotNull() & (t != "")
    if markers:
        keep = keep & ~t.isin(*markers)
    return df.where(keep)


def keep_matching(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Rows whose whole ``col`` value matches the regular expression ``pattern``."""
    return df.where(F.col(col).rlike(f"^(?:{pattern})$"))


def exclude_totals(df: DataFrame, labels: list[str], col: str | None = None) -> DataFrame:
    """Remove total columns: by column name on a wide table, or rows whose trimmed ``col`` is a label on a long one."""
    if col is None:
        return df.drop(*[c for c in df.columns if c in set(labels)])
    return df.where(~F.coalesce(clean_text(col).isin(*labels), F.lit(False)))


def split_rows(df: DataFrame, cond: Column) -> tuple[DataFrame, DataFrame]:
    """Route rows to two outputs: where ``cond`` holds, and where it does not (null counts as false)."""
    holds = F.coalesce(cond, F.lit(False))
    return df.where(holds), df.where(~holds)


def unpivot_members(df: DataFrame, ids: list[str], exclude: list[str] = (), name: str = "member",
                    value: str = "value") -> DataFrame:
    """Every column other than ``ids`` and ``exclude`` turned into ``(name, value)`` rows, values as text."""
    members = [c for c in df.columns if c not in set(ids) | set(exclude)]
    wide = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in members])
    return wide.unpivot(ids, members, name, value)


def unpivot_years(df: DataFrame, ids: list[str], value: str = "value", name: str = "year") -> DataFrame:
    """Four-digit year columns turned into ``(year int, value)`` rows; other columns are ignored."""
    years = [c for c in df.columns if YEAR_NAME.match(c)]
    long = unpivot_members(df.select(*ids, *years), ids, [], name, value)
    return long.withColumn(name, F.col(name).cast("int"))


def enrich(df: DataFrame, other: DataFrame, on: list[str], cols: list[str],
           order_by: list[Column] | None = None) -> DataFrame:
    """Attach ``cols`` of ``other`` by ``on``; null on a miss.

    ``other`` is made unique on ``on`` first (the first row in ``order_by``
    order, default the smallest ``cols``), so no row of ``df`` multiplies.
    """
    side = other.select(*on, *cols)
    side = first_by(side, on, order_by or [F.col(c) for c in cols])
    return df.join(bounded_broadcast(side), on, "left")


def lookup_coarse(df: DataFrame, dim: DataFrame, on: list[str], key: str, order_by: Column) -> DataFrame:
    """Attach the ``key`` of the first ``dim`` row (in ``order_by`` order) of each ``on`` group.

    Joins facts of a coarse grain (a year) to a dimension that also holds finer
    rows (its months), taking the group's leading row. Inside a struct, a null
    field sorts first, so ``struct(month)`` puts a year row before its months.
    """
    first = dim.groupBy(*on).agg(F.min_by(F.col(key), order_by).alias(key))
    return df.join(bounded_broadcast(first), on, "left")


def bounds(df: DataFrame, col: str) -> DataFrame:
    """One row: the least (``lo``) and greatest (``hi``) non-null ``col``."""
    return df.agg(F.min(col).alias("lo"), F.max(col).alias("hi"))


def month_grid(df: DataFrame, year_col: str) -> DataFrame:
    """``(year, month)`` for months 1 to 12 of every year from the least to the greatest ``year_col``, gaps included.

    Built from the two bounds with ``sequence``, so its size is twelve rows per
    year of span, whatever the size of ``df``.
    """
    years = bounds(df, year_col).where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo").cast("int"), F.col("hi").cast("int"))).alias("year")
    )
    return years.select("year", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))


def conform_members(sources: list[tuple[str, DataFrame]], key: str, attrs: list[str] = ()) -> DataFrame:
    """Merge member lists that name the same members, matched on the lower-cased ``key``.

    ``sources`` lists ``(flag, df)`` in priority order; each ``df`` has ``key``
    and may have some of ``attrs``. Output: one row per member with ``key`` and
    ``attrs`` from the highest-priority source holding it and, within that
    source, its first name in sort order, plus a 0/1 column per ``flag``.
    """
    frames = []
    for rank, (flag, df) in enumerate(sources):
        cols = [F.col(key)] + [F.col(a) if a in df.columns else F.lit(None).alias(a) for a in attrs]
        flags = [F.lit(1 if f == flag else 0).alias(f) for f, _ in sources]
        frames.append(df.select(*cols, *flags, F.lit(rank).alias("_rank")))
    stacked = union_all(frames).where(F.col(key).isNotNull())
    best = F.min_by(F.struct(F.col(key).alias("k"), *[F.col(a) for a in attrs]), F.struct("_rank", key))
    grouped = stacked.groupBy(F.lower(F.col(key)).alias("_low")).agg(
        best.alias("_b"), *[F.max(f).alias(f) for f, _ in sources]
    )
    return grouped.select(F.col("_b.k").alias(key), *[F.col(f"_b.{a}").alias(a) for a in attrs],
                          *[F.col(f) for f, _ in sources])


def distinct_members(df: DataFrame, col: str, markers: tuple[str, ...] = ()) -> DataFrame:
    """Distinct trimmed values of ``col`` that are not blank or a marker."""
    return drop_blank(df, col, markers).select(clean_text(col).alias(col)).distinct()


def dedupe(df: DataFrame, keys: list[str], order_by: list[Column], keep: str = "first") -> DataFrame:
    """One row per ``keys``: the first or the last in ``order_by`` order (which should be total)."""
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    return first_by(df, keys, order_by, last=keep == "last")


def latest_value(df: DataFrame, keys: list[str], time: Column | str, value: str) -> DataFrame:
    """Per key, the ``value`` at the greatest ``time`` among rows with a value; keys without one are left out."""
    t = F.col(time) if isinstance(time, str) else time
    present = df.where(F.col(value).isNotNull())
    return present.groupBy(*keys).agg(F.max_by(F.col(value), t).alias(value))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table: ``(table, rows)``."""
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table"), "rows")
              for name, df in tables.items()]
    return union_all(counts)


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Stack frames by column name; a column missing from a frame is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def union_distinct(frames: list[DataFrame]) -> DataFrame:
    """Set union of frames by column name."""
    return union_all(frames).distinct()


def append_ordered(head: DataFrame, tail: DataFrame, order_by: list[str], seq: str = "seq") -> DataFrame:
    """``tail`` appended to ``head`` by column position, numbered 1..N: all of ``head`` first, each in ``order_by`` order.

    The column names are ``head``'s. Numbering uses range partitioning and
    per-partition offsets, not a single-task sort.
    """
    if len(head.columns) != len(tail.columns):
        raise ValueError("head and tail differ in column count")
    stacked = head.withColumn("_part", F.lit(0)).union(tail.withColumn("_part", F.lit(1)))
    keyed = distributed_keys(stacked, [F.col("_part"), *[F.col(c) for c in order_by]], seq)
    return keyed.select(seq, *head.columns)
