"""Key lookups and measure merges.

Dimension lookups broadcast the dimension only after checking its row count
against a limit; beyond it they fall back to a shuffle join, where adaptive
execution splits skewed partitions. Measure merges use one shuffle for any
number of measures (union, then group by the keys) instead of a chain of
full outer joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize

# Largest dimension (in rows) that is broadcast to every task.
BROADCAST_ROWS = 2_000_000
# Rows of one key above which a full join deals them over several tasks.
HOT_KEY_ROWS = 100_000
HOT_KEY_SEED = 17


def bounded_broadcast(small: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``broadcast(small)`` when its row count is at most ``limit``; otherwise ``small`` unchanged.

    The side is counted, not cached. Cached sides are never released while the
    returned plan may still run, so in a long-lived session they pile up in
    executor memory until task results are evicted before the driver reads
    them. The sides passed here derive from checkpointed inputs and are
    deterministic, so computing one again gives the same rows.
    """
    n = small.count()
    return F.broadcast(small) if n <= limit else small


def lookup_key(
    df: DataFrame,
    dim: DataFrame,
    on: list[tuple[Column, Column]] | list[str],
    key_cols: list[str],
    how: str = "left",
    limit: int = BROADCAST_ROWS,
) -> DataFrame:
    """Attach ``key_cols`` of ``dim`` to ``df``.

    ``on`` is a list of column names shared by both sides, or of
    ``(df_expr, dim_column_name)`` pairs. ``how="left"`` keeps unmatched rows with
    null keys, ``how="inner"`` drops them. ``dim`` must be unique on its join
    columns, so no row multiplies.
    """
    if on and isinstance(on[0], str):
        side = dim.select(*on, *key_cols)
        return df.join(bounded_broadcast(side, limit), list(on), how)
    tmp = [f"_lk{i}" for i in range(len(on))]
    left = df
    for name, (expr, _) in zip(tmp, on):
        left = left.withColumn(name, expr)
    side = dim.select(*[F.col(d).alias(t) for t, (_, d) in zip(tmp, on)], *key_cols)
    return left.join(bounded_broadcast(side, limit), tmp, how).drop(*tmp)


def keep_known(df: DataFrame, dim: DataFrame, on: list[str]) -> DataFrame:
    """Semi-join: rows of ``df`` whose ``on`` values occur in ``dim``."""
    return df.join(bounded_broadcast(dim.select(*on).distinct()), on, "left_semi")


def missing_members(grid: DataFrame, seen: DataFrame, on: list[str]) -> DataFrame:
    """Anti-join: members of ``grid`` absent from ``seen``."""
    return grid.join(seen.select(*on).distinct(), on, "left_anti")


def merge_measures(
    frames: dict[str, DataFrame], keys: list[str], value: str = "value", reject_conflicts: bool = True
) -> DataFrame:
    """One row per key present in any frame, one column per measure (null when absent).

    Equivalent to a chain of full outer joins when each frame is unique on
    ``keys``, but runs as a union and a single aggregation, so the shuffle is
    paid once and partial aggregation happens before it. Repeated keys with
    equal values collapse to one; with ``reject_conflicts`` a key that carries
    two different values for one measure fails the job.
    """
    tagged = [df.select(*keys, F.lit(name).alias("_measure"), F.col(value).alias("_value")) for name, df in frames.items()]
    stacked = reduce(lambda a, b: a.unionByName(b), tagged)
    aggs = []
    for name in frames:
        v = F.when(F.col("_measure") == name, F.col("_value"))
        lo, hi = F.min(v), F.max(v)
        if reject_conflicts:
            col = F.when(
                lo != hi,
                F.raise_error(F.concat(F.lit(f"conflicting values for one key of measure {name}: "),
                                       lo.cast("string"), F.lit(" vs "), hi.cast("string"))),
            ).otherwise(lo)
        else:
            col = hi
        aggs.append(col.alias(name))
    return stacked.groupBy(*keys).agg(*aggs)


def _full_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    lk = [f"_l_{k}" for k in keys]
    rk = [f"_r_{k}" for k in keys]
    lft = left.select(*[F.col(k).alias(a) for k, a in zip(keys, lk)], *[c for c in left.columns if c not in keys])
    rgt = right.select(*[F.col(k).alias(a) for k, a in zip(keys, rk)], *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(a).eqNullSafe(F.col(b)) for a, b in zip(lk, rk)])
    joined = lft.join(rgt, cond, "full")
    rest = [c for c in joined.columns if c not in lk and c not in rk]
    return joined.select(*[F.coalesce(F.col(a), F.col(b)).alias(k) for k, a, b in zip(keys, lk, rk)], *rest)


def hot_keys(left: DataFrame, right: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys with more than ``hot_rows`` rows on a side, and into how many parts each side's rows are dealt.

    A side without rows has no parts. The counts combine before the shuffle, and there can't be more such
    keys than rows divided by ``hot_rows``.
    """
    sides = [df.select(F.struct(*keys).alias("_key"), F.lit(a).alias("_l"), F.lit(b).alias("_r")) for df, a, b in ((left, 1, 0), (right, 0, 1))]
    counts = sides[0].union(sides[1]).groupBy("_key").agg(F.sum("_l").alias("_l"), F.sum("_r").alias("_r"))
    parts = [F.ceil(F.col(c) / hot_rows).cast("int").alias(c) for c in ("_l", "_r")]
    return counts.where(F.greatest("_l", "_r") > hot_rows).select("_key", *parts)


def merge_null_safe(left: DataFrame, right: DataFrame, keys: list[str], hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Full outer join where null keys equal each other and repeated keys multiply.

    The relational full join of ``left`` and ``right`` on ``keys`` with
    ``<=>`` equality; each output key is the coalesced key of the two sides.

    A full join can't split a key over tasks, and null keys often hold a large share of the rows. Keys with more
    than ``hot_rows`` rows on a side are therefore joined apart: each side's rows are dealt into parts, and every
    part of one side meets every part of the other in a task of its own. Both sides are read twice, so they
    should be stored or cheap to compute.
    """
    hot = materialize(hot_keys(left, right, keys, hot_rows))
    if hot.isEmpty():
        return _full_join(left, right, keys)
    hot = bounded_broadcast(hot)
    own, other = ([c for c in df.columns if c not in keys] for df in (left, right))
    left, right = (df.withColumn("_key", F.struct(*keys)) for df in (left, right))
    rest = _full_join(*(df.join(hot, "_key", "left_anti").drop("_key") for df in (left, right)), keys)

    def dealt(df, mine, theirs, values):
        # The part is drawn before the row is copied.
        drawn = df.join(hot, "_key").withColumn(f"{mine}_part", (F.rand(HOT_KEY_SEED) * F.col(mine)).cast("int"))
        copies = F.explode_outer(F.when(F.col(theirs) > 0, F.sequence(F.lit(0), F.col(theirs) - 1)))
        return drawn.select("_key", *values, f"{mine}_part", copies.alias(f"{theirs}_part"))

    lft, rgt = dealt(left, "_l", "_r", own), dealt(right, "_r", "_l", other)
    met = lft.join(rgt, ["_key", "_l_part", "_r_part"])
    # Keys without rows on the other side have no part of it to meet.
    alone = lft.where("_r_part is null").unionByName(rgt.where("_l_part is null"), allowMissingColumns=True)
    found = met.unionByName(alone, allowMissingColumns=True)
    return rest.unionByName(found.select(*[F.col("_key")[k].alias(k) for k in keys], *own, *other))


def first_by(df: DataFrame, keys: list[str], order_by: list[Column], last: bool = False) -> DataFrame:
    """One row per key: the first (or last) in ``order_by`` order.

    Runs as an aggregation of ``max_by``/``min_by`` over a struct, so it
    combines partially before the shuffle and a hot key costs no more than any
    other key.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    order = F.struct(*order_by)
    pick = F.max_by(packed, order) if last else F.min_by(packed, order)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col("_row")[c].alias(c) for c in others])
