"""Surrogate keys: dense 1..N numbering in a total order.

``dense_keys`` is for dimension-sized inputs (distinct labels, months,
countries): a global ``row_number`` runs in one task, which is the right plan
for a few thousand rows. ``distributed_keys`` numbers fact-sized inputs
without a single-task sort: range-partition on the order, materialize so the
boundaries stay fixed, count rows per partition, and add each partition's
offset to the position inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize


def dense_keys(df: DataFrame, order_by: list, name: str, key_type: str = "bigint") -> DataFrame:
    """Number dimension rows 1..N in ``order_by`` order (which must be total)."""
    w = Window.orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w).cast(key_type))


def distributed_keys(
    df: DataFrame, order_by: list, name: str, partitions: int | None = None, key_type: str = "bigint"
) -> DataFrame:
    """Number rows 1..N in ``order_by`` order without gathering them into one task."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by)
    ranged = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    # Fix the partition boundaries: the counts and the positions must come from
    # the very same partitioning.
    ranged = materialize(ranged, "keys")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    offsets = counts.select(
        "_part",
        "_first",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    # One row per partition: a bounded broadcast.
    keyed = ranged.join(F.broadcast(offsets), "_part").withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") - F.col("_first") + 1).cast(key_type)
    )
    return keyed.drop("_part", "_pos", "_first", "_offset")


def extend_keys(existing: DataFrame, candidates: DataFrame, key: str, natural: str, order_by: list) -> DataFrame:
    """Keep every existing key; number candidates not yet present after the current maximum.

    ``existing`` holds ``key`` and ``natural``; ``candidates`` holds ``natural``
    and any attributes. New members are numbered in ``order_by`` order.
    """
    top = existing.agg(F.coalesce(F.max(key), F.lit(0))).scalar()
    new = candidates.join(existing.select(natural), natural, "left_anti")
    new = dense_keys(new, order_by, "_rank")
    new = new.withColumn(key, (top + F.col("_rank")).cast(existing.schema[key].dataType)).drop("_rank")
    return existing.unionByName(new, allowMissingColumns=True)
