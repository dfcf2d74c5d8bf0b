"""What searches for nearest rows have in common: copies count once, answers are spread at the end.

Rows with equal vectors or codes share one key. Of each key only as many ids as an answer can hold
take part, and each distinct query key is searched once, so a value that a third of all rows hold
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def smallest_ids(rows: DataFrame, id_col: str, key: str, most: int) -> DataFrame:
    """The ``most`` smallest ids of each key, one per row."""
    order = Window.partitionBy(key).orderBy(id_col)
    return rows.select(id_col, key).distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= most).drop("place")


def nearest_lists(found: DataFrame, key: str, most: int) -> DataFrame:
    """Of ``found(key, far, id)``, the ``most`` nearest per key as one sorted array ``near``."""
    order = Window.partitionBy(key).orderBy("far", "id")
    kept = found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    return kept.groupBy(key).agg(F.sort_array(F.collect_list(F.struct("far", "id"))).alias("near"))


def answers(queries: DataFrame, lists: DataFrame, key: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``far`` of each query's k nearest rows other than itself."""
    joined = queries.join(lists, key)
    others = F.slice(F.filter("near", lambda n: n["id"] != F.col("query_id")), 1, k)
    return joined.select("query_id", F.posexplode(others).alias("place", "n")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("n.id").alias("id"), F.col("n.far").alias("far")
    )
