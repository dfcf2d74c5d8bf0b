"""Published totals as they stood at later report dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize


def _report_date(time: str) -> Column:
    """The first day of a month at or after a time."""
    first = F.trunc(time, "month")
    return F.when(F.col(time) == first.cast("timestamp_ntz"), first).otherwise(F.add_months(first, 1))


def revision_triangle(history: DataFrame) -> DataFrame:
    """Total of every month and measure at each monthly report date since it ended.

    ``history`` holds every version of every count with the time it was in force. A version counts from one report
    date to another, so it is added at the first and taken off at the second, and running sums give the
    totals. Versions are summed up before any date is attached to them.
    """
    versions = history.select("measure", "time_id", "value", _report_date("valid_from").alias("since"), _report_date("valid_to").alias("until"))
    start = F.struct(F.col("since").alias("at"), F.lit(1).alias("sign"))
    end = F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))
    changes = versions.select("measure", "time_id", "value", F.explode(F.array(start, end)).alias("change"))
    # Versions without a start were there before the first date; those without an end stay.
    changes = changes.where("change.sign = 1 or change.at is not null")
    sign = F.col("change.sign")
    parts = {"total": F.sum(F.col("value") * sign), "counts": F.sum(F.when(F.col("value").isNotNull(), sign).otherwise(0)), "versions": F.sum(sign)}
    summed = materialize(changes.groupBy("measure", "time_id", F.col("change.at").alias("at")).agg(*[v.alias(k) for k, v in parts.items()]))
    first, last = summed.agg(F.min("at"), F.max("at")).first()
    # As many rows as months times report dates. Without any change there is no date.
    dates = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 1 month"))
    grid = summed.select("measure", "time_id").distinct().select("*", F.explode(dates).alias("report_date"))
    placed = summed.withColumn("report_date", F.coalesce("at", F.lit(first).cast("date"))).drop("at").where("report_date is not null")
    rows = grid.unionByName(placed, allowMissingColumns=True).groupBy("measure", "time_id", "report_date").agg(*[F.coalesce(F.sum(k), F.lit(0)).alias(k) for k in parts])
    so_far = Window.partitionBy("measure", "time_id").orderBy("report_date")
    rows = rows.select("report_date", "measure", "time_id", *[F.sum(k).over(so_far).alias(k) for k in parts])
    ended = F.add_months(F.to_date(F.col("time_id").cast("string"), "yyyyMM"), 1) <= F.col("report_date")
    return rows.where(ended & (F.col("versions") > 0)).select(
        "report_date", "measure", "time_id", F.when(F.col("counts") > 0, F.col("total")).alias("total"), "counts"
    )
