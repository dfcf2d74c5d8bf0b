"""Withdrawn counts, and the history of every published count.

A withdrawal takes back both measures of a month, origin and municipality, with every correction issued
up to the same moment. A later correction starts the key anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.joins import bounded_broadcast
from tabstar.operators.storage import materialize
from tabstar.plans.facts import FACT_KEYS
from tabstar.plans.revisions import apply_winners, validate_revisions, winning_revisions
from tabstar.profile import DEFAULT_PROFILE, TourismProfile

# Largest number of changed counts sent to every task, one number each.
CHANGED_KEYS_BROADCAST_ROWS = 10_000_000


def validate_withdrawals(
    feed: DataFrame, time_dim: DataFrame, municipalities: DataFrame, countries_by_origin: DataFrame, profile: TourismProfile = DEFAULT_PROFILE
) -> DataFrame:
    """Withdrawals with their keys and the first reason they can't apply, by the rules for corrections.

    A withdrawal has no measure or value, so a valid one of each stands in.
    """
    as_revisions = feed.dropDuplicates(["withdrawal_id"]).select(
        F.col("withdrawal_id").alias("revision_id"), F.lit(0).alias("batch_no"), "received_at",
        F.lit(profile.measures[0][1]).alias("measure"), "period", "location", "origin", F.lit("0").alias("value_text"),
    )
    checked = validate_revisions(as_revisions, time_dim, municipalities, countries_by_origin, profile)
    return checked.select(F.col("revision_id").alias("withdrawal_id"), "received_at", *FACT_KEYS, "reason")


def apply_withdrawals(fact: DataFrame, revisions: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The fact with checked corrections and withdrawals applied, in the order of their issue."""
    gone = withdrawals.where("reason is null").groupBy(*FACT_KEYS).agg(F.max("received_at").alias("withdrawn_at"))
    later = revisions.join(gone, FACT_KEYS, "left").where("withdrawn_at is null or received_at > withdrawn_at").drop("withdrawn_at")
    return apply_winners(fact.join(gone, FACT_KEYS, "left_anti"), winning_revisions(later))


def count_history(measures: DataFrame, revisions: DataFrame, withdrawals: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every version of every count with the time it held. Versions that held for no time are left out.

    ``measures`` is read twice, so it should be stored.
    """
    key = ["measure", *FACT_KEYS]
    never = F.lit(None).cast("timestamp_ntz")
    first = measures.select(*key, "value", never.alias("at"), F.lit(True).alias("held"))
    # Of corrections issued at one time, only the last message counts.
    revised = revisions.where("reason is null").groupBy(*key, F.col("received_at").alias("at")).agg(F.max(F.struct("revision_id", "value"))["value"].alias("value"))
    names = F.explode(F.array(*[F.lit(model) for _, _, model in profile.measures]))
    ended = withdrawals.where("reason is null").select(names.alias("measure"), *FACT_KEYS, F.lit(None).cast("bigint").alias("value"), F.col("received_at").alias("at"), F.lit(False).alias("held"))
    changed = revised.withColumn("held", F.lit(True)).unionByName(ended.distinct())
    # Few counts ever change; the others have one version and needn't be put in order. Should two keys have one number,
    # a count more is put in order.
    number = F.xxhash64(*key).alias("number")
    touched = bounded_broadcast(materialize(changed.select(number).distinct()), CHANGED_KEYS_BROADCAST_ROWS)
    numbered = first.withColumn("number", number)
    events = numbered.join(touched, "number", "left_semi").drop("number").unionByName(changed)
    in_order = Window.partitionBy(*key).orderBy(F.asc_nulls_first("at"), F.desc("held"))
    state = F.struct("held", "value")
    changes = events.withColumn("before", F.lag(state).over(in_order)).where(~F.col("before").eqNullSafe(state))
    versions = changes.withColumn("valid_to", F.lead("at").over(in_order)).where("held and (at is null or valid_to is null or at < valid_to)")
    unchanged = numbered.join(touched, "number", "left_anti").withColumn("valid_to", never)
    versions = versions.drop("before").unionByName(unchanged.drop("number"))
    return versions.select(*key, F.col("value").cast("bigint").alias("value"), F.col("at").alias("valid_from"), "valid_to")
