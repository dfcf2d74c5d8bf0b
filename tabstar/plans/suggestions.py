"""Suggest known names for misspelt ones.

Two names within two edits of each other share at least one of three pieces of the known name, moved by two
characters at most. So unknown names meet known ones on such pieces, and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstar.functions.text import clean_text, match_key, strip_outline
from tabstar.plans.names import list_header_members
from tabstar.profile import DEFAULT_PROFILE, TourismProfile

MOST_EDITS = 2


def _piece(text: Column, size: Column, number: Column, shift: Column) -> Column:
    """Where piece ``number`` of a known key of ``size`` characters would lie in ``text``; null outside of it."""
    pieces = MOST_EDITS + 1
    start, end = F.floor(number * size / pieces) + shift, F.floor((number + 1) * size / pieces) + shift
    inside = (start >= 0) & (end <= F.length(text))
    return F.when(inside, F.substring(text, (start + 1).cast("int"), (end - start).cast("int")))


def close_names(unknown: DataFrame, known: DataFrame, most_edits: int = MOST_EDITS) -> DataFrame:
    """``kind``, ``name``, ``suggestion`` and ``distance`` for all names within ``most_edits`` of each other.

    Both tables have the columns ``kind`` and ``name``. Distances are between matching keys.
    """
    zero = F.lit(0)
    numbers = F.explode(F.sequence(zero, F.lit(MOST_EDITS))).alias("number")
    index = known.select("kind", F.col("name").alias("suggestion"), match_key("name").alias("known_key"), numbers)
    index = index.withColumn("size", F.length("known_key")).withColumn("piece", _piece(F.col("known_key"), F.col("size"), F.col("number"), zero))
    moves = F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS)))
    asked = unknown.select("kind", "name", match_key("name").alias("key"), numbers)
    asked = asked.select("*", moves.alias("longer")).withColumn("size", F.length("key") + F.col("longer")).where("size >= 0").select("*", moves.alias("shift"))
    asked = asked.withColumn("piece", _piece(F.col("key"), F.col("size"), F.col("number"), F.col("shift"))).where("piece is not null")
    pairs = asked.drop("longer", "shift").distinct().join(index, ["kind", "size", "number", "piece"])
    pairs = pairs.select("kind", "name", "suggestion", F.levenshtein("key", "known_key").alias("distance")).where(F.col("distance") <= most_edits)
    return pairs.distinct()


def suggest_names(revisions: DataFrame, withdrawals: DataFrame, cells: DataFrame, municipalities: DataFrame, codes: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every unknown location and origin with the known names close to it, and how many messages carry it."""
    place = F.struct(F.lit("location").alias("kind"), clean_text("location").alias("name"))
    origin = F.struct(F.lit("origin").alias("kind"), strip_outline("origin", require_dot=True).alias("name"))
    both = F.explode(F.array(place, origin)).alias("n")
    sent = revisions.select(both, F.col("revision_id").alias("id"), F.lit("revision").alias("feed")).unionByName(
        withdrawals.select(both, F.col("withdrawal_id").alias("id"), F.lit("withdrawal").alias("feed"))
    )
    heads = list_header_members(cells, profile).select(F.struct(F.lit("origin").alias("kind"), F.col("origin").alias("name")).alias("n")).distinct()
    named = sent.unionByName(heads, allowMissingColumns=True).where("n.name is not null")
    # Names are counted after repeated messages are dropped.
    counted = named.distinct().groupBy("n.kind", "n.name").agg(F.count("id").alias("messages"))
    known = municipalities.select(F.lit("location").alias("kind"), F.col("obcina").alias("name")).unionByName(
        codes.where("name_sl is not null").select(F.lit("origin").alias("kind"), F.col("name_sl").alias("name"))
    ).distinct()
    unknown = counted.join(known, ["kind", "name"], "left_anti")
    return unknown.join(close_names(unknown, known), ["kind", "name"], "left").select("kind", "name", "suggestion", "distance", "messages")
