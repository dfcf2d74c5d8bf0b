"""Registers: stored tables from name to key that only grow.

Dimensions are numbered by name, so a new name moves the keys of all names behind it. Facts that are kept from
one run to the next therefore take their keys from a register: a name keeps its key for good, and new names get
the next free numbers.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstar.operators.joins import bounded_broadcast
from tabstar.operators.keys import dense_keys
from tabstar.operators.storage import publish_table, read_published

REGISTER_SCHEMA = "name string, key bigint"


def read_register(spark: SparkSession, root: str, register: str) -> DataFrame:
    """``name`` and ``key`` of every name registered so far."""
    return read_published(spark, f"{root}/registers", register, REGISTER_SCHEMA)


def register_names(names: DataFrame, root: str, register: str, identity: Callable[[Column], Column] = lambda name: name) -> DataFrame:
    """Register the names of the column ``name`` and return the whole register.

    New names are numbered from the next free key in the order of ``since``, if there is such a column, and then
    by name. Names with equal ``identity`` are one. Registering names again changes nothing.
    """
    spark = names.sparkSession
    known = read_register(spark, root, register)
    order = F.struct(*(["since", "name"] if "since" in names.columns else ["name"]))
    found = names.where("name is not null").groupBy(identity(F.col("name")).alias("identity")).agg(F.min(order).alias("first"))
    new = found.join(known.select(identity(F.col("name")).alias("identity")), "identity", "left_anti")
    if new.isEmpty():
        return known
    last = known.agg(F.coalesce(F.max("key"), F.lit(0))).first()[0]
    numbered = dense_keys(new, ["first"], "place").select("first.name", (F.col("place") + last).alias("key"))
    publish_table(known.union(numbered), f"{root}/registers", register)
    return read_register(spark, root, register)


def lasting_keys(dim: DataFrame, key: str, name: str, root: str, register: str, identity: Callable[[Column], Column] = lambda name: name) -> DataFrame:
    """``dim`` with the keys that its names have in the register, where new ones are added first."""
    kept = register_names(dim.select(F.col(name).alias("name")), root, register, identity)
    keys = kept.select(identity(F.col("name")).alias("_identity"), F.col("key").alias("_key"))
    found = dim.withColumn("_identity", identity(F.col(name))).join(bounded_broadcast(keys), "_identity")
    return found.select(*[F.col("_key").alias(c) if c == key else F.col(c) for c in dim.columns])
