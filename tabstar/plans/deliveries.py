"""Load workbooks as they are delivered, month by month, into a fact whose keys never change.

The state folder keeps a register of municipalities and one of countries, the winning count of every key with
the workbook cell it came from, and the list of workbooks loaded. A load reads only workbooks that aren't on the
list. A count from a later workbook takes the place of an earlier one; a missing value replaces nothing.

Choosing a winner doesn't depend on the order or number of loads, and the list is published last. So a load that
stopped on the way, or that is given the same workbooks again, ends with the same tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstar.functions.classify import is_aggregate, location_level
from tabstar.functions.text import clean_text
from tabstar.operators.joins import bounded_broadcast
from tabstar.operators.keys import dense_keys
from tabstar.operators.registers import read_register, register_names
from tabstar.operators.storage import materialize, publish_table, read_published, store
from tabstar.plans import fact_store, facts, origins, staging
from tabstar.plans.facts import FACT_KEYS
from tabstar.profile import DEFAULT_PROFILE, TourismProfile

log = logging.getLogger(__name__)

LOADED_SCHEMA = "file_path string, modified_at timestamp_ntz, delivery date"
COUNTS_SCHEMA = (
    "time_id bigint, country_id bigint, municipality_id bigint, measure string, value bigint,"
    " stamp struct<modified_at: timestamp_ntz, file_path: string, row_no: int, col_no: int>"
)


def municipality_names(labels: DataFrame, pending: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Municipalities of the pending workbooks, each with the delivery that first names it."""
    rows = staging.data_sheet(labels, profile).where((F.col("row_no") >= profile.first_data_row) & (F.col("col_no") == profile.location_col))
    by_delivery = rows.join(F.broadcast(pending), "file_path").groupBy("cell_text").agg(F.min("delivery").alias("since"))
    named = by_delivery.select(clean_text("cell_text").alias("name"), "since").where("name <> ''")
    return named.where(location_level("name", profile) == profile.level_local)


def country_names(columns: DataFrame, pending: DataFrame, codes: DataFrame, profile: TourismProfile = DEFAULT_PROFILE) -> DataFrame:
    """Origin countries of the pending workbooks, without groups of countries, each with its first delivery."""
    by_delivery = columns.where("origin <> ''").join(F.broadcast(pending), "file_path").groupBy("origin").agg(F.min("delivery").alias("since"))
    named = origins.canonicalize(by_delivery, "origin", codes).select(F.col("canonical").alias("name"), "since")
    return named.where(~is_aggregate("name", profile))


# Bits that hold a cell's row and column in one number: a workbook has at most 1,048,576 rows and 16,384 columns.
ROW_BITS, COLUMN_BITS = 24, 15


def latest_counts(keyed: DataFrame, books: DataFrame) -> DataFrame:
    """Per key and measure, the count of the workbook modified last, ties to the greatest path, row and column.

    Workbooks are numbered in that order, so that cells are compared by one number each.
    """
    # One row per workbook.
    aged = materialize(dense_keys(books.select("file_path", "modified_at"), ["modified_at", "file_path"], "age"))
    place = F.shiftleft(F.shiftleft("age", ROW_BITS) + F.col("row_no"), COLUMN_BITS) + F.col("col_no")
    placed = keyed.join(bounded_broadcast(aged.select("file_path", "age")), "file_path").withColumn("place", place)
    best = placed.groupBy(*FACT_KEYS, "measure").agg(F.max_by("value", "place").alias("value"), F.max("place").alias("place"))
    row, column = F.shiftright("place", COLUMN_BITS).bitwiseAND(2**ROW_BITS - 1), F.col("place").bitwiseAND(2**COLUMN_BITS - 1)
    found = best.withColumn("age", F.shiftright("place", ROW_BITS + COLUMN_BITS)).join(bounded_broadcast(aged), "age")
    stamp = F.struct("modified_at", "file_path", row.cast("int").alias("row_no"), column.cast("int").alias("col_no"))
    return found.select(*FACT_KEYS, "measure", "value", stamp.alias("stamp"))


def winners(counts: DataFrame) -> DataFrame:
    """Per key and measure, the count of the workbook modified last."""
    best = counts.groupBy(*FACT_KEYS, "measure").agg(F.max_by(F.struct("value", "stamp"), "stamp").alias("best"))
    return best.select(*FACT_KEYS, "measure", "best.value", "best.stamp")


def load_deliveries(cells: DataFrame, codes: DataFrame, listing: DataFrame, root: str, profile: TourismProfile = DEFAULT_PROFILE) -> int:
    """Load the workbooks of ``listing`` that aren't loaded yet or have changed since, and return their number.

    Workbooks delivered in one calendar month belong together. Names new in an earlier month get smaller keys.
    """
    spark = cells.sparkSession
    loaded = read_published(spark, root, "loaded", LOADED_SCHEMA)
    listed = listing.select("file_path", "modified_at", F.trunc("modified_at", "month").alias("delivery"))
    # One row per workbook to load.
    pending = materialize(listed.join(loaded, ["file_path", "modified_at"], "left_anti"))
    count = pending.count()
    if not count:
        return 0
    new = cells.join(bounded_broadcast(pending.select("file_path")), "file_path", "left_semi")
    labels = materialize(staging.label_cells(new, profile))
    rows, columns = staging.data_rows(labels, profile), staging.origin_columns(labels, profile)

    places = register_names(municipality_names(labels, pending, profile), root, "municipalities")
    countries = register_names(country_names(columns, pending, codes, profile), root, "countries", F.lower)
    months = facts.with_time_id(rows).select("time_id").where("time_id is not null").distinct()
    keyed = facts.keyed_cells(
        new,
        facts.keyed_rows(rows, months, places.select(F.col("name").alias("obcina"), F.col("key").alias("municipality_id"))),
        facts.keyed_columns(columns, origins.country_lookup(countries.select(F.col("name").alias("drzava"), F.col("key").alias("country_id")), codes), profile),
        profile,
        loadable=True,
    )
    found = latest_counts(keyed, pending).select(*[F.col(f.name).cast(f.dataType) for f in spark.createDataFrame([], COUNTS_SCHEMA).schema])

    if fact_store.stored_years(spark, f"{root}/counts"):
        found = store(found, "delivered_counts")
        years = fact_store.affected_years(found)
        if years:
            before = fact_store.read_years(spark, f"{root}/counts", COUNTS_SCHEMA, years)
            fact_store.replace_years(winners(before.unionByName(found)), f"{root}/counts", years)
    else:
        # Nothing to be merged with.
        fact_store.replace_years(found, f"{root}/counts")
        years = fact_store.stored_years(spark, f"{root}/counts")
    publish_table(loaded.join(pending, "file_path", "left_anti").union(pending), root, "loaded")
    log.info("loaded %d workbooks, years %s", count, years)
    return count


def delivered_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact after the last load: one row per month, country and municipality with a count."""
    return facts.pivot_measures(fact_store.read_years(spark, f"{root}/counts", COUNTS_SCHEMA))


def delivered_names(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The registers of municipalities and of countries."""
    return read_register(spark, root, "municipalities"), read_register(spark, root, "countries")
