"""A manifest of a dataset that proves for each row what it held: Merkle trees over the rows' digests.

Rows are the leaves of one tree per part, such as a source, in the order of their ids. The parts' roots
are the leaves of the tree on top, whose root stands for the whole dataset. Every node joins up to 16
consecutive ones. A row's proof is the digests of its siblings on the way up: with them anyone who holds
the row can compute the root, without the other rows.

A row's rank within its part, written in base 16, says where it stands in the tree. Within blocks of
bounded size the digits are grouped away one after the other, lowest first, each time nesting what the
group held. The roots of the blocks are treated in the same way until one node is left per part. Then the
blocks are opened again from the top, which hands every row its siblings without a join.

Defined results: null values differ from empty ones; rows without an id come first in their part; repeated
rows are leaves of their own; rows without a part form a part; a lone row is its part's root; an empty
table has no tree and gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstar.operators.storage import materialize

FAN = 16
# Digits that one block holds: 4096 nodes, whose digests take about half a megabyte.
DIGITS = 3
BLOCK = FAN**DIGITS
DIGEST_CHARS = 64
ROW_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of the parts put together, as lowercase hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values. Each carries its length, so values can't run into each other."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts])


def placed(leaves: DataFrame, *order: str) -> DataFrame:
    """Number the leaves of each ``tree`` from 0 as ``place``, and count them as ``total``.

    A tree may span many tasks: each task numbers its own leaves, and the counts of the tasks before are added.
    """
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = materialize(ranged.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("row")))
    tasks = ranged.groupBy("tree", "task").agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tasks.select(
        "tree", "task", (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("offset"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("total"),
    )
    return ranged.join(offsets, ["tree", "task"]).withColumn("place", F.col("row") + F.col("offset"))


def rolled_up(nodes: DataFrame) -> DataFrame:
    """One row per block of nodes: its ``digest``, and in ``item`` all its nodes, nested as in the tree.

    A level joins its nodes only while the tree has several left; ``joined`` then holds their digests.
    """
    digits = [f"digit_{k}" for k in range(DIGITS)]
    places = [(F.floor(F.col("place") / FAN**k) % FAN).alias(d) for k, d in enumerate(digits)]
    keys = ["tree", "total", "block"]
    rows = nodes.select("tree", "total", F.floor(F.col("place") / BLOCK).alias("block"), *places, "digest", "item")
    # Dealt out once by block; the groups below lie within it.
    rows = rows.repartition("tree", "block")
    for k in range(DIGITS):
        kept = [*keys, *digits[k + 1 :]]
        node = F.struct(F.col(digits[k]).alias("at"), "digest", "item")
        joined = F.array_join(F.transform("nodes", lambda n: n["digest"]), "")
        several = F.col("total") > FAN**k
        rows = rows.groupBy(*kept).agg(F.sort_array(F.collect_list(node)).alias("nodes")).withColumn("joined", joined)
        item = F.struct(F.when(several, F.col("joined")).alias("joined"), "nodes").alias("item")
        rows = rows.select(*kept, F.when(several, digest(F.col("joined"))).otherwise(F.col("joined")).alias("digest"), item)
    return rows


def opened(blocks: DataFrame) -> DataFrame:
    """One row per node of the blocks, with its ``path``: the digests joined at each level and its place there, lowest first."""
    for _ in range(DIGITS):
        nodes = blocks.select("tree", "place", "top", "path", "item.joined", F.explode("item.nodes").alias("node"))
        step = F.array(F.struct("joined", F.col("node.at").alias("at")))
        blocks = nodes.select(
            "tree", (F.col("place") * FAN + F.col("node.at")).alias("place"), "top",
            F.when(F.col("joined").isNull(), F.col("path")).otherwise(F.concat(step, "path")).alias("path"), "node.digest", "node.item",
        )
    return blocks


def proven(nodes: DataFrame, tops: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every node with its path to the top.

    ``tops`` gets one row per tree, with the tree's root as ``digest``, and adds ``top`` and the ``path`` from there on.
    """
    blocks = materialize(rolled_up(nodes))
    largest = blocks.agg(F.max("total")).first()[0] or 0
    heads = blocks.select("tree", F.ceil(F.col("total") / BLOCK).alias("total"), F.col("block").alias("place"), "digest", F.lit(None).cast("int").alias("item"))
    above = (proven(heads, tops) if largest > BLOCK else tops(heads)).select("tree", "place", "top", "path")
    # Each block meets the one row that tells its way up.
    met = blocks.select("tree", F.col("block").alias("place"), "item").unionByName(above, allowMissingColumns=True)
    return opened(met.groupBy("tree", "place").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("item", "top", "path")]))


def _root(heads: DataFrame) -> DataFrame:
    return heads.select("tree", "place", F.col("digest").alias("top"), F.array().cast("array<struct<joined:string,at:bigint>>").alias("path"))


def _over_parts(heads: DataFrame) -> DataFrame:
    """The parts' roots as leaves of the tree on top."""
    parts = heads.select(F.struct(F.lit(0).alias("whole")).alias("tree"), "tree.part", "digest", F.struct("tree", "place").alias("item"))
    found = proven(placed(parts, "part"), _root)
    return found.select("item.tree", "item.place", F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root")).alias("top"), "path")


def prove_rows(rows: DataFrame, part: str = "source", id_col: str = "doc_id", columns: tuple[str, ...] = ROW_COLUMNS, received: dict[str, str] | None = None) -> DataFrame:
    """Each row's digest, the roots above it, its proof's digest, and whether the row as received leads to the root.

    ``received`` names, for some of ``columns``, the column that holds the value to be checked; by default
    the rows are checked as they are.
    """
    checked = [F.col(f"`{(received or {}).get(c, c)}`") for c in columns]
    leaves = rows.select(
        F.struct(F.col(f"`{part}`").alias("part")).alias("tree"), F.col(f"`{id_col}`").alias("id"),
        row_digest(*[F.col(f"`{c}`") for c in columns]).alias("digest"), row_digest(*checked).alias("received"),
    )
    # Digests are kept before the sort, which reads its input twice.
    leaves = placed(materialize(leaves), "id", "digest", "received").withColumn("item", F.struct("id", "received"))
    found = proven(leaves, _over_parts)

    def siblings(step):
        at = (step["at"] * DIGEST_CHARS).cast("int")
        return F.concat(F.substring(step["joined"], F.lit(1), at), F.substring(step["joined"], at + DIGEST_CHARS + 1, F.length(step["joined"])))

    def joined_with(own, step):
        return F.sha2(F.overlay(step["joined"], own, (step["at"] * DIGEST_CHARS + 1).cast("int"), F.lit(DIGEST_CHARS)), 256)

    folded = F.aggregate("path", F.col("item.received"), joined_with)
    return found.select(
        F.col("item.id").alias(id_col), F.col("digest").alias("leaf"), "top.subroot", "top.root",
        digest(F.array_join(F.transform("path", siblings), "")).alias("proof_sha256"), folded.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
