"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits. It is split into more blocks than the bits that may differ, so two close
fingerprints agree on several whole blocks. Fingerprints meet in a join on such blocks, and the
number of differing bits decides. Only distinct fingerprints take part, so exact copies cost one
row each however many there are.

Defined results: a null or blank text has fingerprint zero and links like any other; a text with
fewer words than a shingle is one shingle; repeated rows share their document's group.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstar.llm.components import connected_components
from tabstar.operators.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Blocks beyond the bits that may differ. A pair then agrees on at least this many blocks, and the
# join key is made of that many: 38 bits or so, which keeps unrelated fingerprints apart.
SPARE_BLOCKS = 3


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64 majority bits of the shingles' hashes, as a signed integer."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    shingles = zip(*(tokens[i:] for i in range(words))) if len(tokens) >= words else [tokens]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (a signed 64-bit integer) of every row."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))

    def run(batches):
        for batch in batches:
            found = [fingerprint(t.as_py(), words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.int64())], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint long").withColumnRenamed("id", id_col)


def block_keys(max_distance: int = MAX_DISTANCE) -> list[int]:
    """Bit masks of the blocks that a close pair may agree on."""
    edges = np.linspace(0, 64, max_distance + SPARE_BLOCKS + 1).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(blocks, SPARE_BLOCKS)]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_pairs(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``fingerprint`` values that differ in few bits."""
    masks = [_signed(m) for m in block_keys(max_distance)]
    keys = F.array(*[F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)])
    blocks = distinct.select("fingerprint", F.explode(keys).alias("block"))
    left, right = blocks.withColumnRenamed("fingerprint", "a"), blocks.withColumnRenamed("fingerprint", "b")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    return left.join(right, "block").where((F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, max_distance: int = MAX_DISTANCE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest doc_id linked, however indirectly."""
    marked = materialize(fingerprints(docs, words=words))
    distinct = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    linked = connected_components(close_pairs(distinct, max_distance))
    rooted = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    least = rooted.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, max_distance: int = MAX_DISTANCE, words: int = SHINGLE_WORDS) -> DataFrame:
    """Keep one row of each group: the one with the smallest doc_id, or any if none has a doc_id.

    Rows are told apart by doc_id and text. Only those that occur more than once are shuffled with their
    texts, and one of each is taken.
    """
    identity = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(docs.select(identity.alias("doc_id"), "text"), max_distance, words)
    counted = groups.groupBy("doc_id", "component_id").agg(F.count("*").alias("copies"))
    surplus = materialize(counted.select(F.col("doc_id").alias("identity"), (F.col("doc_id") == F.col("component_id")).alias("first"), "copies").where("not first or copies > 1"))
    given = F.struct(*[F.col(f"`{c}`").alias(f"given_{i}") for i, c in enumerate(docs.columns)])
    rows = docs.select(identity.alias("identity"), given.alias("given"))
    kept = rows.join(surplus, "identity", "left_anti").select("given")
    repeated = surplus.where("first")
    if not repeated.isEmpty():
        kept = kept.union(rows.join(repeated, "identity", "left_semi").groupBy("identity").agg(F.first("given").alias("given")).select("given"))
    return kept.select(*[F.col(f"given.given_{i}").alias(c) for i, c in enumerate(docs.columns)])


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """The groups of all documents, with fingerprints as 16 hexadecimal digits."""
    groups = near_duplicate_groups(docs)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
