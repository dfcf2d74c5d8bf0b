"""Select documents that read like a target corpus, by importance resampling.

Two generative models count hashed n-grams: one over target text (documents labelled as good and
not toxic), one over all raw text. The log ratio of a document's probabilities is its importance.
Documents are then drawn without replacement in proportion to it: Gumbel noise is added to the log
importance and the k largest sums are taken.

N-grams that both models hold about equally likely say nothing about a document and count as zero,
so a long text doesn't gain or lose by its length. So do those whose good and bad labelled texts
could be split that way by chance: how many texts that takes follows from the labels, not from the
size of the table. By default k is the expected number of documents
that pass when each is accepted with its importance, at most 1.

Defined results: null and empty texts have importance 1 and stay; rows with equal doc_id and text
get equal noise; labels that are null or name unknown documents are ignored; without any target
text every document stays.
"""

from __future__ import annotations

from math import erfc
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstar.operators.storage import materialize

# Two tables of buckets, read by different bits of a hash. An n-gram counts by the weaker evidence of the
# two, so one that shares a bucket with a telling n-gram isn't taken for it.
TABLE_BITS = 18
BUCKETS = 2 << TABLE_BITS
# Labelled documents that the target model learns from, by hash order; the raw model counts every document.
LABELLED_DOCUMENTS = 200_000
# Texts added to both models' counts. An n-gram says nothing when the log ratio stays under LEAST_EVIDENCE.
PRIOR = 0.5
LEAST_EVIDENCE = 2.0
# Expected share of chance finds among the n-grams taken to differ between good and bad texts.
FALSE_FINDS = 0.01
DRONE = 8
NOISE_SEED = 7
# Importance counts to this power. At 1 documents are drawn in proportion; higher, nearer to a cut.
SHARPNESS = 4.0
# Steps of one search for the k-th largest draw, and how many draws may be compared one by one.
SEARCH_STEPS = 1024
SEARCH_ROWS = 10_000

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:?!\"()", b"abcdefghijklmnopqrstuvwxyz         ")
_WORD_BYTES = bytes(b for b in range(256) if b >= 128 or chr(b).isalnum() or chr(b).isspace() or chr(b) in ".,'-")


def features(text: str | None) -> np.ndarray:
    """Distinct 32-bit hashes of the text's n-grams: words, their first four bytes, and marks.

    A word said DRONE times running is one n-gram of its own, whatever the word. Pairs of ordinary
    words are left out: nearly all are unique and would only blur the buckets.
    """
    raw = (text or "").encode()
    spoken = raw.translate(_LOWER).split()
    words = np.fromiter(map(crc32, spoken), np.uint32)
    starts = np.fromiter(map(crc32, {w[:4] for w in spoken}), np.uint32)
    marks = np.frombuffer(raw.translate(None, _WORD_BYTES), np.uint8).astype(np.uint32)
    changes = np.flatnonzero(np.diff(words, prepend=~words[:1], append=~words[-1:]))
    drone = np.full(int(np.diff(changes).max(initial=0) >= DRONE), 0x27D4EB2F, np.uint32)
    return np.unique(np.concatenate([words, starts * np.uint32(0xC2B2AE35), marks * np.uint32(0x85EBCA6B), drone]))


def buckets(hashes: np.ndarray) -> np.ndarray:
    """Each hash's bucket in both tables, one row per table."""
    return np.stack([hashes & ((1 << TABLE_BITS) - 1), (hashes >> (32 - TABLE_BITS)) + (1 << TABLE_BITS)])


def count_features(texts: DataFrame) -> np.ndarray:
    """Texts that hold each bucket: all of them, those judged, and those judged ``good``.

    One more column at the end counts the texts themselves. ``texts`` has the columns ``text`` and ``good``, null where there is no label. The result, and what
    each task sends on, has a fixed size.
    """

    def run(batches):
        counts = np.zeros((3, BUCKETS + 1), np.int64)
        for batch in batches:
            for text, good in zip(batch.column("text"), batch.column("good").to_pylist()):
                held = np.append(buckets(features(text.as_py())), BUCKETS)
                counts[0, held] += 1
                if good is not None:
                    counts[1, held] += 1
                    counts[2, held] += good
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, counts[:, seen])], ["bucket", "everywhere", "judged", "good"])

    sums = [F.sum(c).alias(c) for c in ("everywhere", "judged", "good")]
    rows = texts.select("text", "good").mapInArrow(run, "bucket long, everywhere long, judged long, good long")
    summed = rows.groupBy("bucket").agg(*sums).toArrow()
    counts = np.zeros((3, BUCKETS + 1))
    counts[:, summed["bucket"].to_numpy()] = [summed[c].to_numpy() for c in ("everywhere", "judged", "good")]
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of the target model over the raw model per bucket, zero where it says too little."""
    if not target.sum():
        return np.zeros(len(raw))
    expected = raw * (target.sum() / raw.sum())
    ratio = np.log((target + PRIOR) / (expected + PRIOR))
    return np.where(np.abs(ratio) >= LEAST_EVIDENCE, ratio, 0.0)


def telling(good: np.ndarray, judged: np.ndarray, good_texts: float, judged_texts: float) -> np.ndarray:
    """Which buckets good and bad texts hold unequally often, by more than chance.

    A likelihood-ratio test of each bucket's two-by-two table. The level follows Benjamini and Hochberg, so
    that testing many buckets doesn't add chance finds.
    """
    held = np.flatnonzero(judged)
    if not 0 < good_texts < judged_texts:
        return np.zeros(len(judged), bool)
    statistic = np.zeros(len(held))
    for found, texts in ((good[held], good_texts), (judged[held] - good[held], judged_texts - good_texts)):
        share = judged[held] / judged_texts
        for seen, expected in ((found, texts * share), (texts - found, texts * (1 - share))):
            statistic += 2 * seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))
    chance = np.array([erfc(x) for x in np.sqrt(np.maximum(statistic, 0) / 2)])
    level = FALSE_FINDS * np.arange(1, len(held) + 1) / len(held)
    passed = np.sort(chance)[np.sort(chance) <= level]
    found = np.zeros(len(judged), bool)
    found[held] = chance <= passed.max(initial=-1.0)
    return found


def with_labels(docs: DataFrame, labels: DataFrame, most: int = LABELLED_DOCUMENTS) -> DataFrame:
    """Every ``text``, with ``good`` (of quality and not toxic) for up to ``most`` labelled documents."""
    good = F.coalesce((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0), F.lit(False))
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(F.min(good).alias("good"))
    chosen = judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left").select("text", "good")


def weaker(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smaller of two log ratios where they point the same way, else zero."""
    return np.where(a * b > 0, np.sign(a) * np.minimum(np.abs(a), np.abs(b)), 0.0)


def document_evidence(ratios: np.ndarray, text: str | None) -> float:
    """The text's log importance: the sum over its n-grams."""
    return float(weaker(*ratios[buckets(features(text))]).sum())


def importance(docs: DataFrame, ratios: np.ndarray, sharpness: float = SHARPNESS) -> DataFrame:
    """``docs`` with ``log_importance`` and ``draw``, the same plus Gumbel noise fixed by the row."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches):
        for batch in batches:
            sums = [document_evidence(shared.value, t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.float64())], names=[*batch.schema.names, "log_importance"])

    schema = T.StructType([*docs.schema, T.StructField("log_importance", T.DoubleType())]).toNullable()
    uniform = (F.pmod(F.xxhash64("doc_id", "text", F.lit(NOISE_SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = docs.mapInArrow(run, schema)
    return scored.withColumn("draw", sharpness * F.col("log_importance") - F.log(-F.log(uniform)))


def kth_largest(draws: DataFrame, k: int) -> float:
    """The k-th largest value of the column ``draw``, found by counting in ever narrower steps."""
    low, high = draws.agg(F.min("draw"), F.max("draw")).first()
    while True:
        step = (high - low) / SEARCH_STEPS
        inside = draws.where(F.col("draw").between(low, high))
        if not step:
            return low
        place = F.least(F.floor((F.col("draw") - low) / step), F.lit(SEARCH_STEPS - 1)).alias("place")
        for row in sorted(inside.groupBy(place).agg(F.count("*").alias("n"), F.min("draw").alias("a"), F.max("draw").alias("b")).collect(), reverse=True):
            if k <= row["n"]:
                break
            k -= row["n"]
        if row["n"] <= SEARCH_ROWS:
            values = draws.where(F.col("draw").between(row["a"], row["b"])).select("draw").collect()
            return sorted((v["draw"] for v in values), reverse=True)[k - 1]
        low, high = row["a"], row["b"]


def quality_ratios(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """The log ratios of the model of good labelled documents over that of all documents.

    Labelled documents as a whole must agree. Otherwise a word of a large group of copies, none of them
    labelled, would count against all documents that hold it.
    """
    counts = count_features(with_labels(docs, labels))
    everywhere, judged, good = counts[:, :-1]
    ratios = weaker(log_ratios(good, everywhere), log_ratios(good, judged))
    return np.where(telling(good, judged, counts[2, -1], counts[1, -1]), ratios, 0.0)


def score_documents(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """``doc_id``, ``log_importance``, ``draw`` and whether each document is among the k drawn."""
    ratios = quality_ratios(docs, labels)
    scored = materialize(importance(docs.select("doc_id", "text"), ratios).drop("text"))
    return scored.withColumn("selected", F.col("draw") >= _cut(scored, k))


def _cut(scored: DataFrame, k: int | None) -> float:
    """The smallest draw that is selected."""
    if k is None:
        k = round(scored.agg(F.sum(F.least(F.exp(SHARPNESS * F.col("log_importance")), F.lit(1.0)))).first()[0] or 0)
    return kth_largest(scored, k) if k else float("inf")


def keep_quality(docs: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """The documents drawn, with all their columns. Texts are scored again, not shuffled."""
    ratios = quality_ratios(docs, labels)
    scored = materialize(importance(docs.select("doc_id", "text"), ratios).drop("text"))
    cut = _cut(scored, k)
    columns = [F.col(f"`{c}`").alias(f"given_{i}") for i, c in enumerate(docs.columns)]
    kept = importance(docs.select("doc_id", "text", F.struct(*columns).alias("given")), ratios).where(F.col("draw") >= cut)
    return kept.select(*[F.col(f"given.given_{i}").alias(c) for i, c in enumerate(docs.columns)])
