"""Remove every long passage that occurs more than once, wherever it starts.

A suffix counts as repeated if its first 200 bytes also start elsewhere in the corpus. Sorting all
suffixes at once would take many times the corpus, so they are sorted one bucket at a time:

1. A cover sample is drawn from each text: of every 200-byte string, the block of 32 bytes with the
   smallest hash. Equal strings hold the same sample block at the same place, wherever they stand, so
   a suffix's sample block names its bucket and only suffixes of one bucket can tie.
2. Neighbouring suffixes with the same sample block form a run. Runs carry a rank of their whole
   content. Runs of equal rank tie over their full length, which settles long repeats, exact copies
   above all, without looking at single suffixes.
3. Only buckets that hold different runs are sorted suffix by suffix. These are the ends of repeats.

A line or passage that very many documents share would gather their runs in one bucket. So each batch of
texts first settles its own copies and sends on one run per rank, and two ranks per bucket: enough to tell
other batches that there are more. Buckets with many suffixes are split by the suffixes' hashes, and there
too each batch sends on one suffix of those that tie.

Suffixes and runs are ordered by 64-bit hashes of their bytes rather than alphabetically: only ties
matter here. Strings are judged on the text as given, and texts are never joined together.

Defined results: a null text is empty; a text shorter than the length stays whole; rows repeated as a
whole are copies of each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstar.operators.storage import materialize

LENGTH = 200
BLOCK = 32
# Suffixes of one bucket that a task sorts at once. Larger buckets are split.
SORTED_AT_ONCE = 1 << 20
# Odd factors that mix the two halves of a hashed string, one per doubling of its length.
_FACTORS = [np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64 | 1) for i in range(1, 12)]


def _hashes(data: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    """Hashes of the strings of each length at every position, by joining halves."""
    table = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64)
    level, powers = table[data], {}
    for i in range(max(lengths).bit_length()):
        powers[1 << i] = level
        if len(level) <= 1 << i:
            break
        level = level[: -(1 << i)] * _FACTORS[i] + level[1 << i :]
        level ^= level >> np.uint64(29)
    found = []
    for length in lengths:
        count, at, joined = len(data) - length + 1, 0, np.zeros(len(data) - length + 1, np.uint64)
        for size in sorted(powers, reverse=True):
            if length & size:
                joined = joined * _FACTORS[-1] + powers[size][at : at + count]
                joined ^= joined >> np.uint64(31)
                at += size
        found.append(joined)
    return found


def _least_in_windows(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def suffix_runs(data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of suffixes: bucket, rank, first suffix and number of suffixes; and each suffix's name."""
    if len(data) < length:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.int64, np.uint64))
    blocks, names = _hashes(data, [min(BLOCK, length), length])
    # The hash decides, then the leftmost place.
    keyed = blocks & np.uint64(0xFFFFFFFF00000000) | np.arange(len(blocks), dtype=np.uint64)
    sample = _least_in_windows(keyed, length - min(BLOCK, length) + 1)
    first = np.flatnonzero(np.diff(sample, prepend=~sample[:1]))
    count = np.diff(first, append=len(sample))
    last = first + count - 1
    place = (sample[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # A run is shorter than a suffix, so its first and last suffix cover all its bytes.
    rank = (names[first] * _FACTORS[0] + names[last]) * _FACTORS[1] + count.astype(np.uint64)
    return blocks[place].view(np.int64), rank.view(np.int64), first, count, names


def _merged(spans) -> list[tuple[int, int]]:
    """Overlapping and touching (start, end) spans joined, in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def _packed(texts: DataFrame) -> DataFrame:
    """``texts(row, text, others)`` with the text compressed, since joins move it between machines."""

    def run(batches):
        squeeze = zstandard.ZstdCompressor().compress
        for batch in batches:
            packed = [None if t is None else squeeze(t.encode()) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(packed, pa.binary()), batch.column("others")], ["row", "packed", "others"])

    return texts.mapInArrow(run, T.StructType().add("row", "long").add("packed", "binary").add("others", texts.schema["others"].dataType).toNullable())


def _unpacked(column) -> list[bytes | None]:
    stretch = zstandard.ZstdDecompressor().decompress
    return [None if p is None else stretch(p) for p in column.to_pylist()]


def _standing(bucket: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each run: whether its rank occurs again here, whether it is the rank's first, and whether it is sent on.

    Only the first runs of a bucket's first two ranks are sent on.
    """
    order = np.lexsort((rank, bucket))
    bucket, rank = bucket[order], rank[order]
    new_bucket = np.diff(bucket, prepend=~bucket[:1]) != 0
    new_rank = new_bucket | (np.diff(rank, prepend=~rank[:1]) != 0)
    ranks_before = np.cumsum(new_rank)
    place = ranks_before - np.maximum.accumulate(np.where(new_bucket, ranks_before, 0))
    found = np.zeros((3, len(order)), bool)
    found[:, order] = ~new_rank | ~np.append(new_rank[1:], True), new_rank, new_rank & (place < 2)
    return found[0], found[1], found[2]


def _runs(texts: DataFrame, length: int) -> DataFrame:
    names = ["row", "bucket", "rank", "first", "count", "copied", "speaks", "sent"]

    def run(batches):
        for batch in batches:
            found = [suffix_runs(_bytes(text), length)[:4] for text in batch.column("text").to_pylist()]
            if found:
                rows = np.repeat(batch.column("row").to_numpy(), [len(f[0]) for f in found])
                bucket, rank, first, count = (np.concatenate(c) for c in zip(*found))
                columns = [rows, bucket, rank, first, count, *_standing(bucket, rank)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    return texts.mapInArrow(run, ", ".join(f"`{n}` {'long' if i < 5 else 'boolean'}" for i, n in enumerate(names)))


# Suffixes on their way to the others of their bucket: the hashes ``names`` of a run of ``row`` from ``first`` on.
# In a split bucket, those of one part, each with its own row and place. Or a tie found already, ``first`` to ``end``.
_SUFFIXES = {"row": pa.int64(), "bucket": pa.int64(), "part": pa.int64(), "first": pa.int64(), "end": pa.int64(), "names": pa.binary(), "rows": pa.binary(), "places": pa.binary()}


def _stretches(tied: np.ndarray, row: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each stretch of neighbouring suffixes that are all tied."""
    goes_on = tied[:-1] & tied[1:] & (np.diff(place) == 1) & (np.diff(row) == 0)
    return np.flatnonzero(tied & ~np.append(False, goes_on)), np.flatnonzero(tied & ~np.append(goes_on, False))


def _dealt(runs: list[tuple], length: int):
    """Rows of ``_SUFFIXES`` for one batch's runs (row, bucket, parts, first, names) in split buckets."""
    row, bucket, parts, first = (np.repeat(np.array(c), [len(r[4]) for r in runs]) for c in list(zip(*runs))[:4])
    name = np.concatenate([r[4] for r in runs])
    place = first + np.concatenate([np.arange(len(r[4])) for r in runs])
    tied, speaks, _ = _standing(bucket, name.view(np.int64))
    for start, end in zip(*_stretches(tied, row, place)):
        yield int(row[start]), int(row[start] ^ place[start]), 0, int(place[start]), int(place[end]) + length, None, None, None
    part = (name >> np.uint64(20)).astype(np.int64) % parts
    sent = np.flatnonzero(speaks)
    sent = sent[np.lexsort((part[sent], bucket[sent]))]
    for some in np.split(sent, np.flatnonzero((np.diff(bucket[sent]) != 0) | (np.diff(part[sent]) != 0)) + 1):
        yield None, int(bucket[some[0]]), int(part[some[0]]), None, None, name[some].tobytes(), row[some].tobytes(), place[some].tobytes()


def _suffixes(texts: DataFrame, length: int) -> DataFrame:
    """The suffixes of the runs listed in ``open``, as rows of ``_SUFFIXES``."""

    def run(batches):
        for batch in batches:
            out, split = [], []
            for row, text, runs in zip(batch.column("row").to_pylist(), _unpacked(batch.column("packed")), batch.column("open").to_pylist()):
                names = suffix_runs(np.frombuffer(text or b"", np.uint8), length)[4]
                for r in runs:
                    own = names[r["first"] : r["first"] + r["count"]]
                    if r["parts"] > 1:
                        split.append((row, r["bucket"], r["parts"], r["first"], own.copy()))
                    else:
                        out.append((row, r["bucket"], 0, r["first"], None, own.tobytes(), None, None))
            if split:
                out += _dealt(split, length)
            columns = [pa.array([r[i] for r in out], kind) for i, kind in enumerate(_SUFFIXES.values())]
            yield pa.RecordBatch.from_arrays(columns, list(_SUFFIXES))

    return texts.mapInArrow(run, ", ".join(f"`{n}` {'binary' if kind == pa.binary() else 'long'}" for n, kind in _SUFFIXES.items()))


def _ties(suffixes: DataFrame, length: int) -> DataFrame:
    """Sort each bucket's suffixes, or each part's, and return the spans of those that tie with another."""

    def settle(held):
        groups = np.cumsum([a[:2] != b[:2] for a, b in zip(held, [held[0], *held])])
        sizes = [len(h[3]) // 8 for h in held]
        name = np.frombuffer(b"".join(h[3] for h in held), np.uint64)
        row = np.concatenate([np.full(n, h[2]) if h[5] is None else np.frombuffer(h[5], np.int64) for n, h in zip(sizes, held)])
        place = np.concatenate([np.arange(h[4], h[4] + n) if h[5] is None else np.frombuffer(h[6], np.int64) for n, h in zip(sizes, held)])
        tied, _, _ = _standing(np.repeat(groups, sizes), name.view(np.int64))
        starts, ends = _stretches(tied, row, place)
        return pa.RecordBatch.from_arrays([pa.array(row[starts]), pa.array(place[starts]), pa.array(place[ends] + length)], ["row", "start", "end"])

    def run(batches):
        held: list[tuple] = []
        for batch in batches:
            known = batch.filter(pc.is_valid(batch.column("end")))
            yield pa.RecordBatch.from_arrays([known.column(c) for c in ("row", "first", "end")], ["row", "start", "end"])
            open_ = batch.filter(pc.is_null(batch.column("end")))
            held += zip(*(open_.column(c).to_pylist() for c in ("bucket", "part", "row", "names", "first", "rows", "places")))
            # The last bucket may go on in the next batch.
            cut = next((i for i in range(len(held) - 1, 0, -1) if held[i][:2] != held[i - 1][:2]), 0)
            if cut:
                yield settle(held[:cut])
                held = held[cut:]
        if held:
            yield settle(held)

    return suffixes.repartition("bucket", "part").sortWithinPartitions("bucket", "part").mapInArrow(run, "row long, start long, end long")


def repeated_spans(texts: DataFrame, length: int = LENGTH, most: int = SORTED_AT_ONCE) -> DataFrame:
    """``row`` and ``spans``: byte ranges of ``texts(row, text, others)`` covered by repeated strings.

    Buckets of more than ``most`` suffixes are split into parts of about that size.
    """
    # Runs that aren't sent on meet no others, so they are spread evenly.
    runs = _runs(texts.select("row", "text"), length)
    runs = runs.withColumn("meets", F.when(F.col("sent"), F.col("bucket")).otherwise(F.xxhash64("row", "first"))).repartition("meets")
    same_rank = Window.partitionBy("meets", "rank")
    speaks = F.col("speaks") & (F.row_number().over(same_rank.orderBy(F.desc("speaks"), "row", "first")) == 1)
    runs = runs.withColumns({"copied": F.col("copied") | (F.count("*").over(same_rank) > 1), "speaks": speaks})
    ranks = F.sum(F.col("speaks").cast("int")).over(Window.partitionBy("meets"))
    # Most buckets hold a single run and end here.
    runs = runs.withColumn("open", F.col("speaks") & (~F.col("sent") | (ranks > 1)))
    runs = materialize(runs.where("copied or open").select("row", "bucket", "first", "count", "copied", "open"))
    whole = runs.where("copied").select("row", F.col("first").alias("start"), (F.col("first") + F.col("count") - 1 + length).alias("end"))
    crowded = runs.where("open").groupBy("bucket").agg(F.ceil(F.sum("count") / most).alias("parts")).where("parts > 1")
    each = F.struct("bucket", "first", "count", F.coalesce("parts", F.lit(1)).alias("parts"))
    open_ = runs.where("open").join(crowded, "bucket", "left").groupBy("row").agg(F.collect_set(each).alias("open"))
    ties = _ties(_suffixes(_packed(texts).join(open_, "row").select("row", "packed", "open"), length), length)
    return whole.union(ties).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _with_spans(docs: DataFrame, others: list[str], length: int) -> DataFrame:
    """``packed`` text, ``spans`` to remove and the columns ``others`` as ``others.c0``, ``others.c1`` and so on.

    Rows equal in doc_id and text share their spans.
    """
    kept = F.struct(F.lit(0).alias("none"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)])
    texts = docs.select(F.xxhash64("doc_id", "text").alias("row"), "text", kept.alias("others"))
    return _packed(texts).join(repeated_spans(texts, length), "row", "left").select("packed", "spans", "others")


def _cuts(batch: pa.RecordBatch):
    """Each text's bytes, merged spans and the bytes left; no bytes for a null text."""
    for data, spans in zip(_unpacked(batch.column("packed")), batch.column("spans").to_pylist()):
        merged = _merged((s["start"], s["end"]) for s in spans or [])
        ends = [0, *(end for _, end in merged)]
        left = data and b"".join(data[a:b] for a, b in zip(ends, [*(start for start, _ in merged), len(data)]))
        yield data, merged, left


def cut_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``docs`` with repeated passages taken out of ``text``; characters cut in two go as well."""
    others = [c for c in docs.columns if c != "text"]
    rows = _with_spans(docs, others, length)

    def run(batches):
        for batch in batches:
            texts = [left if left is None else left.decode(errors="ignore") for _, _, left in _cuts(batch)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()), batch.column("others")], ["text", "others"])

    cut = rows.mapInArrow(run, T.StructType().add("text", "string").add("others", rows.schema["others"].dataType))
    return cut.select(*[F.col("text") if c == "text" else F.col(f"others.c{others.index(c)}").alias(c) for c in docs.columns])


def repeat_report(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: its bytes, how many were removed in how many runs, and a digest of the rest."""
    names = ["n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def run(batches):
        for batch in batches:
            found = [(len(data or b""), len(data or b"") - len(left or b""), len(spans), hashlib.sha256(left or b"").hexdigest()) for data, spans, left in _cuts(batch)]
            columns = [pa.array([f[i] for f in found], pa.string() if i == 3 else pa.int64()) for i in range(4)]
            yield pa.RecordBatch.from_arrays([batch.column("others").field("c0"), *columns], ["doc_id", *names])

    rows = _with_spans(docs.select(F.col("doc_id").cast("long"), "text"), ["doc_id"], length)
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
