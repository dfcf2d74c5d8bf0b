"""Document operators on small made-up rows, against brute-force versions."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tabstar.llm import bytepair, packing, pii, quality, repeats, simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, spans string, `a.b` int, nested struct<`my field`: int, `c.d`: array<string>>"
rng = random.Random(4)


def words(n, letters="abcdeé"):
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(1, 7))) for _ in range(n))


PASSAGE = words(60)
TEXTS = [
    None, "", "   ", "one", "two words", PASSAGE, PASSAGE, f"{words(20)} {PASSAGE} {words(30)}", f"{PASSAGE[7:]} {words(9)}",
    "a" * 199, "b" * 200, "c" * 1500, "xyz " * 120, words(4000), "\n\n tabs\tand  gaps 　 end ", "it's DON'T we'll 123 你好 🙂",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows: nulls in every column, repeated rows, and columns named like the operators' own."""
    rows = [(i, t, "en", "s", len(t or ""), "r", None, i, (i, ["x", None])) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[7], (99, *[None] * 8)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_repeats_equal_brute_force(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    starts = Counter(t[i : i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = Counter()
    for doc, text in rows:
        covered = np.zeros(len(text) + 1, bool)
        for i in range(len(text) - 199):
            if starts[text[i : i + 200]] > 1:
                covered[i : i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~covered[:-1]])
        expected[doc, len(text), int(covered.sum()), int((np.diff(covered.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, repeats.repeat_report(docs).collect())) == expected
    assert repeats.repeat_report(empty).count() == 0


@pytest.mark.parametrize("most", [1 << 20, 50])
def test_passages_that_most_documents_share(spark, most):
    """A line, a passage and whole copies in most texts, over several tasks and batches, with split buckets and without."""
    line, passage = words(12)[:60], words(70)
    texts = [(words(30), line, words(40), passage if i % 3 else words(9), words(i % 50)) for i in range(150)]
    rows = [(i, " ".join(t), None) for i, t in enumerate(texts + texts[:40])]
    docs = spark.createDataFrame(rows, "row long, text string, others string").repartition(5)
    encoded = [(row, text.encode()) for row, text, _ in rows]
    starts = Counter(data[i : i + 200] for _, data in encoded for i in range(len(data) - 199))
    expected = {}
    for row, data in encoded:
        spans = repeats._merged((i, i + 200) for i in range(len(data) - 199) if starts[data[i : i + 200]] > 1)
        if spans:
            expected[row] = spans
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 16)
    found = {r.row: repeats._merged(map(tuple, r.spans)) for r in repeats.repeated_spans(docs, most=most).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == expected


def test_simhash_groups_equal_brute_force(docs, empty):
    found = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_report(docs).collect()}
    group = {d: d for d in found}
    for _ in found:
        for a, (x, _) in found.items():
            for b, (y, _) in found.items():
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {d: c for d, (_, c) in found.items()} == group
    assert found[0] == (0, 0) and found[5][1] == found[6][1] == 5
    assert simhash.near_duplicate_report(empty).count() == 0


PERSONAL = [
    # Made up: addresses, numbers and cards that belong to nobody.
    "mail a.b+c@x-1.example.com, then d@e.f@g.h",
    "host 10.0.0.255 but 10.0.0.256 no; 1.2.3.4.5.6.7.8 twice",
    "card 4539 1488 0343 6467 or 4539-1488-0343-6468",
    "call +1 (743) 555-3824 or +12 3",
    "iban GB82 WEST 1234 5698 7654 32 and GB83 WEST 1234 5698 7654 32",
    "phone: 743-555-3824", "order 743-555-3824", None, "",
]


def test_personal_data_by_kind(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in pii.pii_report(docs).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    for doc, kind in ((0, "email"), (1, "ip")):
        spans = [(m.start(), m.end()) for m in re.finditer(plain[kind], PERSONAL[doc]) if "256" not in m[0]]
        assert found[doc] == ",".join(f"{kind}:{a}:{b}" for a, b in spans)
    assert (found[2], found[3], found[4]) == ("card:5:24", "phone:5:22", "iban:5:32")
    assert (found[5], found[6], found[7], found[8]) == ("local_phone:7:19", "", "", "")
    masked = [r.text for r in pii.mask_pii(docs).orderBy("doc_id").collect()]
    assert masked[2] == "card <CARD> or 4539-1488-0343-6468" and masked[7] is None


def test_packing_places_every_token_once(docs, empty):
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, size=128).collect()
    tokens = packing.WordEncoder(path).library
    for doc, text in enumerate(TEXTS):
        ids = [*tokens.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = {(r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == doc}
        assert pieces == {(i, len(ids[i : i + 128]), packing.zlib.crc32(np.array(ids[i : i + 128], "<u4").tobytes())) for i in range(0, len(ids), 128)}
    ends = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 128 and sum(ends.values()) >= 0.95 * 128 * (len(ends) - 1)
    assert packing.pack_documents(empty, path).count() == 0


def test_packed_sequences_hold_the_ids(docs):
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack_documents(docs.where("doc_id < 20"), path, size=128, with_ids=True).collect()
    assert all(len(r.ids) == r.length and packing.zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in rows)
    pieces = sorted((r.start, r.ids) for r in rows if r.doc_id == 13)
    assert sum((ids for _, ids in pieces), []) == [*packing.WordEncoder(path).library.encode(TEXTS[13], add_special_tokens=False).ids, 1]


def test_byte_pairs_equal_the_library(spark, docs, empty):
    """All odd documents, words of many lengths with and without repeats, and separators only Python takes for spaces."""
    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    split = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    library = tiktoken.Encoding("test", pat_str=split, mergeable_ranks=bytepair.ByteEncoder(path).ids, special_tokens={})
    more = ["".join(rng.choices("abcdeéßn", k=n)) for n in (30, 63, 64, 65, 66, 300, 5000)] + ["ab" * 3000, "a\x1cb\x1f c\x85d", "e" * 100_000]
    given = {**dict(enumerate(TEXTS)), 99: None, **dict(enumerate(more, 100))}
    rows = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(more, 100)), "doc_id long, text string"))
    found = bytepair.token_report(rows, path).collect()
    assert len(found) == len(TEXTS) + len(more) + 2
    for r in found:
        text = given[r.doc_id] or ""
        ids = np.array(library.encode_ordinary(text), "<u4")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
    assert bytepair.token_report(empty, path).count() == 0


def test_quality_on_held_out_documents(spark):
    """Made-up corpus: good prose, symbol junk, and prose with an insult that only bad documents hold."""
    def text(kind):
        body = words(60)
        return body if kind == "good" else " ".join(f"{w}##" for w in body.split()) if kind == "junk" else f"{body} mudface {words(5)}"

    kinds = [("good", "good", "good", "junk", "rude")[i % 5] for i in range(3000)]
    docs = spark.createDataFrame([(i, text(k)) for i, k in enumerate(kinds)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(k != "junk"), int(k == "rude")) for i, k in enumerate(kinds) if i % 2], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_quality(docs, labels).collect()}
    held_out = range(0, 3000, 2)
    assert sum((i in kept) != (kinds[i] == "good") for i in held_out) < 15


def test_quality_on_few_labels(spark):
    """Made-up corpus: in 300 documents, an insult that 15 labelled ones hold is enough to drop the others with it."""
    texts = [f"{words(40)} {'mudface' if i % 10 < 1 else ''} {words(5)}" for i in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 10 < 1)) for i in range(150)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.keep_quality(docs, labels).collect()}
    assert sum((i in kept) != (i % 10 > 0) for i in range(150, 300)) < 3


@pytest.mark.parametrize("values", [[1.0, 2.0, 2.0, 5.0], [3.0] * 4, list(np.random.default_rng(0).normal(size=500))])
def test_kth_largest(spark, values, monkeypatch):
    monkeypatch.setattr(quality, "SEARCH_ROWS", 3)
    draws = spark.createDataFrame([(float(v),) for v in values], "draw double")
    for k in (1, 2, len(values)):
        assert quality.kth_largest(draws, k) == sorted(values, reverse=True)[k - 1]


def test_stages_keep_the_columns(spark, docs, empty, scratch):
    """Every stage takes odd and empty documents and returns their columns, with rows only removed."""
    labels = spark.createDataFrame([(5, 1, 0), (None, 1, 0), (13, None, None)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    for given in (docs, empty):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            out = stage(spark, given, scratch)
            assert out.dtypes == given.dtypes
            assert out.count() <= given.count()
    clean = corpus_pipeline.without_repeats(spark, docs, scratch).where(F.col("doc_id") == 4).first()
    assert clean.text == "two words" and clean["a.b"] == 4 and clean.nested["my field"] == 4


def test_repeated_rows_survive_once(spark, scratch):
    """A text given several times, with equal, other or no doc_ids, comes out of the stages whole and once."""
    named, unnamed, second = (words(80, letters) for letters in ("abcde", "fghij", "klmno"))
    rows = [(1, named), (1, named), (2, named), (None, named), (None, unnamed), (None, unnamed), (2, second)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
    assert Counter(map(tuple, docs.collect())) == Counter([(1, named), (None, unnamed), (2, second)])
