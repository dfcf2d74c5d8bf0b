"""The manifest against a plain tree built in memory, on made-up documents."""

import hashlib
from collections import defaultdict

import pytest

from tabstar.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, digest string, total int, received_text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and each leaf's runs with its place in them."""
    paths, nodes, under = [[] for _ in leaves], leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        runs = [slice(a, a + 16) for a in range(0, len(nodes), 16)]
        for run in runs:
            for at, members in enumerate(under[run]):
                for i in members:
                    paths[i].append((nodes[run], at))
        nodes, under = [sha(*nodes[run]) for run in runs], [sum(under[run], []) for run in runs]
    return nodes[0], paths


def expected(rows):
    parts = defaultdict(list)
    for doc_id, source, lang, n_chars, text, *_, received in rows:
        parts[source].append((doc_id is not None, doc_id or 0, leaf(doc_id, source, lang, n_chars, text), leaf(doc_id, source, lang, n_chars, received)))
    parts = {s: sorted(parts[s]) for s in sorted(parts, key=lambda s: (s is not None, (s or "").encode()))}
    subs = [tree([r[2] for r in found]) for found in parts.values()]
    root, tops = tree([s[0] for s in subs])
    for found, (subroot, paths), top in zip(parts.values(), subs, tops):
        for (named, doc_id, own, received), path in zip(found, paths):
            siblings = [d for run, at in path + top for i, d in enumerate(run) if i != at]
            for run, at in path + top:
                received = sha(*run[:at], received, *run[at + 1 :])
            yield (doc_id if named else None, own, subroot, root, sha(*siblings), received, received == root)


def documents():
    """One large source, many small ones, and odd rows: nulls, repeated rows, long and accented texts."""
    sizes = {"large": 600, "sixteen": 16, "seventeen": 17, "": 1, None: 3, **{f"s{i}": 1 for i in range(20)}}
    rows, doc_id = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = f"Ä text {doc_id}" * (1 + doc_id % 3)
            rows.append((doc_id, source, "en", len(text), text, "x", 1, text if doc_id % 5 else text.lower()))
            doc_id += 7
    rows += [rows[3], rows[3], (None, "large", None, None, None, None, None, None), (-5, "large", "", 0, "", None, 2, ""), (-6, "s1", "en", 9, "long " * 100_000, "x", 3, "other")]
    return rows


@pytest.mark.parametrize("digits", [1, 3])
def test_equals_a_tree_in_memory(spark, monkeypatch, digits):
    """Blocks of 16 nodes make the same trees as blocks of 4096."""
    monkeypatch.setattr(manifest, "DIGITS", digits)
    monkeypatch.setattr(manifest, "BLOCK", 16**digits)
    rows = documents()
    found = manifest.prove_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), received={"text": "received_text"})
    order = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=order) == sorted(expected(rows), key=order)


def test_one_row_and_none(spark):
    row = (1, "a", "en", 1, "t", "x", 1, "t")
    own = leaf(*row[:5])
    found = manifest.prove_rows(spark.createDataFrame([row], SCHEMA)).collect()
    assert list(map(tuple, found)) == [(1, own, own, own, sha(), own, True)]
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).count() == 0
