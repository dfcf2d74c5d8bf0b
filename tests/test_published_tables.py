"""Name suggestions, re-issued workbooks and limits of confidential counts, on made-up cells."""

import random
from itertools import product

import numpy as np

from small_workbooks import cells, codes
from tabstar.plans.suggestions import close_names, suggest_names


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_close_names_are_all_found(spark):
    """Random short and long names over three letters, against all pairs."""
    rng = random.Random(6)
    names = sorted({"".join(rng.choices("abc", k=rng.choice([0, 1, 2, 3, 5, 8, 12]))) for _ in range(150)})
    known, unknown = names[::2], names[1::2]
    tables = [spark.createDataFrame([("k", n) for n in side], "kind string, name string") for side in (unknown, known)]
    found = {(r.name, r.suggestion): r.distance for r in close_names(*tables).collect()}
    assert found == {(a, b): edits(a, b) for a, b in product(unknown, known) if edits(a, b) <= 2}


def test_suggestions(spark):
    feed = [(1, "Blde", "2.1 Avstrija"), (1, "Blde", "2.1 Avstrija"), (2, " Blde ", "Avstria"), (3, "Kranj", "Xxxxxxxxx")]
    revisions = spark.createDataFrame(feed, "revision_id long, location string, origin string")
    withdrawals = spark.createDataFrame([(1, "BLED", "Avstria")], "withdrawal_id long, location string, origin string")
    municipalities = spark.createDataFrame([(1, "Bled"), (2, "Kranj")], "municipality_id long, obcina string")
    found = {tuple(r) for r in suggest_names(revisions, withdrawals, cells(spark), municipalities, codes(spark)).collect()}
    assert found == {
        ("location", "Blde", "Bled", 2, 2), ("location", "BLED", "Bled", 0, 1), ("origin", "Avstria", "Avstrija", 1, 2), ("origin", "Xxxxxxxxx", None, None, 1),
    }


def book(path, rows, first_column=6, origins=("A", "B")):
    """Cells of a workbook: ``rows`` maps (month, location) to one text per origin."""
    out = [(path, "S", 1, 3, 5, "2 TUJI")] + [(path, "S", 1, 3, first_column + i, f"2.{i + 1} {o}") for i, o in enumerate(origins)]
    for n, ((month, place), (total, *texts)) in enumerate(rows.items(), 5):
        out += [(path, "S", 1, n, 1, month), (path, "S", 1, n, 2, place), *([(path, "S", 1, n, 5, total)] if total else [])]
        out += [(path, "S", 1, n, first_column + i, t) for i, t in enumerate(texts) if t]
    return out
