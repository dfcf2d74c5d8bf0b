"""A hand-made pair of monthly cross-tabs (arrivals and overnight stays) as cell tables.

All values are made up for the tests. Each value cell is ``arrivals / overnights``:

    row | A       | B          | F 2.1 Avstrija | G 2.6 Češka republika | H 2.38 Druge evropske države
    5   | 2020M01 | SLOVENIJA  | 30 / 70        | 9 / 20                | 4 / 8
    6   |         | Bled       | 10 / 25        | z / 12                | 4 / 8
    7   |         | " Kranj "  | 0 / 0          | - / -                 | - / -
    8   | 2020M02 |            |                |                       |
    9   |         | Bled       | 7 / z          | 3 / 6                 | - / -
    10  | Footnote text
"""

from tabstar.sources.tables import CELL_SCHEMA, COUNTRY_CODE_SCHEMA

HEADERS = {3: "0 Država - SKUPAJ", 4: "1 DOMAČI", 5: "2 TUJI", 6: "2.1 Avstrija", 7: "2.6 Češka republika",
           8: "2.38 Druge evropske države"}
LABELS = {5: ("2020M01", "SLOVENIJA"), 6: (None, "Bled"), 7: (None, " Kranj "), 8: ("2020M02", None),
          9: (None, "Bled"), 10: ("Footnote text", None)}
VALUES = {
    5: [("30", "70"), ("9", "20"), ("4", "8")],
    6: [("10", "25"), ("z", "12"), ("4", "8")],
    7: [("0", "0"), ("-", "-"), ("-", "-")],
    9: [("7", "z"), ("3", "6"), ("-", "-")],
}


def cells(spark):
    out = []
    for path, idx in (("prihodi/a.xlsx", 0), ("prenocitve/b.xlsx", 1)):
        out.append((path, "S", 1, 1, 1, "Preamble"))
        for col, text in HEADERS.items():
            out.append((path, "S", 1, 3, col, text))
        for row, (a, b) in LABELS.items():
            if a:
                out.append((path, "S", 1, row, 1, a))
            if b:
                out.append((path, "S", 1, row, 2, b))
        for row, vals in VALUES.items():
            for col, pair in zip((6, 7, 8), vals):
                out.append((path, "S", 1, row, col, pair[idx]))
            out.append((path, "S", 1, row, 3, "999"))
    return spark.createDataFrame(out, CELL_SCHEMA)


def codes(spark):
    rows = [
        ("Austria", "Avstrija", "AT", "AUT", True, []),
        ("Czechia", "Češka republika", "CZ", "CZE", True, ["Czech Republic"]),
        ("Other European countries", "Druge evropske države", None, None, None, []),
        ("Turkey", "Turčija", "TR", "TUR", False, ["Türkiye"]),
    ]
    return spark.createDataFrame(rows, COUNTRY_CODE_SCHEMA)


def indicator(spark, rows=None):
    """Yearly indicator sheet: years in B and D on row 9, flags between, countries from row 11."""
    cells_ = [("eurostat/x.xlsx", "Sheet 1", 2, 9, 1, "TIME"), ("eurostat/x.xlsx", "Sheet 1", 2, 9, 2, "2019"),
              ("eurostat/x.xlsx", "Sheet 1", 2, 9, 4, "2020")]
    for r, (label, v2019, v2020, flag) in (rows or {}).items():
        cells_.append(("eurostat/x.xlsx", "Sheet 1", 2, r, 1, label))
        for col, v in ((2, v2019), (4, v2020), (5, flag)):
            if v is not None:
                cells_.append(("eurostat/x.xlsx", "Sheet 1", 2, r, col, v))
    return spark.createDataFrame(cells_, CELL_SCHEMA)


INDICATOR_ROWS = {
    11: ("European Union", "100", "100", None),
    12: ("Austria", "120", "118", "p"),
    13: ("Czech Republic", "90,5", ":", None),
    14: ("Türkiye", "60", "61", None),
    15: ("Japan", ":", ":", None),
}
