"""Find and mask personal data with built-in column functions only.

Regular expressions propose spans, checksums confirm them (Luhn for payment cards, mod 97 for
IBANs), and words near a span raise its score. E-mail and IP addresses, cards and international
phone numbers need no context; a national phone number counts only when a context word puts its
score over the threshold.

Defined results: a null text reads as an empty one; spans are code points with an exclusive end;
repeated rows each get their own result; other columns of the input pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "local_phone")

# "(?:(?<!x)|\G)" lets a match start only where a run begins or the last match ended. It finds the
# same matches as trying every position, in linear time on very long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
}
# A text without a match of this short pattern can't hold the kind, so its own pattern isn't tried.
HINTS = {
    "email": "@",
    "ip": r"[0-9]\.[0-9]",
    "card": r"[0-9](?:[\x20-]?[0-9]){15}",
    "phone": r"\+[0-9]",
    "iban": r"[0-9]{2}(?: [A-Z0-9]{4}|[A-Z0-9]{11})",
    "local_phone": r"[0-9]{3}[ .-][0-9]{4}",
}
# Score before context, and the words that add CONTEXT_BONUS when they stand near the span.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT = {
    "email": r"mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|payment|credit",
    "phone": r"phone|tel|call|mobile|fax",
    "iban": r"iban|account|bank",
    "local_phone": r"phone|tel\b|tel[.:]|call|mobile|fax",
}
CONTEXT_BONUS = 0.3
CONTEXT_REACH = 40
THRESHOLD = 0.5

SPAN_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def weigh(c, i):
        d = c.cast("int")
        return F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda s, d: s + d) % 10 == 0


def _mod97(value: Column) -> Column:
    """The ISO 7064 check of an IBAN: country and check digits move to the end, letters count from 10."""
    compact = F.regexp_replace(value, " ", "")
    moved = F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4))

    def step(rest, c):
        code = F.ascii(c)
        return F.when(code < 65, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), step) == 1


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike(r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    if kind == "iban":
        return _mod97(value)
    return F.lit(True)


def _located(text: Column, kind: str, values: Column) -> Column:
    """Spans of ``values``, the pattern's matches in order: the text between matches gives their starts."""
    gaps = F.split(text, PATTERNS[kind], -1)

    def place(state, pair):
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(span)).alias("out"))

    pairs = F.zip_with(gaps, values, lambda g, v: F.struct(F.length(g).alias("gap"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN_TYPE).alias("out"))
    spans = F.aggregate(F.filter(pairs, lambda p: p["value"].isNotNull()), start, place, lambda s: s["out"])
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _scored(text: Column, kind: str, spans: Column) -> Column:
    def score(span):
        left = F.greatest(span["start"] - CONTEXT_REACH, F.lit(0))
        near = F.lower(F.substr(text, left + 1, span["end"] - left + CONTEXT_REACH))
        bonus = F.when(near.rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), F.least(F.lit(SCORES[kind]) + bonus, F.lit(1.0)).alias("score"))

    return F.filter(F.transform(spans, score), lambda s: s["score"] >= THRESHOLD)


def find_pii(docs: DataFrame, text: str = "text", into: str = "pii_spans") -> DataFrame:
    """Add ``into``: the spans found, as structs of kind, start, end and score, by kind and then start.

    Kinds come in the order of BASE_KINDS and ADDED_KINDS. Added kinds never overlap a base span.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    columns = {k: f"{into}__{k}" for k in BASE_KINDS + ADDED_KINDS}
    none = F.array().cast("array<string>")

    def matches(kind):
        found = F.regexp_extract_all(whole, F.lit(PATTERNS[kind]), F.lit(0))
        return F.when(whole.rlike(HINTS[kind]), found).otherwise(none)

    out = docs.withColumns({c: matches(k) for k, c in columns.items()})
    located = {c: F.when(F.size(c) > 0, _scored(whole, k, _located(whole, k, F.col(c)))).otherwise(F.array()) for k, c in columns.items()}
    out = out.withColumns(located)
    base = F.concat(*[F.col(columns[k]) for k in BASE_KINDS])

    def clear(span):
        return ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

    added = [F.filter(F.col(columns[k]), clear) for k in ADDED_KINDS]
    return out.withColumn(into, F.concat(base, *added)).drop(*columns.values())


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every span found in ``text`` by its kind in angle brackets, such as ``<EMAIL>``.

    Where spans overlap, the one that starts first names the kind and all their characters go.
    Null texts stay null; all columns keep their names and order.
    """
    spans = "pii_spans__mask"
    found = find_pii(docs, text, spans)
    # A struct sorts by its fields in order, so the start comes first.
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cut(state, span):
        kept = F.substr(F.col(text), state["at"] + 1, span["start"] - state["at"])
        added = F.concat(state["out"], F.array(kept, F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))))
        fresh = span["start"] >= state["at"]
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(fresh, added).otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    masked = F.aggregate(ordered, start, cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substr(F.col(text), s["at"] + 1)))
    return found.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(F.col(text))).drop(spans)


def pii_report(docs: DataFrame) -> DataFrame:
    """One row per document: how many spans of each base kind, their digest, and all spans as text."""
    spans = find_pii(docs.select("doc_id", "text"))

    def count(kind):
        return F.size(F.filter("pii_spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("pii_spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return spans.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("pii_spans")).alias("spans"),
        F.transform("pii_spans", lambda s: s["score"]).alias("scores"),
    )
