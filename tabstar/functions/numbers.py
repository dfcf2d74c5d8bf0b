"""Parsing of counts and locally formatted numbers, and fixed-point formatting.

Casts use ``try_cast`` guarded by an explicit numeric pattern, so ANSI mode
never aborts a job on a stray marker and texts such as ``NaN``, ``inf`` or
``12d`` (which a bare cast to double accepts) stay null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstar.functions.text import WS, _col, clean_text

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DEC = "decimal(38,10)"


def is_number(c) -> Column:
    """True when the trimmed text reads as a decimal number."""
    return F.coalesce(clean_text(c).rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(c) -> Column:
    """Trimmed text as ``decimal(38,10)``, null when it is not a plain decimal number."""
    t = clean_text(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(_DEC))


def parse_count(c, markers=("z", "-")) -> Column:
    """Whole count as bigint: markers, blanks, commas, fractions and other texts are null; 0 stays 0.

    Most cells are plain integers or bare markers, so those take a cheap path
    (an exact marker test, and an integer cast, whose successes the full rule
    would accept with the same value); only the rest go through the trimming
    regex and the decimal reading. Markers come first, because a cast that fails
    costs a hundred times as much as one that succeeds.
    """
    raw = _col(c)
    fast = raw.try_cast("bigint")
    d = parse_decimal(raw)
    return (
        F.when(raw.isin(*markers), F.lit(None).cast("bigint"))
        .when(fast.isNotNull(), fast)
        .when(d == F.floor(d), d.try_cast("bigint"))
    )


def count_status(c, markers=("z", "-")) -> Column:
    """``value`` for a readable number, ``missing`` for a marker, ``rejected`` for anything else."""
    t = clean_text(c)
    return (
        F.when(is_number(t), F.lit("value"))
        .when(t.isin(*markers), F.lit("missing"))
        .otherwise(F.lit("rejected"))
    )


def parse_local_number(c, missing=(":",)) -> Column:
    """Locally formatted number as double.

    Trim; blank or a missing marker is null; delete every white-space character;
    read a comma as the decimal point; null unless the result is a plain number.
    ``1 23,4`` gives 123.4, ``90,5`` gives 90.5, ``1.234,5`` and ``119 p`` give null.
    """
    t = clean_text(c)
    squeezed = F.translate(F.regexp_replace(t, f"{WS}+", ""), ",", ".")
    ok = (t != "") & ~t.isin(*missing) & squeezed.rlike(DECIMAL_PATTERN)
    return F.when(ok, squeezed.try_cast("double"))


def format_fixed(c, digits: int = 2) -> Column:
    """Fixed-point text with ``digits`` decimals, no grouping; null stays null."""
    return F.when(_col(c).isNotNull(), F.format_string(f"%.{digits}f", _col(c)))


def business_id(c, prefix: str, width: int) -> Column:
    """``PREFIX_`` plus the number zero-padded to ``width`` digits; longer numbers keep every digit."""
    return F.format_string(f"{prefix}_%0{width}d", _col(c).cast("bigint"))
