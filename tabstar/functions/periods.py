"""Calendar attributes of period codes such as ``2023M07``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstar.functions.text import _col, clean_text
from tabstar.profile import MONTH_NAMES_SL, SEASONS_SL

# A valid monthly period code: four-digit year, ``M``, month 01 to 12.
MONTH_CODE = r"^[0-9]{4}M(0[1-9]|1[0-2])$"
YEAR_CODE = r"^[0-9]{4}$"


def is_month_code(c) -> Column:
    return F.coalesce(clean_text(c).rlike(MONTH_CODE), F.lit(False))


def period_year(c) -> Column:
    """Year of a valid trimmed month code, else null."""
    t = clean_text(c)
    return F.when(t.rlike(MONTH_CODE), F.substring(t, 1, 4).cast("int"))


def period_month(c) -> Column:
    """Month of a valid trimmed month code, else null."""
    t = clean_text(c)
    return F.when(t.rlike(MONTH_CODE), F.substring(t, 6, 2).cast("int"))


def parse_period(c) -> Column:
    """``struct(year, month)`` of a valid month code; both fields null otherwise."""
    return F.struct(period_year(c).alias("year"), period_month(c).alias("month"))


def period_key(year, month=None) -> Column:
    """``year * 100 + month`` as bigint; a year alone (or a null month) gets month 0."""
    y = _col(year).cast("bigint")
    if month is None:
        return y * 100
    return y * 100 + F.coalesce(_col(month).cast("bigint"), F.lit(0))


def period_code(year, month=None) -> Column:
    """``2020M01`` for a month, ``2020`` for a year (null month)."""
    y = _col(year)
    if month is None:
        return y.cast("string")
    m = _col(month)
    return F.when(m.isNull(), y.cast("string")).otherwise(F.format_string("%dM%02d", y, m))


def quarter_of(month) -> Column:
    m = _col(month)
    return ((m - 1) / 3).cast("int") + 1


def season_of(month, seasons=SEASONS_SL) -> Column:
    """Season name of a month; null stays null."""
    m = _col(month)
    expr = None
    for name, months in seasons:
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def month_name(month, names=MONTH_NAMES_SL) -> Column:
    """Month name for 1 to 12, null otherwise."""
    lookup = F.array(*[F.lit(n) for n in names])
    m = _col(month)
    return F.when(m.between(1, len(names)), F.element_at(lookup, m.cast("int")))
