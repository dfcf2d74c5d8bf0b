"""Text cleaning and matching keys as native Column expressions.

Everything here compiles to JVM string functions (``regexp_replace``,
``translate``, ``lower``), so it stays inside whole-stage code generation and
needs no Python worker.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# One Unicode white-space character, the set Python's ``str.isspace`` accepts
# (the Unicode White_Space property plus the four ASCII separators 0x1C-0x1F).
WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# The same characters, listed.
_SPACES = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c, default: str | None = None) -> Column:
    """Strip all Unicode white space from both ends; optionally turn null into ``default``."""
    out = F.btrim(_col(c), F.lit(_SPACES))
    return out if default is None else F.coalesce(out, F.lit(default))


def collapse_spaces(c) -> Column:
    """Replace every inner run of white space by one ASCII space."""
    return F.regexp_replace(_col(c), f"{WS}+", " ")


def fold_text(c) -> Column:
    """Trimmed, lower-cased, with white-space runs collapsed; accents are kept."""
    return F.lower(collapse_spaces(clean_text(c)))


@lru_cache(maxsize=1)
def _accent_table() -> tuple[str, str]:
    """Characters whose canonical decomposition is one base letter plus combining marks.

    Generated from the Unicode database for the Latin, Greek and Cyrillic blocks
    (U+00C0 to U+1FFF), so ``translate`` maps e.g. ``č`` to ``c`` exactly as NFD
    followed by dropping combining marks does.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x2000):
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(x for x in decomposed if not unicodedata.combining(x))
        if len(base) == 1 and base != ch:
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


def strip_accents(c) -> Column:
    """Decompose accented letters and drop combining marks (NFD without marks)."""
    src, dst = _accent_table()
    return F.regexp_replace(F.translate(_col(c), src, dst), r"\p{Mn}", "")


def match_key(c) -> Column:
    """Accent-free, folded key restricted to ``[a-z0-9 ]``.

    The order matters: accents go first, then the text is folded (white-space
    runs become one space), and only then is everything outside ``[a-z0-9 ]``
    deleted, so ``a - b`` becomes ``a  b`` with two spaces.
    """
    return F.regexp_replace(fold_text(strip_accents(c)), "[^a-z0-9 ]", "")


OUTLINE_ANY = r"^[0-9]+(\.[0-9]+)?" + WS + "+"
OUTLINE_DOTTED = r"^[0-9]+\.[0-9]+" + WS + "+"


def strip_outline(c, require_dot: bool = False) -> Column:
    """Remove a leading outline number: ``2.1 Avstrija`` -> ``Avstrija``.

    Without ``require_dot`` a bare ``2 `` is removed too; with it only
    ``<digits>.<digits> `` counts and other texts come back merely trimmed.
    """
    pattern = OUTLINE_DOTTED if require_dot else OUTLINE_ANY
    return clean_text(F.regexp_replace(clean_text(c), pattern, ""))


def has_outline(c, require_dot: bool = True) -> Column:
    """True when the trimmed text starts with an outline number followed by a non-blank name."""
    pattern = OUTLINE_DOTTED if require_dot else OUTLINE_ANY
    return clean_text(c).rlike(pattern)


def is_blank(c) -> Column:
    """Null, empty, or white space only."""
    return F.coalesce(clean_text(c) == F.lit(""), F.lit(True))
