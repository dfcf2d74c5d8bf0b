"""Rule-based classifiers over names, driven by rule tables from the profile."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabstar.functions.text import _col, clean_text, match_key
from tabstar.profile import DEFAULT_PROFILE, TourismProfile


def destination_type(c, profile: TourismProfile = DEFAULT_PROFILE) -> Column:
    """Destination type of a trimmed location name.

    The exact national label is the national type; otherwise the first rule with
    a lower-cased substring match wins, else the default type.
    """
    name = _col(c)
    low = F.lower(name)
    expr = F.when(name == F.lit(profile.national_label), F.lit(profile.national_type))
    for label, fragments in profile.destination_rules:
        cond = None
        for frag in fragments:
            hit = low.contains(frag)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(profile.default_type))


def location_level(c, profile: TourismProfile = DEFAULT_PROFILE) -> Column:
    return F.when(_col(c) == F.lit(profile.national_label), F.lit(profile.level_national)).otherwise(
        F.lit(profile.level_local)
    )


def is_aggregate(c, profile: TourismProfile = DEFAULT_PROFILE, keyed: bool = False) -> Column:
    """True when the matching key names a group of countries rather than one country."""
    k = _col(c) if keyed else match_key(c)
    cond = None
    for frag in profile.aggregate_fragments:
        hit = k.contains(frag)
        cond = hit if cond is None else (cond | hit)
    for prefix in profile.aggregate_prefixes:
        cond = cond | k.startswith(prefix)
    return F.coalesce(cond, F.lit(False))


def continent(c, profile: TourismProfile = DEFAULT_PROFILE, keyed: bool = False) -> Column:
    """Continent of a canonical country name by the profile's keyword rules."""
    k = _col(c) if keyed else match_key(c)
    expr = None
    for label, fragments, names in profile.continent_rules:
        cond = None
        for frag in fragments:
            hit = k.contains(frag)
            cond = hit if cond is None else (cond | hit)
        if names:
            hit = k.isin(*names)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(profile.default_continent))


def europe_label(c, profile: TourismProfile = DEFAULT_PROFILE) -> Column:
    """The Europe label stays; any other continent is outside Europe."""
    return F.when(_col(c) == F.lit(profile.europe_label), F.lit(profile.europe_label)).otherwise(
        F.lit(profile.outside_europe_label)
    )


def eu_status(is_member, aggregate, profile: TourismProfile = DEFAULT_PROFILE) -> Column:
    """Yes for members, unknown for aggregates, otherwise no."""
    return (
        F.when(F.coalesce(_col(is_member), F.lit(False)), F.lit(profile.eu_yes))
        .when(F.coalesce(_col(aggregate), F.lit(False)), F.lit(profile.eu_unknown))
        .otherwise(F.lit(profile.eu_no))
    )


def measure_of_path(c, profile: TourismProfile = DEFAULT_PROFILE, model: bool = True) -> Column:
    """Measure name of a workbook path by its folder prefix; null for other paths."""
    p = _col(c)
    expr = None
    for prefix, staging_name, model_name in profile.measures:
        name = model_name if model else staging_name
        cond = p.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


__all__ = [
    "clean_text",
    "continent",
    "destination_type",
    "eu_status",
    "europe_label",
    "is_aggregate",
    "location_level",
    "measure_of_path",
]
