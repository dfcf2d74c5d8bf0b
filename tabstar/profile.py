"""Dataset profile: everything specific to one family of statistical reports.

The operators in this package are generic. What makes them produce the tourism
warehouse is the data held here: where the header and data rows sit in a sheet,
which texts mark missing values, which header labels are subtotals, and the
rules that classify destinations, continents and aggregates. A different
report family is handled by passing another ``TourismProfile``.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Slovenian month names, January to December, as written in the calendar dimension.
MONTH_NAMES_SL = (
    "Januar", "Februar", "Marec", "April", "Maj", "Junij",
    "Julij", "Avgust", "September", "Oktober", "November", "December",
)

# Seasons and their months, in dimension order: winter (December keeps its own
# calendar year), spring, summer, autumn.
SEASONS_SL = (
    ("Zima", (12, 1, 2)),
    ("Pomlad", (3, 4, 5)),
    ("Poletje", (6, 7, 8)),
    ("Jesen", (9, 10, 11)),
)

# Destination types by lower-cased substring of a location name; the first
# matching type wins, and a name matching none is OSTALO.
DESTINATION_RULES = (
    ("GORSKA", ("bled", "bohinj", "kranjska gora", "bovec", "kobarid")),
    ("OBMORSKA", ("piran", "izola", "koper", "ankaran")),
    ("MESTNA", ("ljubljana", "maribor", "celje", "novo mesto", "kranj")),
)

# Continents by matching key of a canonical English country name: a rule holds
# when the key contains one of the fragments or equals one of the names. The
# first rule that holds wins; the default is Evropa.
CONTINENT_RULES = (
    ("Afrika", ("afric",), ()),
    ("Oceanija", ("oceania",), ("australia", "new zealand")),
    ("Azija", ("asia",), ("israel", "japan", "china", "republic of korea", "turkey")),
    ("Amerika", ("america",), ("brazil", "canada", "united states")),
)

# A name stands for a group of countries when its matching key contains one of
# these fragments or starts with one of these prefixes.
AGGREGATE_FRAGMENTS = ("other", "druge", "euro area", "european union")
AGGREGATE_PREFIXES = ("country total", "drzava skupaj")


@dataclass(frozen=True)
class TourismProfile:
    """Layout and vocabulary of the monthly tourism cross-tabs and the yearly indicator sheet."""

    # Monthly cross-tab: sheet 1, headers on row 3, data from row 5;
    # column A holds the period (merged down), column B the location.
    data_sheet_index: int = 1
    header_row: int = 3
    first_data_row: int = 5
    period_col: int = 1
    location_col: int = 2
    first_value_col: int = 3
    first_origin_col: int = 6
    # Header labels of the total, domestic and foreign columns.
    total_label: str = "0 Država - SKUPAJ"
    domestic_label: str = "1 DOMAČI"
    foreign_label: str = "2 TUJI"
    # Texts that mean "no value": confidential and none.
    missing_markers: tuple = ("z", "-")
    confidential_marker: str = "z"
    # Path prefix of a workbook -> staging measure name and model measure name.
    measures: tuple = (("prihodi/", "prihodi", "arrivals"), ("prenocitve/", "prenocitve", "overnights"))
    # Exact location label of the national row.
    national_label: str = "SLOVENIJA"
    country_label: str = "Slovenija"
    national_type: str = "NACIONALNO"
    default_type: str = "OSTALO"
    level_national: str = "DRZAVA"
    level_local: str = "OBCINA"
    destination_rules: tuple = DESTINATION_RULES
    # Yearly indicator workbook: the data sheet, year header row, first data row.
    indicator_sheet: str = "Sheet 1"
    indicator_year_row: int = 9
    indicator_first_row: int = 11
    indicator_label_col: int = 1
    indicator_missing: tuple = (":",)
    # Country vocabulary.
    continent_rules: tuple = CONTINENT_RULES
    default_continent: str = "Evropa"
    europe_label: str = "Evropa"
    outside_europe_label: str = "Izven Evrope"
    aggregate_fragments: tuple = AGGREGATE_FRAGMENTS
    aggregate_prefixes: tuple = AGGREGATE_PREFIXES
    eu_yes: str = "DA"
    eu_no: str = "NE"
    eu_unknown: str = "NEZNANO"
    # Calendar vocabulary.
    month_names: tuple = MONTH_NAMES_SL
    seasons: tuple = SEASONS_SL
    grain_month: str = "MESEC"
    grain_year: str = "LETO"
    # Business-code formats: prefix and minimum digits.
    origin_code: tuple = ("DRZ", 4)
    location_code: tuple = ("LOK", 5)
    region_code: tuple = ("REG", 3)
    season_code: tuple = ("SEZ", 2)
    extra: dict = field(default_factory=dict)

    @property
    def subtotal_labels(self) -> tuple:
        return (self.total_label, self.domestic_label, self.foreign_label)


DEFAULT_PROFILE = TourismProfile()
