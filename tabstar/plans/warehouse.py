"""The tourism warehouse: every dimension and fact as lazily built DataFrames.

``Warehouse`` wires the operators together once per set of inputs. Each
property is a DataFrame built on first use and shared by everything that
needs it, so a job asking for the fact reuses the same dimension plans the
dimension jobs produce. The header and label cells (a small share of the cell
table) are read once and checkpointed, so the dimensions never rescan the full
table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstar.operators.registers import lasting_keys
from tabstar.operators.storage import materialize
from tabstar.plans import calendar as cal
from tabstar.plans import facts, indicator, locations, origins, staging
from tabstar.profile import DEFAULT_PROFILE, TourismProfile
from tabstar.sources.tables import TourismInputs


class Warehouse:
    """Dimensions and facts of the tourism star schema over one set of inputs."""

    def __init__(self, inputs: TourismInputs, profile: TourismProfile = DEFAULT_PROFILE):
        self.inputs = inputs
        self.profile = profile

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, profile: TourismProfile = DEFAULT_PROFILE,
                    optional_indicator: bool = False) -> "Warehouse":
        return cls(TourismInputs.from_folder(spark, folder, optional_indicator), profile)

    def with_lasting_keys(self, root: str) -> "Warehouse":
        """The same warehouse, with municipality and country keys from registers under ``root``.

        Facts that are stored between runs need these: the usual keys move when a name is added.
        """
        lasting = Warehouse(self.inputs, self.profile)
        lasting.label_cells, lasting.time = self.label_cells, self.time
        lasting.municipalities = lasting_keys(self.municipalities, "municipality_id", "obcina", root, "municipalities")
        lasting.countries = lasting_keys(self.countries, "country_id", "drzava", root, "countries", F.lower)
        return lasting

    # -- inputs -------------------------------------------------------------
    @property
    def cells(self) -> DataFrame:
        return self.inputs.tourism_cells

    @property
    def indicator_cells(self) -> DataFrame:
        return self.inputs.indicator_cells

    @property
    def codes(self) -> DataFrame:
        return self.inputs.country_codes

    # -- staging of the cross-tabs --------------------------------------------
    @cached_property
    def label_cells(self) -> DataFrame:
        """Header and label cells, read from the cell table once and checkpointed for every dimension."""
        return materialize(staging.label_cells(self.cells, self.profile), "label_cells")

    @cached_property
    def data_rows(self) -> DataFrame:
        return staging.data_rows(self.label_cells, self.profile)

    @cached_property
    def origin_columns(self) -> DataFrame:
        return staging.origin_columns(self.label_cells, self.profile)

    @cached_property
    def observations(self) -> DataFrame:
        return staging.observations(self.cells, self.profile, self.data_rows, self.origin_columns)

    @cached_property
    def national_observations(self) -> DataFrame:
        """Observations of the national rows. They are few, so the cells of all other rows are dropped where they are read."""
        rows = self.data_rows.where(F.col("location") == self.profile.national_label)
        return staging.observations(self.cells, self.profile, rows, self.origin_columns)

    # -- calendar -------------------------------------------------------------
    @cached_property
    def period_codes(self) -> DataFrame:
        return cal.period_codes(self.label_cells, self.profile)

    @cached_property
    def indicator_years(self) -> DataFrame:
        return indicator.indicator_years(self.indicator_cells, self.profile)

    @cached_property
    def calendar(self) -> DataFrame:
        return cal.build_calendar(self.period_codes, self.indicator_years.select("year"), self.profile)

    @cached_property
    def time(self) -> DataFrame:
        return materialize(cal.build_time(self.calendar, self.profile), "time")

    @cached_property
    def seasons(self) -> DataFrame:
        return cal.build_seasons(self.calendar, self.profile)

    # -- locations --------------------------------------------------------------
    @cached_property
    def location_labels(self) -> DataFrame:
        return locations.location_labels(self.label_cells, self.profile)

    @cached_property
    def locations(self) -> DataFrame:
        return locations.build_locations(self.location_labels, self.profile)

    @cached_property
    def flat_locations(self) -> DataFrame:
        return locations.build_flat_locations(self.locations, self.profile)

    @cached_property
    def regions(self) -> DataFrame:
        return locations.build_regions(self.locations)

    @cached_property
    def municipalities(self) -> DataFrame:
        return materialize(locations.build_municipalities(self.locations, self.regions, self.profile), "municipalities")

    # -- origins and countries ----------------------------------------------------
    @cached_property
    def indicator_values(self) -> DataFrame:
        return indicator.indicator_values(self.indicator_cells, self.profile)

    @cached_property
    def origins(self) -> DataFrame:
        return origins.build_origins(self.origin_columns, self.indicator_cells, self.codes, self.profile)

    @cached_property
    def origin_regions(self) -> DataFrame:
        return origins.build_origin_regions(self.origins, self.profile)

    @cached_property
    def countries(self) -> DataFrame:
        return materialize(origins.build_countries(self.origins, self.indicator_cells, self.codes, self.profile), "countries")

    @cached_property
    def countries_by_origin(self) -> DataFrame:
        return origins.country_lookup(self.countries, self.codes)

    # -- facts ----------------------------------------------------------------------
    @cached_property
    def keyed_rows(self) -> DataFrame:
        return materialize(facts.keyed_rows(self.data_rows, self.time, self.municipalities), "keyed_rows")

    @cached_property
    def keyed_columns(self) -> DataFrame:
        return facts.keyed_columns(self.origin_columns, self.countries_by_origin, self.profile)

    @cached_property
    def keyed_cells(self) -> DataFrame:
        return facts.keyed_cells(self.cells, self.keyed_rows, self.keyed_columns, self.profile)

    @cached_property
    def loadable_cells(self) -> DataFrame:
        return facts.keyed_cells(self.cells, self.keyed_rows, self.keyed_columns, self.profile, loadable=True)

    @cached_property
    def measures_model(self) -> DataFrame:
        return facts.load_measures_model(self.loadable_cells)

    @cached_property
    def fact(self) -> DataFrame:
        return facts.build_fact(self.loadable_cells)

    @cached_property
    def measures_staging(self) -> DataFrame:
        return facts.load_measures_staging(self.cells, self.data_rows, self.origin_columns, self.calendar, self.locations,
                                           self.origins, self.profile)

    @cached_property
    def indicator_facts(self) -> DataFrame:
        return facts.load_indicator(self.indicator_values, self.calendar, self.origins, self.profile)

    @cached_property
    def mixed_fact(self) -> DataFrame:
        return facts.build_mixed_fact(self.measures_staging, self.indicator_facts)

    def tables(self) -> dict[str, DataFrame]:
        """All twelve outputs, dimensions first."""
        return {
            "build_calendar": self.calendar,
            "build_origins": self.origins,
            "build_locations": self.locations,
            "build_seasons": self.seasons,
            "build_origin_regions": self.origin_regions,
            "build_time": self.time,
            "build_countries": self.countries,
            "build_flat_locations": self.flat_locations,
            "build_regions": self.regions,
            "build_municipalities": self.municipalities,
            "build_fact": self.fact,
            "build_mixed_fact": self.mixed_fact,
        }


def year_of(time_id_col: str = "time_id"):
    return (F.col(time_id_col) / 100).cast("int")
