"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

Every job reads the raw inputs from ``folder`` (``tourism_cells``,
``indicator_cells``, ``country_codes``, ``source_files``, ``revision_feed``
as Parquet) and returns its result as a DataFrame. Jobs that also write
(fact tables, CSV exports, quarantines, state for incremental runs) write
under a folder of this run inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstar.operators.storage import fresh_dir, publish_table, shared_root, store
from tabstar.plans import calendar as cal
from tabstar.plans import (
    checks, confidential, deliveries, effects, exports, fact_store, indicator, locations, names, reissues, reports, revisions, series, staging, suggestions, vintages,
    withdrawals,
)
from tabstar.plans import facts
from tabstar.plans.facts import FACT_KEYS
from tabstar.plans.refresh import fact_path, refresh_fact
from tabstar.plans.warehouse import Warehouse
from tabstar.profile import DEFAULT_PROFILE
from tabstar.sources.tables import TourismInputs

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# -- dimensions -----------------------------------------------------------------


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Staging calendar: year rows and twelve month rows per year of the data's span."""
    return _wh(spark, folder).calendar


def build_time(spark: SparkSession, folder: str) -> DataFrame:
    """Model time dimension: month rows keyed ``yyyymm``."""
    return _wh(spark, folder).time


def build_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Seasons of the calendar with their months."""
    return _wh(spark, folder).seasons


def build_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Staging locations: distinct column-B labels with level, country and destination type."""
    return _wh(spark, folder).locations


def build_flat_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Model flat locations: municipalities with region and destination type."""
    return _wh(spark, folder).flat_locations


def build_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Model regions: distinct destination types."""
    return _wh(spark, folder).regions


def build_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Model municipalities with a foreign key to the region dimension."""
    return _wh(spark, folder).municipalities


def build_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed country-of-origin dimension from tourism headers and indicator labels."""
    return _wh(spark, folder).origins


def build_origin_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Continents of the origin dimension."""
    return _wh(spark, folder).origin_regions


def build_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Model countries with a Europe label and their latest indicator value."""
    return _wh(spark, folder).countries


# -- names and scalar rules -----------------------------------------------------------


def normalize_name_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, folded and accent-free matching keys of every origin, indicator and code-list name."""
    i = TourismInputs.from_folder(spark, folder)
    return names.normalize_name_keys(i.tourism_cells, i.indicator_cells, i.country_codes)


def canonical_country_names(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical English name of every origin and indicator name."""
    i = TourismInputs.from_folder(spark, folder)
    return names.canonical_country_names(i.tourism_cells, i.indicator_cells, i.country_codes)


def classify_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each origin or indicator name stands for a group of countries."""
    i = TourismInputs.from_folder(spark, folder)
    return names.classify_aggregates(i.tourism_cells, i.indicator_cells, i.country_codes)


def classify_continents(spark: SparkSession, folder: str) -> DataFrame:
    """Continent and Europe label of every canonical name."""
    i = TourismInputs.from_folder(spark, folder)
    return names.classify_continents(i.tourism_cells, i.indicator_cells, i.country_codes)


def country_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """ISO codes and EU status of every canonical name."""
    i = TourismInputs.from_folder(spark, folder)
    return names.country_attributes(i.tourism_cells, i.indicator_cells, i.country_codes)


def classify_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """Destination type and level of every location label."""
    wh = _wh(spark, folder)
    return locations.classify_destinations(wh.location_labels, wh.profile)


def business_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Business codes of origin and location keys."""
    wh = _wh(spark, folder)
    return names.business_ids(wh.origins, wh.locations, wh.profile)


def parse_count_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Every tourism count cell as a nullable whole number."""
    return checks.parse_count_cells(TourismInputs.from_folder(spark, folder).tourism_cells)


def parse_indicator_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every indicator value cell read as a locally formatted number."""
    cells = TourismInputs.from_folder(spark, folder).indicator_cells
    return indicator.parse_indicator_values(cells).select("row_no", "col_no", "cell_text", "value")


def parse_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar attributes of every period code in column A."""
    wh = _wh(spark, folder)
    return cal.parse_periods(wh.period_codes, wh.profile)


# -- sheet readers ------------------------------------------------------------------


def list_header_members(spark: SparkSession, folder: str) -> DataFrame:
    """Origin columns of every workbook with cleaned origin names."""
    return names.list_header_members(TourismInputs.from_folder(spark, folder).tourism_cells)


def indicator_years(spark: SparkSession, folder: str) -> DataFrame:
    """Year columns of the indicator sheet."""
    return _wh(spark, folder).indicator_years


def indicator_wide(spark: SparkSession, folder: str) -> DataFrame:
    """One wide row per indicator label with a raw text column per year."""
    return indicator.indicator_wide(TourismInputs.from_folder(spark, folder).indicator_cells)


def latest_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Latest readable indicator value of every label."""
    return indicator.latest_indicator(_wh(spark, folder).indicator_values)


def fill_down_periods(spark: SparkSession, folder: str) -> DataFrame:
    """The period carried down column A to every data-sheet row."""
    return checks.fill_down_periods(TourismInputs.from_folder(spark, folder).tourism_cells)


def append_measures_ordered(spark: SparkSession, folder: str) -> DataFrame:
    """Overnight-stay rows, then arrival rows, stacked and numbered."""
    return exports.append_measures_ordered(TourismInputs.from_folder(spark, folder).tourism_cells)


def read_typed_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The data sheets read with declared field names and types."""
    return exports.read_typed_sheet(TourismInputs.from_folder(spark, folder).tourism_cells)


# -- facts --------------------------------------------------------------------------


def load_measures_model(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed long rows per measure for the model fact."""
    return _wh(spark, folder).measures_model


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The model fact, written partitioned by year and read back.

    Conflicting duplicate keys fail the job. Dropped observations are counted
    by measure and reason from metrics observed during the write, into the table ``dropped`` next to
    the fact.
    """
    wh = _wh(spark, folder)
    target = fresh_dir(spark, "fact")
    measures = [m for _, _, m in wh.profile.measures]
    fact, inputs, outputs = facts.observed_fact(wh.keyed_cells, measures)
    fact_store.write_fact(fact, target)
    expected = {r["measure"]: r["expected"]
                for r in checks.expected_cells(wh.data_rows, wh.keyed_columns).collect()}
    counts = checks.drop_counts_from_metrics(inputs.get, outputs.get, expected, measures)
    spark.createDataFrame(list(counts), "measure string, reason string, observations bigint").coalesce(1).write.parquet(f"{target}/dropped")
    return fact_store.read_fact(spark, target)


def load_measures_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging measure rows with nullable keys, national rows and copies kept."""
    return _wh(spark, folder).measures_staging


def load_indicator(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly indicator rows with year and country keys."""
    return _wh(spark, folder).indicator_facts


def build_mixed_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The staging fact of monthly and yearly rows, written and read back.

    A missing or unreadable indicator source is reported and the fact is
    built with null indicator values.
    """
    wh = Warehouse.from_folder(spark, folder, optional_indicator=True)
    if wh.inputs.indicator_problem:
        log.warning("indicator source skipped: %s", wh.inputs.indicator_problem)
    target = fresh_dir(spark, "mixed_fact")
    wh.mixed_fact.write.parquet(target)
    return spark.read.parquet(target)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Every dimension and both facts, each published in one step over its earlier version; row counts.

    The tables stay in one place between runs, under the session's shared folder. Label cells and keyed
    rows are read once for all of them, and dimensions are published before facts.
    """
    root = f"{shared_root(spark)}/tabstar/warehouse"
    counts = []
    for name, df in _wh(spark, folder).tables().items():
        part = ["year"] if name == "build_fact" else None
        path = publish_table(fact_store.with_year(df) if part else df, root, name, part)
        counts.append((name, spark.read.schema(df.schema).parquet(path).count()))
        log.info("%s: %d rows", *counts[-1])
    return spark.createDataFrame(counts, "table_name string, rows bigint")


def export_fact_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The model fact as headed CSV lines."""
    return exports.export_fact_csv(_wh(spark, folder).fact, fresh_dir(spark, "fact_csv"))


def export_countries_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The country dimension as headed CSV lines with two-decimal indicator values."""
    return exports.export_countries_csv(_wh(spark, folder).countries, fresh_dir(spark, "countries_csv"))


def reload_staging_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The staging locations written as CSV and read back typed, in file order."""
    wh = _wh(spark, folder)
    return exports.reload_staging_csv(spark, wh.locations, fresh_dir(spark, "locations_csv"),
                                      exports.LOCATION_CSV_SCHEMA, ["dim_lokacija_sk"])


def profile_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Row and non-empty counts per column of the model fact."""
    return exports.profile_table(_wh(spark, folder).fact)


def preview_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The first ten fact rows in key order."""
    return exports.preview(_wh(spark, folder).fact, FACT_KEYS, 10)


# -- quality reports -----------------------------------------------------------------------


def validate_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Layout problems of each tourism workbook."""
    return checks.validate_workbooks(TourismInputs.from_folder(spark, folder).tourism_cells)


def report_unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listed input files that yielded no cells."""
    i = TourismInputs.from_folder(spark, folder)
    return checks.report_unreadable_files(i.source_files, i.tourism_cells, i.indicator_cells)


def quarantine_bad_values(spark: SparkSession, folder: str) -> DataFrame:
    """Status of every origin value cell; rejected cells are also written to a quarantine table."""
    wh = _wh(spark, folder)
    status = checks.quarantine_bad_values(wh.observations)
    target = fresh_dir(spark, "quarantine_values")
    status.where(F.col("status") == "rejected").write.parquet(target)
    return status


def dropped_rows_report(spark: SparkSession, folder: str) -> DataFrame:
    """Observations the model fact drops, by measure and reason, with the kept count."""
    wh = _wh(spark, folder)
    return checks.dropped_rows_report(wh.keyed_cells, wh.data_rows, wh.keyed_columns)


def duplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Measure keys delivered more than once and whether the copies agree."""
    return checks.duplicate_observations(_wh(spark, folder).observations)


def unmatched_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Origin headers without a model country and the value cells they head."""
    wh = _wh(spark, folder)
    return checks.unmatched_origins(wh.cells, wh.countries_by_origin, wh.codes)


def national_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """National rows against the sum of municipality rows."""
    wh = _wh(spark, folder)
    return checks.national_total_check(facts.with_values(wh.national_observations), wh.measures_model, wh.countries_by_origin)


def cross_tab_totals_check(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose total, domestic, foreign and origin columns disagree."""
    return checks.cross_tab_totals_check(TourismInputs.from_folder(spark, folder).tourism_cells)


def missing_location_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months in the data's span for which a municipality has no row, per measure."""
    wh = _wh(spark, folder)
    return checks.missing_location_months(wh.data_rows, wh.time, wh.municipalities)


# -- revisions and incremental runs ------------------------------------------------------------


def _checked_revisions(wh: Warehouse) -> DataFrame:
    feed = revisions.distinct_messages(wh.inputs.revision_feed)
    return revisions.validate_revisions(feed, wh.time, wh.municipalities, wh.countries_by_origin)


def quarantine_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Revision messages that cannot be applied, with the first reason."""
    return revisions.quarantine(_checked_revisions(_wh(spark, folder)))


def upsert_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """The model fact with the revision feed applied, rewriting only affected year partitions."""
    wh = _wh(spark, folder)
    target = fresh_dir(spark, "fact")
    fact_store.write_fact(wh.fact, target)
    checked = _checked_revisions(wh)
    revisions.quarantine(checked).write.parquet(fresh_dir(spark, "quarantine_revisions"))
    fact_store.upsert_winners(spark, target, revisions.winning_revisions(checked))
    return fact_store.read_fact(spark, target)


def default_cutoff(listing: DataFrame):
    """The median modification time of the listed files, as a scalar Column: half the files come after it."""
    return listing.agg(F.percentile_approx("modified_at", 0.5)).scalar()


def _cutoff(listing: DataFrame, cutoff):
    return default_cutoff(listing) if cutoff is None else F.lit(cutoff).cast("timestamp_ntz")


def refresh_changed_workbooks(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Two incremental runs: workbooks modified up to ``cutoff``, then the rest; the fact after both.

    ``cutoff`` defaults to the median modification time of the listed files.
    """
    wh = _wh(spark, folder)
    listing = wh.inputs.source_files
    cut = _cutoff(listing, cutoff)
    state = fresh_dir(spark, "refresh")
    refresh_fact(spark, wh, listing.where(F.col("modified_at") <= cut), state)
    refresh_fact(spark, wh, listing, state)
    return fact_store.read_fact(spark, fact_path(state))


def load_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The fact after loading all workbooks in the order of their delivery, with keys that never change."""
    i = TourismInputs.from_folder(spark, folder)
    state = fresh_dir(spark, "deliveries")
    deliveries.load_deliveries(i.tourism_cells, i.country_codes, i.source_files, state)
    return deliveries.delivered_fact(spark, state)


def extend_dimension_keys(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Municipalities of workbooks up to ``cutoff`` keep their keys; later names are appended."""
    wh = _wh(spark, folder)
    listing = wh.inputs.source_files
    cut = _cutoff(listing, cutoff)
    early_files = listing.where(F.col("modified_at") <= cut).select("file_path")
    early_cells = wh.cells.join(F.broadcast(early_files), "file_path", "left_semi")
    early_locs = locations.build_locations(locations.location_labels(early_cells))
    existing = locations.build_municipalities(early_locs, locations.build_regions(early_locs))
    return locations.extend_municipalities(existing, wh.locations, wh.regions)



def _checked_withdrawals(wh: Warehouse) -> DataFrame:
    return withdrawals.validate_withdrawals(wh.inputs.revision_withdrawals, wh.time, wh.municipalities, wh.countries_by_origin)


def apply_withdrawals(spark: SparkSession, folder: str) -> DataFrame:
    """The model fact with corrections and withdrawals applied; invalid withdrawals go to a quarantine table."""
    wh = _wh(spark, folder)
    withdrawn = _checked_withdrawals(wh)
    rejected = withdrawn.where("reason is not null").select("withdrawal_id", "reason")
    rejected.write.parquet(fresh_dir(spark, "quarantine_withdrawals"))
    return withdrawals.apply_withdrawals(wh.fact, _checked_revisions(wh), withdrawn)


def count_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every published version of every count, with the time it held."""
    wh = _wh(spark, folder)
    return withdrawals.count_history(store(wh.measures_model, "measures"), _checked_revisions(wh), _checked_withdrawals(wh))


# -- reports ---------------------------------------------------------------------------------------


def average_length_of_stay(spark: SparkSession, folder: str) -> DataFrame:
    """Nights per arrival for every row of the model fact."""
    return reports.average_length_of_stay(_wh(spark, folder).fact)


def year_over_year_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's counts beside those of the same month a year earlier."""
    return reports.year_over_year_change(_wh(spark, folder).fact)


def destination_season_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per year, season and destination type."""
    wh = _wh(spark, folder)
    return reports.destination_season_summary(wh.fact, wh.time, wh.municipalities, wh.regions)


def origin_share_by_continent(spark: SparkSession, folder: str) -> DataFrame:
    """Each continent's share of a municipality's foreign arrivals per year."""
    wh = _wh(spark, folder)
    return reports.origin_share_by_continent(wh.fact, wh.countries, wh.origins)


def leading_markets(spark: SparkSession, folder: str) -> DataFrame:
    """The five origin countries with most overnight stays per municipality and year."""
    return reports.leading_markets(_wh(spark, folder).fact)


def purchasing_power_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly totals per origin country beside its purchasing power."""
    wh = _wh(spark, folder)
    return reports.purchasing_power_panel(wh.fact, wh.countries, wh.indicator_cells, wh.codes)


def build_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Totals at every level of time, origin and destination."""
    wh = _wh(spark, folder)
    target = fresh_dir(spark, "fact")
    fact_store.write_fact(wh.fact, target)
    return reports.summary_cube(fact_store.read_fact(spark, target), wh.time, wh.countries, wh.municipalities, wh.regions)


def validate_indicator_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Layout problems of the yearly indicator sheet."""
    return reports.validate_indicator_sheet(TourismInputs.from_folder(spark, folder).indicator_cells)


def find_workbook_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Renamed copies of workbooks, found from the file listing."""
    i = TourismInputs.from_folder(spark, folder)
    return reports.find_workbook_copies(i.source_files, i.file_checksums)


def check_continents(spark: SparkSession, folder: str) -> DataFrame:
    """Countries that count as European only because no rule names them."""
    return reports.check_continents(classify_continents(spark, folder))


def check_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Names that are recognised only when accents and punctuation are ignored."""
    codes = TourismInputs.from_folder(spark, folder).country_codes
    return reports.check_name_matching(canonical_country_names(spark, folder), codes)


def forecast_overnights(spark: SparkSession, folder: str, last_month: int | None = None) -> DataFrame:
    """Overnight stays of the year after ``last_month`` (by default the last but one year) as forecast and as they came."""
    return series.forecast_overnights(_wh(spark, folder).fact, last_month)


def unusual_months(spark: SparkSession, folder: str) -> DataFrame:
    """Months whose counts don't fit the municipality's level and season."""
    return series.unusual_months(_wh(spark, folder).fact)


def revision_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Every month's totals at each later report date."""
    return vintages.revision_triangle(count_history(spark, folder))


def suggest_names(spark: SparkSession, folder: str) -> DataFrame:
    """Known names close to every unknown one in headers, corrections and withdrawals."""
    wh = _wh(spark, folder)
    return suggestions.suggest_names(wh.inputs.revision_feed, wh.inputs.revision_withdrawals, wh.cells, wh.municipalities, wh.codes)


def compare_reissues(spark: SparkSession, folder: str) -> DataFrame:
    """Workbooks that deliver the same counts again, with the number of counts that changed."""
    wh = _wh(spark, folder)
    repeated, others = reissues.repeated_rows(wh.cells, wh.data_rows, wh.origin_columns, wh.inputs.source_files, wh.profile)
    observations = staging.observations(wh.cells, wh.profile, repeated, wh.origin_columns)
    return reissues.compare_reissues(observations, wh.inputs.source_files, others)


def confidential_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Limits of every confidential count that follow from published totals."""
    wh = _wh(spark, folder)
    return confidential.confidential_bounds(wh.cells, wh.label_cells, wh.profile)


def purchasing_power_effect(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly guests react to their country's purchasing power, per destination type."""
    wh = _wh(spark, folder)
    # Both steps need sums per year only, a small part of the fact.
    fact = store(reports.yearly_fact(wh.fact), "yearly_fact")
    panel = reports.purchasing_power_panel(fact, wh.countries, wh.indicator_cells, wh.codes)
    return effects.purchasing_power_effect(fact, panel, wh.municipalities, wh.regions)
