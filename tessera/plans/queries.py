"""Named jobs over a folder of input tables.

Each function takes a session and the folder holding the ``resale_records``,
``source_files``, ``run_settings`` (and, where named, ``file_deliveries``)
Parquet tables, and returns a DataFrame. Functions that write outputs put them
in a fresh folder under the session's checkpoint root. Checks that must stop
a run (no file selected, missing required columns, lost hash cardinality)
raise before the DataFrame is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.lease import lease_label, remaining_months
from tessera.functions.text import NULL_TOKENS
from tessera.plans import reports as Q
from tessera.plans.landed import run_landed_inputs
from tessera.plans.resale import CATEGORY_COLUMNS, CLEANED_STAGES, SHARED_STAGES, ResaleRun
from tessera.settings import RunSettings, all_settings, settings_from_table
from tessera.sources import staging as S
from tessera.store import TableStore
from tessera.sources.tables import (
    DELIVERIES,
    INPUT_OBJECTS,
    RECORDS,
    RUN_SETTINGS,
    SOURCE_FILES,
    STAGING_LEDGER,
    read_table,
)

PROFILED_COLUMNS = S.CANONICAL_COLUMNS + ("source_file", "source_row_number")
DISTRIBUTION_COLUMNS = ("town", "flat_type", "flat_model", "storey_range")


def load_run(spark: SparkSession, data_dir: str, config_id: str = "default",
             settings: RunSettings | None = None, check: bool = True,
             shared: frozenset[str] = SHARED_STAGES) -> ResaleRun:
    """A run over the folder's tables with a named setting; source checks run first.

    Shared stages are written once under the session's checkpoint folder
    (or persisted when none is set) and read back by the later stages.
    """
    records = read_table(spark, data_dir, RECORDS)
    files = read_table(spark, data_dir, SOURCE_FILES)
    if settings is None:
        settings = settings_from_table(read_table(spark, data_dir, RUN_SETTINGS), config_id)
    run = ResaleRun(records, files, settings, store=TableStore.for_session(spark), shared=shared)
    if check:
        run.check_sources()
    return run


def load_cleaned(spark: SparkSession, data_dir: str) -> ResaleRun:
    """A run for jobs that read the cleaned set and what follows from it, but no failures."""
    return load_run(spark, data_dir, shared=CLEANED_STAGES)


# ---- sources ---------------------------------------------------------------

def staging_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged records of the selected files, with lineage."""
    return load_run(spark, data_dir).staging


def source_file_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV file: records, in-period records, month range and selection."""
    run = load_run(spark, data_dir, check=False)
    S.require_selection(run.selection)
    return S.selection_report(run.selection)


def source_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header layout of each selected file."""
    run = load_run(spark, data_dir, check=False)
    S.require_selection(run.selection)
    return S.schema_report(run.selected)


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing required columns per selected file; raises when any file lacks one."""
    run = load_run(spark, data_dir, check=False)
    S.require_selection(run.selection)
    S.require_columns(run.column_check)
    return run.column_check


def header_layout_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV files grouped by exact header."""
    return S.header_layout_groups(read_table(spark, data_dir, RECORDS),
                                  read_table(spark, data_dir, SOURCE_FILES))


# ---- profiling -------------------------------------------------------------


# ---- standardise and validate ---------------------------------------------

def standardized_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).standardized


def category_frequency_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).category_domain


def validation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).validation_failures


def valid_with_lease(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).valid_with_lease


def lease_term_by_start_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining lease for every start year seen, under every named setting.

    The settings table is a handful of rows, so it is broadcast and each
    distinct start year meets every setting whose as-of year it does not pass.
    """
    run = load_run(spark, data_dir)
    years = run.standardized.select("lease_commence_date").where(
        F.col("lease_commence_date").isNotNull()).distinct()
    settings = read_table(spark, data_dir, RUN_SETTINGS).select(
        "config_id", "lease_years", "as_of_date")
    pairs = years.join(F.broadcast(settings),
                       (F.col("lease_commence_date") >= 1)
                       & (F.col("lease_commence_date") <= F.year("as_of_date")), "inner")
    t = remaining_months(F.col("lease_commence_date"), F.col("lease_years"),
                         F.year("as_of_date"), F.month("as_of_date"))
    years_left = F.floor(t / 12).cast("bigint")
    months_left = (t % 12).cast("bigint")
    return pairs.select("config_id", "lease_commence_date",
                        years_left.alias("remaining_lease_years"),
                        months_left.alias("remaining_lease_months"),
                        lease_label(years_left, months_left).alias("remaining_lease_recomputed"))


def failure_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.failure_reason_counts(load_run(spark, data_dir))


def failure_code_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.failure_code_breakdown(load_run(spark, data_dir))


def failure_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.failure_examples(load_run(spark, data_dir))


def source_file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.source_file_quality_scorecard(load_run(spark, data_dir))


def month_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_quality_counts(load_run(spark, data_dir))


# ---- deduplicate -----------------------------------------------------------

def deduplicated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).deduplicated


def duplicate_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).duplicate_rejects


def duplicate_group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_group_report(load_run(spark, data_dir))


def cross_file_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.cross_file_duplicates(load_run(spark, data_dir))


def ordered_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ordered_preview(load_run(spark, data_dir))


# ---- outliers --------------------------------------------------------------

def peer_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).peer_quartiles


def price_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).cleaned


def anomaly_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).anomaly_review


def anomaly_rate_by_peer_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.anomaly_rate_by_peer_group(load_cleaned(spark, data_dir))


def review_sample_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.review_sample_per_town(load_cleaned(spark, data_dir))


def approx_peer_quartile_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_peer_quartile_flags(load_cleaned(spark, data_dir))


# ---- identifiers -----------------------------------------------------------

def group_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).group_means


def resale_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_cleaned(spark, data_dir).transformed


def hashed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = load_cleaned(spark, data_dir)
    Q.require_hash_cardinality(Q.hash_cardinality(run))
    return run.hashed


def identifier_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.identifier_collisions(load_cleaned(spark, data_dir))


def hash_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    check = Q.hash_cardinality(load_cleaned(spark, data_dir))
    Q.require_hash_cardinality(check)
    return check


# ---- zones -----------------------------------------------------------------

def failed_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_run(spark, data_dir).failed


def zone_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zone_row_counts(load_run(spark, data_dir))


def reconciliation_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconciliation_checks(load_run(spark, data_dir))


# ---- price analytics -------------------------------------------------------

def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.monthly_price_summary(load_cleaned(spark, data_dir))


def yoy_town_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.yoy_town_price_change(load_cleaned(spark, data_dir))


def rolling_three_month_psm(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.rolling_three_month_psm(load_cleaned(spark, data_dir))


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.repeat_sale_pairs(load_cleaned(spark, data_dir))


def lease_band_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.lease_band_prices(load_cleaned(spark, data_dir))


def storey_band_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.storey_band_premium(load_cleaned(spark, data_dir))


def top_streets_per_town(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.top_streets_per_town(load_cleaned(spark, data_dir))


def town_volume_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.town_volume_share(load_cleaned(spark, data_dir))


def price_band_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.price_band_histogram(load_cleaned(spark, data_dir))


def volume_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.volume_cube(load_cleaned(spark, data_dir))


def month_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.month_coverage_gaps(load_cleaned(spark, data_dir))


def approx_town_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_town_price_percentiles(load_cleaned(spark, data_dir))


def approx_distinct_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_distinct_units(load_cleaned(spark, data_dir))


# ---- landing log -----------------------------------------------------------


# ---- context for single prices ---------------------------------------------


# ---- comparisons of runs and zones -----------------------------------------


# ---- whole job and published zones -----------------------------------------


BACKFILL_ZONES = ("master", "validation_failed", "duplicate_failed", "anomaly_review", "cleaned",
                  "failed_total")


# ---- for data stewards -------------------------------------------------------
