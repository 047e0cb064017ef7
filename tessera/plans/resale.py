"""The resale quality job as a chain of lazily built DataFrames.

:class:`ResaleRun` wires the generic operators with the resale column names
and one :class:`~tessera.settings.RunSettings`. Each property is a stage and
is built once; nothing runs until a caller acts on a stage, so Catalyst plans
each requested result end to end (pruning the columns it does not need and
reusing shared exchanges). The stage order is part of the semantics:
category frequencies are counted before deduplication, quartiles after it,
and group means include flagged rows.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.identifier import half_even_round, resale_identifier, sha256_hex
from tessera.functions.lease import remaining_lease_columns
from tessera.operators import rules as R
from tessera.operators.categories import acceptance_flag, frequency_domain, with_acceptance
from tessera.operators.dedup import (
    first_rows,
    first_rows_among,
    kept_ids,
    other_rows,
    repeated_keys,
    rows_of,
    rows_of_many,
)
from tessera.operators.joins import BROADCAST_LIMIT_BYTES, broadcast_if_small, many_rows
from tessera.operators.outliers import flag_outside, peer_fences
from tessera.operators.standardize import standardize
from tessera.settings import RunSettings
from tessera.sources import staging as S
from tessera.store import TableStore

TEXT_COLUMNS = ("month", "town", "flat_type", "block", "street_name", "storey_range",
                "flat_model", "remaining_lease")
UPPER_COLUMNS = ("town", "flat_type", "street_name", "storey_range")
CATEGORY_COLUMNS = ("town", "flat_type", "flat_model")

# The duplicate key: the ten business columns, the source remaining-lease text included.
DUPLICATE_KEY = ("month", "town", "flat_type", "block", "street_name", "storey_range",
                 "floor_area_sqm", "flat_model", "lease_commence_date", "remaining_lease")
ROW_ID = ("source_path", "source_row_number")
PEER_GROUP = ("year", "town", "flat_type")
MEAN_GROUP = ("month_date", "town", "flat_type")

LEASE_COLUMNS = ("remaining_lease_years", "remaining_lease_months",
                 "remaining_lease_recomputed", "remaining_lease_as_of_date")

STANDARDIZED_COLUMNS = S.CANONICAL_COLUMNS + S.LINEAGE_COLUMNS + ("month_date",)
VALID_COLUMNS = STANDARDIZED_COLUMNS + LEASE_COLUMNS
CLEANED_COLUMNS = VALID_COLUMNS + ("price_per_sqm", "year", "is_anomalous_price",
                                   "anomaly_reason")
FAILED_COLUMNS = (S.CANONICAL_COLUMNS + ("source_file", "source_row_number", "month_date",
                                         "failure_reason") + LEASE_COLUMNS + ("source_path",))

# Failure codes in rule order, then the code of duplicate rejects.
VALIDATION_CODES = (
    "INVALID_MONTH_FORMAT",
    "MONTH_OUT_OF_SCOPE",
    "INVALID_TOWN",
    "INVALID_FLAT_TYPE",
    "INVALID_FLAT_MODEL",
    "INVALID_STOREY_RANGE",
    "INVALID_STOREY_ORDER",
    "INVALID_BLOCK",
    "MISSING_STREET_NAME",
    "INVALID_FLOOR_AREA",
    "INVALID_LEASE_COMMENCE_YEAR",
    "INVALID_RESALE_PRICE",
)
DUPLICATE_CODE = "DUPLICATE_LOWER_PRICE"
ANOMALY_CODE = "POTENTIAL_PRICE_ANOMALY_IQR"


def resale_rules(settings: RunSettings) -> list[R.Rule]:
    """The twelve validation rules over standardised rows with acceptance flags."""
    c = F.col
    return [
        ("INVALID_MONTH_FORMAT", R.missing_or_unparsed(c("month_date"))),
        ("MONTH_OUT_OF_SCOPE", R.outside_period(c("month_date"), settings.start_date,
                                                settings.end_date)),
        ("INVALID_TOWN", R.not_accepted(acceptance_flag("town"))),
        ("INVALID_FLAT_TYPE", R.not_accepted(acceptance_flag("flat_type"))),
        ("INVALID_FLAT_MODEL", R.not_accepted(acceptance_flag("flat_model"))),
        ("INVALID_STOREY_RANGE", R.storey_range_malformed(c("storey_range"))),
        ("INVALID_STOREY_ORDER", R.storey_range_reversed(c("storey_range"))),
        ("INVALID_BLOCK", R.lacks_digit(c("block"))),
        ("MISSING_STREET_NAME", R.null_or_empty(c("street_name"))),
        ("INVALID_FLOOR_AREA", R.not_positive(c("floor_area_sqm"))),
        ("INVALID_LEASE_COMMENCE_YEAR", R.year_out_of_range(c("lease_commence_date"),
                                                            settings.as_of_date.year)),
        ("INVALID_RESALE_PRICE", R.not_positive(c("resale_price"))),
    ]


def standardize_records(staged: DataFrame) -> DataFrame:
    """Standardised staging rows: white space, case, month date and numbers."""
    return standardize(staged, text=TEXT_COLUMNS, upper=UPPER_COLUMNS,
                       decimal=("floor_area_sqm", "resale_price"),
                       whole=("lease_commence_date",), month="month")


def dedup_rank() -> list[Column]:
    """Highest price first, then earliest row by path and line."""
    return [-F.col("resale_price")]


# Stages that several later stages read, written once when the run has a store. The cleaned set
# only adds a flag to the deduplicated one, so writing it again would cost more than it saves.
SHARED_STAGES = frozenset({"selection", "tagged", "repeated", "deduplicated"})
# The same for reports on the cleaned set alone, which need no failed rows.
CLEANED_STAGES = SHARED_STAGES - {"tagged"} | {"valid"}

LOOKUP_ROW_BYTES = 200               # memory that a row of a lookup table takes when broadcast, about
HASH_ROW_BYTES = 50                  # the same for a row that holds one number
SHORT_HASH_BYTES = 2                 # the same for a number in a list


class ResaleRun:
    """All stages of one run over a record table and a file listing.

    ``apart`` names columns of the staging rows that keep independent inputs
    apart: every stage treats rows that differ in them as if each input were
    run alone, and keeps the columns.
    """

    def __init__(self, records: DataFrame, source_files: DataFrame,
                 settings: RunSettings | None = None, store: TableStore | None = None,
                 shared: frozenset[str] = SHARED_STAGES, apart: tuple[str, ...] = ()) -> None:
        self.records = records
        self.source_files = source_files
        self.settings = settings or RunSettings()
        self.store = store
        self.shared = shared
        self.apart = apart

    @classmethod
    def from_staging(cls, staged: DataFrame, settings: RunSettings | None = None,
                     store: TableStore | None = None, apart: tuple[str, ...] = ()) -> ResaleRun:
        """A run whose staging rows are given (for stages used on their own)."""
        run = cls(staged.sparkSession.createDataFrame([], "file_path string"),
                  staged.sparkSession.createDataFrame([], "file_path string"), settings, store,
                  apart=apart)
        run.__dict__["staging"] = staged
        return run

    def _hub(self, df: DataFrame, name: str) -> DataFrame:
        """A stage that several later stages read: materialised once when a store is set."""
        if self.store is None or name not in self.shared:
            return df
        return self.store.materialize(df, name)

    def _lookup(self, df: DataFrame, name: str) -> DataFrame:
        """A table of groups that every row is matched with: written, measured and broadcast if small.

        The planner can't tell how many groups an aggregate leaves and would
        shuffle all rows to meet them.
        """
        if self.store is None:
            return df
        written = self.store.materialize(df, name)
        return broadcast_if_small(written, written.count() * LOOKUP_ROW_BYTES)

    # ---- sources ---------------------------------------------------------
    @cached_property
    def selection(self) -> DataFrame:
        """Per-file selection table (one small row per listed CSV file)."""
        return self._hub(S.file_selection(self.records, self.source_files, self.settings),
                         "selection")

    @cached_property
    def selected(self) -> DataFrame:
        return S.selected_files(self.selection)

    @cached_property
    def column_check(self) -> DataFrame:
        return S.required_column_check(self.selected)

    def check_sources(self) -> None:
        """Fail when no file is selected or a selected file lacks a required column."""
        self._selected_bytes = S.check_selected_files(self.selection)

    @cached_property
    def staging(self) -> DataFrame:
        if getattr(self, "_selected_bytes", None) is None:
            self.check_sources()
        return S.stage_records(self.records, self.selected, self.settings,
                               selected_bytes=self._selected_bytes)

    # ---- standardise and validate -----------------------------------------
    @cached_property
    def standardized(self) -> DataFrame:
        return self._hub(standardize_records(self.staging), "standardized")

    @cached_property
    def category_domain(self) -> DataFrame:
        return self._lookup(frequency_domain(self.standardized, CATEGORY_COLUMNS,
                                             self.settings.minimum_category_frequency,
                                             never_accept_empty=("town",), apart=self.apart), "categories")

    @cached_property
    def tagged(self) -> DataFrame:
        flagged = with_acceptance(self.standardized, self.category_domain, CATEGORY_COLUMNS,
                                  apart=self.apart)
        tagged = R.tag_failures(flagged, resale_rules(self.settings))
        return self._hub(tagged.select(*self.apart, *STANDARDIZED_COLUMNS, "failure_reason"), "tagged")

    @cached_property
    def validation_failures(self) -> DataFrame:
        return R.split_valid(self.tagged)[1]

    @cached_property
    def valid(self) -> DataFrame:
        return self._hub(R.split_valid(self.tagged)[0].select(*self.apart, *STANDARDIZED_COLUMNS), "valid")

    def _with_lease(self, valid: DataFrame) -> DataFrame:
        lease = remaining_lease_columns("lease_commence_date", self.settings.lease_years,
                                        self.settings.as_of_date)
        return valid.select(*self.apart, *STANDARDIZED_COLUMNS, *[v.alias(k) for k, v in lease.items()])

    @cached_property
    def valid_with_lease(self) -> DataFrame:
        return self._with_lease(self.valid)

    # ---- deduplicate ------------------------------------------------------
    @cached_property
    def _repeated_keys(self) -> tuple[DataFrame, int]:
        """Hashes of the duplicate keys that several valid rows share, written, and their number."""
        hashes = self.store.materialize(repeated_keys(self.valid, self.apart + DUPLICATE_KEY), "repeated-keys")
        return hashes, hashes.count()

    @cached_property
    def deduplicated(self) -> DataFrame:
        how = self.apart + DUPLICATE_KEY, dedup_rank(), ROW_ID
        if self.store is not None:
            hashes, n = self._repeated_keys
            if n * SHORT_HASH_BYTES <= BROADCAST_LIMIT_BYTES:
                return self._with_lease(first_rows_among(self.valid, hashes, *how))
        return self._with_lease(first_rows(self.valid, *how))

    @cached_property
    def repeated(self) -> DataFrame:
        """The valid rows that share their duplicate key with others, winners included.

        They are few, so what concerns groups of duplicates starts from them.
        """
        key = self.apart + DUPLICATE_KEY
        if self.store is None:
            return rows_of(self.valid, repeated_keys(self.valid, key), key)
        (hashes, n), find = self._repeated_keys, rows_of
        if n * HASH_ROW_BYTES <= BROADCAST_LIMIT_BYTES:
            hashes = F.broadcast(hashes)
        elif n * SHORT_HASH_BYTES <= BROADCAST_LIMIT_BYTES:
            find = rows_of_many
        else:
            hashes = many_rows(hashes)
        return self._hub(find(self.valid, hashes, key), "repeated")

    @cached_property
    def duplicate_rejects(self) -> DataFrame:
        kept = first_rows(self.repeated, self.apart + DUPLICATE_KEY, dedup_rank(), ROW_ID)
        return self._with_lease(other_rows(self.repeated, kept, self.apart + ROW_ID)) \
            .withColumn("failure_reason", F.lit(DUPLICATE_CODE))

    @cached_property
    def duplicate_winners(self) -> DataFrame:
        """One row per duplicate key with the kept row's path and line."""
        return kept_ids(self.priced, self.apart + DUPLICATE_KEY, ROW_ID)

    # ---- outliers ---------------------------------------------------------
    @cached_property
    def priced(self) -> DataFrame:
        priced = self.deduplicated.withColumn(
            "price_per_sqm", F.try_divide(F.col("resale_price"), F.col("floor_area_sqm"))
        ).withColumn("year", F.year("month_date").cast("int"))
        return self._hub(priced, "deduplicated")

    @cached_property
    def peer_quartiles(self) -> DataFrame:
        return self._lookup(peer_fences(self.priced, self.apart + PEER_GROUP, "price_per_sqm",
                                        self.settings.anomaly_iqr_multiplier), "fences")

    @cached_property
    def cleaned(self) -> DataFrame:
        flagged = flag_outside(self.priced, self.peer_quartiles, self.apart + PEER_GROUP, "price_per_sqm",
                               "is_anomalous_price", "anomaly_reason", ANOMALY_CODE)
        return self._hub(flagged.select(*self.apart, *CLEANED_COLUMNS), "cleaned")

    @cached_property
    def anomaly_review(self) -> DataFrame:
        return self.cleaned.where("is_anomalous_price")

    # ---- identifiers ------------------------------------------------------
    @cached_property
    def group_means(self) -> DataFrame:
        return self._lookup(self.cleaned.groupBy(*self.apart, *MEAN_GROUP).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.avg("resale_price").alias("mean_price"),
        ).withColumn("rounded_mean", half_even_round(F.col("mean_price"))), "means")

    @cached_property
    def transformed(self) -> DataFrame:
        means = self.group_means.select(*[F.col(c).alias(f"_m_{c}") for c in self.apart + MEAN_GROUP],
                                        "rounded_mean")
        cond = None
        for c in self.apart + MEAN_GROUP:
            term = self.cleaned[c].eqNullSafe(means[f"_m_{c}"])
            cond = term if cond is None else cond & term
        joined = self.cleaned.join(means, cond, "left")
        ident = resale_identifier(F.col("block"), F.col("rounded_mean"), F.col("month_date"),
                                  F.col("town"))
        return self._hub(joined.select(*self.apart, *CLEANED_COLUMNS, ident.alias("resale_identifier")),
                         "transformed")

    @cached_property
    def hashed(self) -> DataFrame:
        return self.transformed.select(
            *self.apart, *CLEANED_COLUMNS, sha256_hex(F.col("resale_identifier")).alias("hashed_resale_identifier"))

    # ---- failed zone ------------------------------------------------------
    @cached_property
    def failed(self) -> DataFrame:
        rules = self.validation_failures.select(
            *self.apart, *[F.col(c) if c in self.validation_failures.columns
              else F.lit(None).cast(_LEASE_TYPES[c]).alias(c) for c in FAILED_COLUMNS])
        dups = self.duplicate_rejects.select(*self.apart, *FAILED_COLUMNS)
        return rules.unionByName(dups)


_LEASE_TYPES = {
    "remaining_lease_years": "bigint",
    "remaining_lease_months": "bigint",
    "remaining_lease_recomputed": "string",
    "remaining_lease_as_of_date": "string",
}
