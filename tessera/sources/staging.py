"""Staging of published CSV records: file selection, layouts and lineage.

The inputs are a file listing (path, optional archive, header names in file
order) and the parsed records of those files (every field as raw text, keyed
by file path and line number). A file whose header lacks a column has null
in that field; this module matches columns by name through the header, never
by position, so files with differing layouts line up.

Only CSV files take part: listed entries with a header and a ``.csv`` suffix
(any case). A file is *selected* for a period when at least one record carries
a well-formed raw month inside it. Staging keeps every record of a selected
file whose raw month is in the period or is not a well-formed month at all, so
that unparseable months reach validation and are reported rather than lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import base_name, month_start, null_if_token
from tessera.operators.joins import broadcast_if_small
from tessera.settings import RunSettings

# The eleven columns of a resale record, in their canonical order.
CANONICAL_COLUMNS: tuple[str, ...] = (
    "month",
    "town",
    "flat_type",
    "block",
    "street_name",
    "storey_range",
    "floor_area_sqm",
    "flat_model",
    "lease_commence_date",
    "remaining_lease",
    "resale_price",
)

# Columns every selected file must carry; remaining_lease is optional.
REQUIRED_COLUMNS: tuple[str, ...] = tuple(c for c in CANONICAL_COLUMNS if c != "remaining_lease")

LINEAGE_COLUMNS: tuple[str, ...] = ("source_file", "source_path", "source_row_number")


class NoSourceFileSelected(RuntimeError):
    """No listed CSV file has a record in the requested period."""


class MissingRequiredColumns(RuntimeError):
    """A selected file lacks columns the job requires."""


def csv_files(source_files: DataFrame) -> DataFrame:
    """Listed entries that are CSV files: a header and a ``.csv`` suffix in any case."""
    return source_files.where(
        F.col("header").isNotNull() & F.lower(F.col("file_path")).endswith(".csv"))


def in_period(month_text: Column, settings: RunSettings) -> Column:
    """True when the text is a well-formed month inside the run's period."""
    d = month_start(month_text)
    return F.coalesce(
        d.between(F.lit(settings.start_date), F.lit(settings.end_date)), F.lit(False))


def file_selection(records: DataFrame, source_files: DataFrame,
                   settings: RunSettings) -> DataFrame:
    """One row per CSV file: record counts, month range and whether it is selected.

    Records are first reduced per file and month text (a map-side partial
    aggregate, so one large file costs no shuffle volume and a month is parsed
    once, not for every record), then joined to the listing, so files without
    records still get a row.
    """
    month = null_if_token(F.col("month"))
    per_file = (
        records.groupBy("file_path", "month").agg(F.count(F.lit(1)).alias("_n"))
        .select("file_path", "_n", month.alias("_m"))
        .groupBy("file_path")
        .agg(
            F.sum("_n").alias("record_count"),
            F.sum(F.when(in_period(F.col("_m"), settings), F.col("_n")).otherwise(0)).alias("in_period_count"),
            F.min(month_start(F.col("_m"))).alias("first_month"),
            F.max(month_start(F.col("_m"))).alias("last_month"),
        )
    )
    files = csv_files(source_files).select("file_path", "archive_path", "header")
    return (
        files.join(per_file, "file_path", "left")
        .select(
            "file_path",
            base_name("file_path").alias("source_file"),
            F.coalesce("record_count", F.lit(0)).cast("bigint").alias("record_count"),
            F.coalesce("in_period_count", F.lit(0)).cast("bigint").alias("in_period_count"),
            "first_month",
            "last_month",
            (F.coalesce("in_period_count", F.lit(0)) > 0).alias("selected"),
            "archive_path",
            "header",
        )
    )


def selection_report(selection: DataFrame) -> DataFrame:
    """The public columns of :func:`file_selection`."""
    return selection.select("file_path", "source_file", "record_count", "in_period_count",
                            "first_month", "last_month", "selected")


def selected_files(selection: DataFrame) -> DataFrame:
    """Selected files with their archive and header."""
    return selection.where("selected").select("file_path", "source_file", "archive_path", "header")


def require_selection(selection: DataFrame) -> None:
    """Raise :class:`NoSourceFileSelected` when no file is selected (one small action)."""
    if not selection.where("selected").limit(1).collect():
        raise NoSourceFileSelected("no CSV file has a record with a month in the period")


def listing_bytes() -> Column:
    """Memory that a listed file's path and header names take, about."""
    return F.length("file_path") * 2 + F.coalesce(F.length(F.array_join("header", ",")), F.lit(0))


def check_selected_files(selection: DataFrame,
                         required: Sequence[str] = REQUIRED_COLUMNS) -> int:
    """Both source checks in one small action over the per-file table.

    Raises :class:`NoSourceFileSelected` when no file is selected, else
    :class:`MissingRequiredColumns` naming every selected file that lacks
    required columns. Returns the selected files' listing size in
    bytes (paths and header names), which decides whether it is broadcast.
    """
    needed = F.array(*[F.lit(c) for c in required])
    lacks = F.size(F.array_except(needed, F.col("header"))) > 0
    row = selection.agg(
        F.count_if("selected").alias("n"),
        F.coalesce(F.sum(F.when(F.col("selected"), listing_bytes())), F.lit(0)).alias("bytes"),
        F.count_if(F.col("selected") & lacks).alias("bad")).first()
    if row.n == 0:
        raise NoSourceFileSelected("no CSV file has a record with a month in the period")
    if row.bad:
        require_columns(required_column_check(selection.where("selected"), required))
    return int(row.bytes)


def schema_report(selected: DataFrame) -> DataFrame:
    """Each selected file's header: column count and names in file order."""
    return selected.select(
        "file_path",
        base_name("file_path").alias("file"),
        F.size("header").cast("int").alias("column_count"),
        F.array_join("header", ", ").alias("columns"),
    )


def required_column_check(selected: DataFrame,
                          required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Per selected file, the sorted required names its header lacks."""
    needed = F.array(*[F.lit(c) for c in required])
    missing = F.array_sort(F.array_except(needed, F.col("header")))
    return selected.select("file_path", missing.alias("missing"),
                           (F.size(missing) == 0).alias("ok"))


def require_columns(check: DataFrame) -> None:
    """Raise naming every file that fails the check and its missing columns."""
    bad = check.where(~F.col("ok")).orderBy("file_path").collect()
    if bad:
        detail = "; ".join(f"{r.file_path}: {', '.join(r.missing)}" for r in bad)
        raise MissingRequiredColumns(f"selected files lack required columns: {detail}")


def header_layout_groups(records: DataFrame, source_files: DataFrame) -> DataFrame:
    """CSV files grouped by their exact header (order and case matter)."""
    per_file = records.groupBy("file_path").agg(F.count(F.lit(1)).alias("n"))
    files = csv_files(source_files).select("file_path", "header")
    return (
        files.join(per_file, "file_path", "left")
        .groupBy("header")
        .agg(
            F.count(F.lit(1)).alias("file_count"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("record_count"),
            F.array_sort(F.collect_list("file_path")).alias("files"),
        )
    )


def stage_records(records: DataFrame, selected: DataFrame, settings: RunSettings,
                  columns: Sequence[str] = CANONICAL_COLUMNS,
                  selected_bytes: int | None = None) -> DataFrame:
    """Staged records of selected files, with lineage, before standardising.

    Fields equal to a null token become null, other text is kept exactly.
    The period filter keeps in-period records and records whose raw month is
    not well formed; it runs after lineage is attached, so line numbers keep
    counting the dropped records.
    """
    # which columns each file's header names, decided once per file, not per record
    files = selected.select("file_path", "source_file",
                            *[F.array_contains("header", c).alias(f"_has_{c}") for c in columns])
    if selected_bytes is not None:
        files = broadcast_if_small(files, selected_bytes)
    joined = records.join(files, "file_path", "inner")
    by_name = joined.select(
        *[F.when(F.col(f"_has_{c}"), F.col(c)).alias(c) for c in columns],
        F.col("source_file"),
        F.col("file_path").alias("source_path"),
        F.col("line_number").cast("bigint").alias("source_row_number"),
    )
    staged = by_name.select(*[null_if_token(F.col(c)).alias(c) for c in columns],
                            *LINEAGE_COLUMNS)
    month = month_start(F.col("month"))                # null unless the text is a well-formed month
    return staged.where(F.coalesce(
        month.between(F.lit(settings.start_date), F.lit(settings.end_date)), F.lit(True)))

