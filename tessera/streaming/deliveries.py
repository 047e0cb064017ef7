"""Incremental ingestion of delivered files with Structured Streaming.

The landing log arrives as a stream of delivery rows. Only ``complete``
deliveries make an object (an archive, or a plain file) available; an object's
CSV files are then staged exactly as a batch run would stage them, since file
selection depends on the file alone.

Two designs, both restartable from their checkpoint folder:

* :func:`start_ingest` stages files as they land. Each micro-batch writes the
  rows of the files it delivers, then its deliveries in a ledger, both in a
  folder named after the batch id, so a replayed batch rewrites the same data.
  The ledger names the batch that holds a file's current rows: a re-delivered
  file replaces all its earlier rows, also when none of the new ones is in the
  period.
* :func:`start_running_counts` keeps running aggregates in Spark's state
  store. A row's rule outcome depends on category frequencies over every
  available file, so the state is keyed by the row-local outcome *and* the
  category values; the frequency rule is resolved when the result is read, and
  the final state equals the batch computation. Counts of single codes keep
  outcomes and values apart (:func:`failure_parts`), not their combinations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators import rules as R
from tessera.operators.joins import broadcast_if_small
from tessera.plans.resale import (
    CATEGORY_COLUMNS,
    VALIDATION_CODES,
    resale_rules,
    standardize_records,
)
from tessera.settings import RunSettings
from tessera.sources import staging as S
from tessera.store import TableStore

CATEGORY_CODES = {"town": "INVALID_TOWN", "flat_type": "INVALID_FLAT_TYPE",
                  "flat_model": "INVALID_FLAT_MODEL"}

DELIVERY_SCHEMA = ("delivery_id bigint, object_path string, delivered_at timestamp, "
                   "status string, byte_count bigint, attempt int")


def read_landing_log(spark: SparkSession, log_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing log as a stream of delivery rows from Parquet parts in ``log_dir``."""
    return (spark.readStream.schema(DELIVERY_SCHEMA)
            .option("maxFilesPerTrigger", files_per_trigger).parquet(log_dir))


def file_objects(source_files: DataFrame) -> DataFrame:
    """CSV files with the object whose delivery carries them."""
    return S.csv_files(source_files).select(
        "file_path", F.coalesce("archive_path", "file_path").alias("object_path"))


def listing_size(source_files: DataFrame) -> int:
    """Memory that the listing takes, which decides whether files travel to the records."""
    return source_files.agg(F.sum(S.listing_bytes())).first()[0] or 0


def staged_by_file(records: DataFrame, source_files: DataFrame, settings: RunSettings,
                   size: int | None = None) -> DataFrame:
    """Staging rows of every CSV file (selection is decided per file)."""
    selection = S.file_selection(records, source_files, settings)
    return S.stage_records(records, S.selected_files(selection), settings, selected_bytes=size)


# ---- staging as files land --------------------------------------------------

def ingest_batch_writer(records: DataFrame, source_files: DataFrame, settings: RunSettings,
                        staging_dir: str, ledger_dir: str) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function of :func:`start_ingest`.

    Each batch sends the paths of its files to the records, so records that
    it doesn't deliver are read, but never moved.
    """
    objects, size = file_objects(source_files), listing_size(source_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.where(F.col("status") == "complete").select("object_path").distinct()
        files = objects.join(landed, "object_path", "left_semi").select("file_path")
        if files.limit(1).collect():
            files = broadcast_if_small(files, size)
            mine = records.join(files, "file_path", "left_semi")
            listing = source_files.join(files, "file_path", "left_semi")
            staged_by_file(mine, listing, settings, size).write.mode("overwrite") \
                .parquet(f"{staging_dir}/batch_id={batch_id}")
        batch.dropDuplicates(["delivery_id"]).write.mode("overwrite") \
            .parquet(f"{ledger_dir}/batch_id={batch_id}")

    return write


def start_ingest(log: DataFrame, records: DataFrame, source_files: DataFrame,
                 settings: RunSettings, staging_dir: str, ledger_dir: str,
                 checkpoint_dir: str) -> StreamingQuery:
    """Start staging delivered files; run with ``availableNow`` and wait for it."""
    return (log.writeStream
            .foreachBatch(ingest_batch_writer(records, source_files, settings, staging_dir,
                                              ledger_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start())


def delivered_files(spark: SparkSession, source_files: DataFrame, ledger_dir: str) -> DataFrame:
    """CSV files with complete deliveries, and the batch that holds their current rows."""
    complete = spark.read.parquet(ledger_dir).where(F.col("status") == "complete") \
        .groupBy("object_path").agg(
            F.count_distinct("delivery_id").alias("complete_deliveries"),
            F.max("delivered_at").alias("last_complete_at"), F.max("batch_id").alias("batch_id"))
    return file_objects(source_files).join(complete, "object_path")


def current_rows(spark: SparkSession, source_files: DataFrame, staging_dir: str,
                 ledger_dir: str) -> DataFrame:
    """Staged rows of every file as last delivered; needs at least one staged batch."""
    current = delivered_files(spark, source_files, ledger_dir) \
        .select(F.col("file_path").alias("source_path"), "batch_id")
    return spark.read.parquet(staging_dir).join(current, ["source_path", "batch_id"], "left_semi")


def ingest_summary(spark: SparkSession, source_files: DataFrame, staging_dir: str,
                   ledger_dir: str) -> DataFrame:
    """Per staged-or-available CSV file: its object, complete deliveries and staged rows."""
    files = delivered_files(spark, source_files, ledger_dir)
    if path_exists(spark, staging_dir):
        staged = current_rows(spark, source_files, staging_dir, ledger_dir) \
            .groupBy("source_path").agg(F.count(F.lit(1)).alias("staged_rows"))
    else:
        staged = spark.createDataFrame([], "source_path string, staged_rows bigint")
    return files.join(staged, files.file_path == staged.source_path, "left").select(
        files.file_path.alias("source_path"), "object_path",
        F.col("complete_deliveries").cast("bigint"), "last_complete_at",
        F.coalesce("staged_rows", F.lit(0)).cast("bigint").alias("staged_rows"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists on the (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# ---- running aggregates ------------------------------------------------------

def first_deliveries(log: DataFrame) -> DataFrame:
    """Objects as they first become available (state: one key per object)."""
    return log.where(F.col("status") == "complete").dropDuplicates(["object_path"]) \
        .select("object_path")


def arriving_rows(log: DataFrame, records: DataFrame, source_files: DataFrame,
                  settings: RunSettings) -> DataFrame:
    """Standardised staging rows of each file once its object is first available.

    Carries the row-local failure codes and the upper-cased category values.
    Files are selected once, before the stream starts. Each batch then sends the
    few files it brings to the records.
    """
    selected = S.selected_files(S.file_selection(records, source_files, settings)).join(
        file_objects(source_files), "file_path")
    selected = TableStore.for_session(records.sparkSession).materialize(selected, "selected-files")
    size = listing_size(source_files)
    arriving = first_deliveries(log).join(broadcast_if_small(selected, size), "object_path")
    rows = standardize_records(S.stage_records(records, arriving, settings, selected_bytes=size))
    local = [(code, p) for code, p in resale_rules(settings) if code not in CATEGORY_CODES.values()]
    rows = rows.withColumn("local_codes", R.failure_reason(local))
    for c in CATEGORY_COLUMNS:
        rows = rows.withColumn(f"{c}_key", F.upper(F.col(c)))
    return rows


def start_running_counts(rows: DataFrame, keys: list[str], aggs: list, result_dir: str,
                         checkpoint_dir: str) -> StreamingQuery:
    """A stateful aggregate whose complete result replaces ``result_dir`` every batch."""
    agg = rows.groupBy(*keys).agg(*aggs)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result_dir)

    return (agg.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())


VALIDATION_KEYS = ["source_path", "part", "value"]
VOLUME_KEYS = ["month_date", "town", "local_codes", "town_key", "flat_type_key", "flat_model_key"]


def failure_parts(rows: DataFrame) -> DataFrame:
    """What decides a row's codes, one part at a time: its local codes and its category values.

    A file has far fewer of these than combinations of them, and each code is
    counted on its own, so the state stays small.
    """
    codes = F.filter(F.split("local_codes", r"\|"), lambda code: code != "")
    return rows.select("source_path", F.explode(F.concat(
        F.transform(codes, lambda code: F.struct(F.lit("code").alias("part"), code.alias("value"))),
        F.array(*[F.struct(F.lit(c).alias("part"), F.col(f"{c}_key").alias("value")) for c in CATEGORY_COLUMNS]),
    )).alias("p")).select("source_path", "p.part", "p.value")


def accepted_categories(state: DataFrame, minimum: int) -> DataFrame:
    """Accepted category values from counts kept in the state (all rows, any outcome)."""
    parts = None
    for c in CATEGORY_COLUMNS:
        one = state.where(F.col(f"{c}_key").isNotNull()).groupBy(F.col(f"{c}_key").alias("value")) \
            .agg(F.sum("rows").alias("n")).select(F.lit(c).alias("column_name"), "value", "n")
        parts = one if parts is None else parts.unionByName(one)
    return frequent_values(parts, minimum)


def frequent_values(counts: DataFrame, minimum: int) -> DataFrame:
    """The accepted among counted values (``column_name``, ``value``, ``n``)."""
    ok = (F.col("n") >= minimum) & ~((F.col("column_name") == "town") & (F.col("value") == ""))
    return counts.where(ok).select("column_name", "value")


def resolve_codes(state: DataFrame, minimum: int) -> DataFrame:
    """State rows with the full, ordered failure reason (frequency rule resolved)."""
    accepted = accepted_categories(state, minimum)
    out = state
    for c in CATEGORY_COLUMNS:
        side = accepted.where(F.col("column_name") == c) \
            .select(F.col("value").alias(f"_a_{c}"), F.lit(True).alias(f"_ok_{c}"))
        out = out.join(side, out[f"{c}_key"] == side[f"_a_{c}"], "left").drop(f"_a_{c}")
    codes = F.split(F.col("local_codes"), r"\|")
    extra = F.array(*[F.when(F.col(f"_ok_{c}").isNull(), F.lit(CATEGORY_CODES[c]))
                      for c in CATEGORY_COLUMNS])
    merged = F.filter(F.concat(F.when(F.col("local_codes") == "", F.array().cast("array<string>"))
                               .otherwise(codes), extra), lambda x: x.isNotNull())
    order = F.create_map(*[x for i, code in enumerate(VALIDATION_CODES)
                           for x in (F.lit(code), F.lit(i))])
    ordered = F.array_sort(merged, lambda a, b: order[a] - order[b])
    return out.withColumn("codes", ordered).drop(*[f"_ok_{c}" for c in CATEGORY_COLUMNS])


def validation_counts_from_state(state: DataFrame, minimum: int) -> DataFrame:
    """Rule failures per file and single code, from counts of :func:`failure_parts`."""
    local = state.where(F.col("part") == "code").select("source_path", F.col("value").alias("code"), "rows")
    values = state.where(F.col("part") != "code").withColumnRenamed("part", "column_name")
    accepted = frequent_values(values.where(F.col("value").isNotNull()).groupBy("column_name", "value")
                               .agg(F.sum("rows").alias("n")), minimum)
    code = F.create_map(*[F.lit(x) for pair in CATEGORY_CODES.items() for x in pair])[F.col("column_name")]
    rejected = values.join(accepted, ["column_name", "value"], "left_anti").select(
        "source_path", code.alias("code"), "rows")
    return local.unionByName(rejected).groupBy("source_path", "code").agg(
        F.sum("rows").cast("bigint").alias("row_count"))


def monthly_volume_from_state(state: DataFrame, minimum: int) -> DataFrame:
    """Valid rows (before deduplication) per month and town."""
    resolved = resolve_codes(state, minimum).where(F.size("codes") == 0)
    return resolved.groupBy("month_date", "town").agg(
        F.sum("rows").cast("bigint").alias("sales"), F.sum("price").alias("total_price"))
