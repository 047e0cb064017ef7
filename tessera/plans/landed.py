"""The whole job on inputs as they land, all in one run.

Every input ends in its own counts or its own error. The stages run once over
the rows of all inputs, which a column keeps apart, so a hundred small inputs
cost about as much as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.resale import SHARED_STAGES, ResaleRun
from tessera.settings import RunSettings
from tessera.sinks.zones import write_csv
from tessera.sources import inputs as I
from tessera.sources import staging as S
from tessera.store import TableStore

INPUT = "input_path"
COUNTS = ("master", "validation_failed", "duplicate_failed", "anomaly_review", "cleaned", "failed_total")


def input_errors(inputs: DataFrame, files: DataFrame, summary: DataFrame, selection: DataFrame) -> DataFrame:
    """The first error of each input, null when there is none, and its ``detail``.

    The detail names the files concerned, with what is wrong in them or the
    columns they lack.
    """
    name = lambda path: F.substring_index(path, I.JOINT, 1).alias(INPUT)
    own_path = lambda path: F.expr(f"substring({path}, instr({path}, '{I.JOINT}') + {len(I.JOINT)})")
    listed = lambda notes: F.array_join(F.array_sort(F.collect_list(notes)), "; ")
    broken = files.where("path is null").select(INPUT, F.lit(True).alias("broken")).distinct()
    malformed = summary.where("problem is not null").groupBy(name("file_path")).agg(
        listed(F.concat_ws(": ", own_path("file_path"), "problem")).alias("malformed"))
    chosen = selection.where("selected")
    lacking = S.required_column_check(chosen).where("not ok").groupBy(name("file_path")).agg(
        listed(F.concat_ws(": ", own_path("file_path"), F.array_join("missing", ", "))).alias("lacking"))
    some = chosen.select(name("file_path"), F.lit(True).alias("some")).distinct()
    found = inputs
    for side in (broken, malformed, some, lacking):
        found = found.join(side, INPUT, "left")
    error = (F.when(~F.col("supported"), "UNSUPPORTED_INPUT").when(F.col("broken"), "INVALID_ARCHIVE")
             .when(F.col("malformed").isNotNull(), "MALFORMED_CSV").when(F.col("some").isNull(), "NO_SOURCE_FILES")
             .when(F.col("lacking").isNotNull(), "MISSING_COLUMNS"))
    detail = F.when(error == "MALFORMED_CSV", F.col("malformed")).when(error == "MISSING_COLUMNS", F.col("lacking"))
    return found.select(INPUT, error.alias("error"), detail.alias("detail"))


def run_landed_inputs(spark: SparkSession, objects: DataFrame, settings: RunSettings, output_dir: str) -> DataFrame:
    """Run the whole job on every input and write its results under ``output_dir``.

    ``objects`` has ``object_path`` and ``content``. Returns one row per input:
    its error, or the selected files with the SHA-256 of their bytes, the rows
    of every zone and the number of distinct identifiers. Each dataset (the raw
    files, the six zones, the manifest, the error report) has a folder for every
    input. What is selected, valid, a duplicate or an outlier is decided within
    an input, as if it were run alone.
    """
    out, store = output_dir.rstrip("/"), TableStore(spark, output_dir.rstrip("/") + "/_work")
    try:
        files = store.materialize(I.csv_files(objects), "files")
        keyed = files.where("path is not null").select(
            F.concat_ws(I.JOINT, INPUT, "path").alias("file_path"), INPUT, "path", "content")
        parsed = store.materialize(I.parse_files(keyed), "parsed")
        records = parsed.where("header is null and problem is null")
        summary = parsed.where("header is not null or problem is not null").groupBy("file_path").agg(
            F.max("header").alias("header"), F.max("problem").alias("problem"))
        listing = summary.select("file_path", F.lit(None).cast("string").alias("archive_path"), "header")
        selection = store.materialize(S.file_selection(records, listing, settings), "selection")
        errors = store.materialize(input_errors(I.landed_inputs(objects), files, summary, selection), "errors")
        good = errors.where("error is null").select(INPUT)
        chosen = S.selected_files(selection).withColumn(
            INPUT, F.substring_index("file_path", I.JOINT, 1)).join(good, INPUT, "left_semi")

        raw = keyed.join(chosen.select("file_path"), "file_path", "left_semi").select(
            INPUT, "path", F.length("content").cast("bigint").alias("size_bytes"),
            F.sha2("content", 256).alias("sha256"), "content")
        raw.write.mode("overwrite").partitionBy(INPUT).parquet(f"{out}/raw")
        stored = spark.read.schema(raw.schema).parquet(f"{out}/raw").groupBy(INPUT).agg(
            F.array_sort(F.collect_list(F.struct("path", "sha256"))).alias("files"))

        staged = S.stage_records(records, chosen, settings).withColumn(
            INPUT, F.substring_index("source_path", I.JOINT, 1))
        run = ResaleRun.from_staging(staged, settings, store, apart=(INPUT,))
        run.shared = SHARED_STAGES | {"transformed"}
        zones = {"staging": run.staging, "cleaned": run.cleaned, "review": run.anomaly_review,
                 "transformed": run.transformed, "hashed": run.hashed, "failed": run.failed}
        for zone, rows in zones.items():
            write_csv(rows.withColumn("source_path", F.expr(
                f"substring(source_path, length({INPUT}) + {len(I.JOINT)} + 1)")), f"{out}/{zone}", [INPUT])

        parts = dict(zip(COUNTS, (run.standardized, run.validation_failures, run.duplicate_rejects,
                                  run.anomaly_review, run.cleaned, run.failed)))
        counted = None
        for zone, rows in parts.items():
            one = rows.groupBy(INPUT).agg(F.count("*").alias("n")).withColumn("zone", F.lit(zone))
            counted = one if counted is None else counted.unionByName(one)
        identifiers = run.transformed.groupBy(INPUT).agg(
            F.count_distinct("resale_identifier").alias("distinct_identifiers"))
        result = (errors.join(stored, INPUT, "left")
                  .join(counted.groupBy(INPUT).pivot("zone", list(COUNTS)).agg(F.first("n")), INPUT, "left")
                  .join(identifiers, INPUT, "left"))
        numbers = [F.when(F.col("error").isNull(), F.coalesce(c, F.lit(0))).alias(c)
                   for c in (*COUNTS, "distinct_identifiers")]
        result = result.select(INPUT, "error", "detail", F.col("files.path").alias("source_files"),
                               F.col("files.sha256").alias("raw_sha256"), *numbers)
        settled = [F.lit(str(v)).alias(k) for k, v in settings.as_dict().items()]
        result.select("*", *settled).write.mode("overwrite").partitionBy(INPUT).json(f"{out}/manifest")
        written = spark.read.schema(result.schema).json(f"{out}/manifest")
        return written.select(*[c for c in result.columns if c != "detail"])
    finally:
        store.release()
