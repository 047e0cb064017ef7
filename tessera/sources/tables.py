"""Input tables of the resale workload, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORDS = "resale_records"
SOURCE_FILES = "source_files"
DELIVERIES = "file_deliveries"
STAGING_LEDGER = "ingestion_ledger"
RUN_SETTINGS = "run_settings"
INPUT_OBJECTS = "input_objects"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
