"""Written intermediate tables that cut long lineages.

A stage read by several later stages (the validated master, the
deduplicated set) is written once as Parquet under the shared checkpoint
folder and read back, so later stages scan only the columns they need and a
lost executor re-reads the table instead of recomputing the whole chain.
Without a shared folder, stages are persisted instead (memory, spilling to
disk), and a lost block is recomputed from lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from tessera.session import checkpoint_root


# The JVM never compiles a method of more than 8,000 bytes, so longer generated code would be
# interpreted. Published tables shrink a hundredfold in files: a task that takes a small part of a
# file can sort its rows in memory.
WRITE_CONF = {"spark.sql.codegen.hugeMethodLimit": 8000, "spark.sql.files.maxPartitionBytes": 16 << 20}


@contextmanager
def write_conf(spark: SparkSession) -> Iterator[None]:
    """Limits of :data:`WRITE_CONF` while a table is written; lower ones of the session stay."""
    conf = spark._jsparkSession.sessionState().conf()
    before = {"spark.sql.codegen.hugeMethodLimit": conf.hugeMethodLimit(),
              "spark.sql.files.maxPartitionBytes": conf.filesMaxPartitionBytes()}
    for key, limit in WRITE_CONF.items():
        spark.conf.set(key, str(min(limit, before[key])))
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, str(value))


class TableStore:
    """Materialises DataFrames for reuse within one run."""

    def __init__(self, spark: SparkSession, root: str | None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.run_id = uuid.uuid4().hex[:12]
        self.written: list[str] = []
        self.persisted: list[DataFrame] = []

    @classmethod
    def for_session(cls, spark: SparkSession) -> TableStore:
        try:
            root = checkpoint_root(spark)
        except RuntimeError:
            root = None
        return cls(spark, root)

    def materialize(self, df: DataFrame, name: str) -> DataFrame:
        if self.root is None:
            kept = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.persisted.append(kept)
            return kept
        path = f"{self.root}/tables-{self.run_id}/{name}"
        with write_conf(self.spark):
            df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        return self.spark.read.parquet(path)

    def release(self) -> None:
        """Unpersist cached stages and delete the tables this store wrote."""
        for df in self.persisted:
            df.unpersist()
        self.persisted.clear()
        if self.written:
            jvm = self.spark.sparkContext._jvm
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            for path in self.written:
                p = jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(conf).delete(p, True)
            self.written.clear()
