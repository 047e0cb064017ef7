"""A file that is delivered again replaces its staged rows."""

from __future__ import annotations

from datetime import datetime

from conftest import BASE_ROW

from tessera.session import new_work_dir
from tessera.settings import RunSettings
from tessera.sources.staging import CANONICAL_COLUMNS
from tessera.streaming import deliveries as D

RECORDS = "file_path string, line_number bigint, " + ", ".join(f"{c} string" for c in CANONICAL_COLUMNS)
FILES = "file_path string, archive_path string, header array<string>, modified_at timestamp"


def records_of(spark, months: dict[str, list[str]]):
    return spark.createDataFrame(
        [(path, i + 2, *({**BASE_ROW, "month": month}[c] for c in CANONICAL_COLUMNS))
         for path, found in months.items() for i, month in enumerate(found)], RECORDS)


def delivered(spark, *rows):
    return spark.createDataFrame(
        [(i, path, datetime(2020, 1, i), status, 10, 1) for i, path, status in rows], D.DELIVERY_SCHEMA)


def test_delivery_without_rows_in_the_period_clears_the_file(spark):
    header = list(CANONICAL_COLUMNS)
    files = spark.createDataFrame([("a.csv", None, header, datetime(2020, 1, 1)),
                                   ("b.csv", "b.zip", header, datetime(2020, 1, 1)),
                                   ("c.csv", None, header, datetime(2020, 1, 1))], FILES)
    work = new_work_dir(spark, "deliveries-test")
    places = f"{work}/staging", f"{work}/ledger"

    def land(months, batch_id, *rows):
        D.ingest_batch_writer(records_of(spark, months), files, RunSettings(), *places)(
            delivered(spark, *rows), batch_id)
        return {r.source_path: (r.complete_deliveries, r.staged_rows)
                for r in D.ingest_summary(spark, files, *places).collect()}

    first = {"a.csv": ["2014-09", "2014-10", "1999-01"], "b.csv": ["2015-01"], "c.csv": ["2015-01"]}
    log = (1, "a.csv", "complete"), (2, "b.zip", "complete"), (3, "c.csv", "failed")
    assert land(first, 0, *log) == {"a.csv": (1, 2), "b.csv": (1, 1)}
    again = {"a.csv": ["1999-01", "1999-02"], "b.csv": ["2015-01"], "c.csv": ["2015-01"]}
    for _ in range(2):                          # the second time as after a stop within the batch
        assert land(again, 1, (4, "a.csv", "complete")) == {"a.csv": (2, 0), "b.csv": (1, 1)}
