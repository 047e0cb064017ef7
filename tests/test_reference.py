"""Every job with reference SQL returns the same rows as DuckDB on the smallest tables."""

from __future__ import annotations

import duckdb
import pytest
from rowcompare import diff_rows

from tessera.plans import queries
from tessera.plans.reference_sql import REFERENCE_SQL

TABLES = ("resale_records", "source_files", "run_settings", "file_deliveries",
          "ingestion_ledger")
BATCH_JOBS = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    folder = data_root / "sf0.001"
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_matches_reference(spark, duck, data_root, name):
    df = getattr(queries, name)(spark, str(data_root / "sf0.001"))
    result = duck.execute(REFERENCE_SQL[name])
    assert df.columns == [c[0] for c in result.description]
    problems = diff_rows([tuple(r) for r in df.collect()], result.fetchall())
    assert not problems, problems
