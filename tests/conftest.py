"""Shared fixtures: one local session and the folder of input tables.

The folder holding sf0.001, sf0.01, sf0.1 and odd comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tessera.session import build_session
    session = build_session("local[4]", shuffle_partitions=8, extra={
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.files.maxPartitionBytes": "1m",
        "spark.sql.files.openCostInBytes": "64k",
    })
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


BASE_ROW = {
    "month": "2014-09",
    "town": "NORTH VALE",
    "flat_type": "5 ROOM",
    "block": "214",
    "street_name": "HARBOUR LANE 3",
    "storey_range": "04 TO 06",
    "floor_area_sqm": "104.5",
    "flat_model": "Type B",
    "lease_commence_date": "1994",
    "remaining_lease": "79 years",
    "resale_price": "512000",
}

STAGING_SCHEMA = (
    "month string, town string, flat_type string, block string, street_name string, "
    "storey_range string, floor_area_sqm string, flat_model string, lease_commence_date string, "
    "remaining_lease string, resale_price string, source_file string, source_path string, "
    "source_row_number bigint"
)


def staged_rows(spark, rows: list[dict]):
    """A staging DataFrame from partial rows over the base row, numbered in order."""
    from tessera.sources.staging import CANONICAL_COLUMNS
    data = []
    for i, change in enumerate(rows):
        row = {**BASE_ROW, **change}
        data.append(tuple(row[c] for c in CANONICAL_COLUMNS)
                    + (row.get("source_file", "a.csv"), row.get("source_path", "in/a.csv"),
                       row.get("source_row_number", i + 2)))
    return spark.createDataFrame(data, STAGING_SCHEMA)
