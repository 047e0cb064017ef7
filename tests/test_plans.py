"""Plan shapes that matter at scale, read from the physical plans."""

from __future__ import annotations

import re

import pytest

from tessera.plans import queries


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return str(data_root / "sf0.001")


def test_dedup_uses_an_aggregate_not_a_window(spark, small):
    run = queries.load_run(spark, small)
    plan = plan_of(run.deduplicated)
    assert "Window" not in plan
    assert any(a in plan for a in ("HashAggregate", "SortAggregate", "ObjectHashAggregate"))


def test_staging_scan_prunes_columns(spark, small):
    plan = plan_of(queries.staging_master(spark, small))
    scans = [line for line in plan.splitlines() if "resale_records" in line and "ReadSchema" in line]
    assert scans and all("remarks" not in line for line in scans)
