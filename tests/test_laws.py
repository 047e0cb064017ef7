"""Reconciliation laws on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import queries, reports
from tessera.plans.resale import DUPLICATE_KEY


@pytest.fixture(scope="module")
def odd_run(spark, data_root):
    return queries.load_run(spark, str(data_root / "odd"))


def test_zone_laws(odd_run):
    counts = {r.zone: r.row_count for r in reports.zone_row_counts(odd_run).collect()}
    assert counts["master"] == counts["cleaned"] + counts["failed_total"]
    assert counts["failed_total"] == counts["validation_failed"] + counts["duplicate_failed"]
    assert counts["cleaned"] == counts["transformed"] == counts["hashed"]


def test_checks_pass(odd_run):
    row = reports.reconciliation_checks(odd_run).first()
    assert all(row)


def test_checks_fail_on_corrupted_input(odd_run):
    """Adding a copy of a cleaned row breaks the duplicate-key and count checks."""
    class Corrupted:
        pass
    bad = Corrupted()
    for name in ("staging", "validation_failures", "duplicate_rejects", "anomaly_review",
                 "transformed", "hashed", "failed"):
        setattr(bad, name, getattr(odd_run, name))
    bad.cleaned = odd_run.cleaned.unionByName(odd_run.cleaned.limit(1))
    row = reports.reconciliation_checks(bad).first()
    assert not row.reconciled
    assert not row.cleaned_has_no_duplicate_keys
    assert not row.zone_sizes_equal


def test_cleaned_has_unique_keys_and_ids(odd_run):
    c = odd_run.cleaned
    assert c.groupBy(*DUPLICATE_KEY).count().where("count > 1").count() == 0
    assert c.groupBy("source_path", "source_row_number").count().where("count > 1").count() == 0


def test_review_sample_bounds(odd_run):
    sample = reports.review_sample_per_town(odd_run, seed=11)
    per_town = {r.town: r["count"] for r in sample.groupBy("town").count().collect()}
    flagged = {r.town: r["count"] for r in odd_run.anomaly_review.groupBy("town").count().collect()}
    assert per_town == {t: min(20, n) for t, n in flagged.items()}
    real = odd_run.anomaly_review.select("source_path", "source_row_number")
    assert sample.join(real, ["source_path", "source_row_number"], "left_anti").count() == 0


def test_approx_quartiles_rank_error(odd_run):
    approx = reports.approx_peer_quartile_flags(odd_run)
    priced = odd_run.priced
    joined = priced.join(approx, ["year", "town", "flat_type"])
    stats = joined.groupBy("year", "town", "flat_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("price_per_sqm") <= F.col("q1_approx")).alias("le1"),
        F.count_if(F.col("price_per_sqm") < F.col("q1_approx")).alias("lt1")).collect()
    for s in stats:
        tolerance = max(1, 0.01 * s.n) + 1
        assert s.lt1 - tolerance <= 0.25 * s.n <= s.le1 + tolerance


def test_hash_and_review_checks_fail_on_corrupted_input(odd_run):
    """A hash column that merges identifiers and a review set missing a row both fail."""
    class Corrupted:
        pass
    bad = Corrupted()
    for name in ("staging", "validation_failures", "duplicate_rejects", "cleaned",
                 "transformed", "failed"):
        setattr(bad, name, getattr(odd_run, name))
    # every row made to carry one constant hash: distinct hashes drop to one
    bad.hashed = odd_run.hashed.withColumn("hashed_resale_identifier", F.lit("0" * 64))
    bad.anomaly_review = odd_run.anomaly_review.limit(0)
    row = reports.reconciliation_checks(bad).first()
    assert not row.hash_cardinality_preserved
    flagged = odd_run.cleaned.where("is_anomalous_price").count()
    assert row.anomalies_retained_in_cleaned == (flagged == 0)
    with pytest.raises(reports.HashCardinalityLost):
        reports.require_hash_cardinality(reports.hash_cardinality(bad))
