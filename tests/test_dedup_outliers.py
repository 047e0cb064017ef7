"""Deduplication, quartiles and outlier flags, including a hot key."""

from __future__ import annotations

import random

import numpy as np
import pytest
from conftest import staged_rows
from pyspark.sql import functions as F

from tessera.operators.dedup import keep_first
from tessera.operators.quantiles import exact_quantiles
from tessera.plans.resale import DUPLICATE_KEY, ResaleRun


def kept_and_rejected(spark, rows):
    run = ResaleRun.from_staging(staged_rows(spark, rows))
    kept = sorted((r.source_row_number, r.resale_price) for r in run.deduplicated.collect())
    rej = sorted((r.source_row_number, r.failure_reason) for r in run.duplicate_rejects.collect())
    return kept, rej


def test_higher_price_kept(spark):
    kept, rej = kept_and_rejected(spark, [{"resale_price": "400000"}, {"resale_price": "450000"}])
    assert kept == [(3, 450000.0)]
    assert rej == [(2, "DUPLICATE_LOWER_PRICE")]


def test_tie_keeps_earliest_row(spark):
    kept, rej = kept_and_rejected(spark, [{}, {}])
    assert kept == [(2, 512000.0)] and rej == [(3, "DUPLICATE_LOWER_PRICE")]


def test_tie_prefers_path_order(spark):
    kept, _ = kept_and_rejected(spark, [{"source_path": "b.csv", "source_row_number": 2},
                                        {"source_path": "a.csv", "source_row_number": 9}])
    assert [k[0] for k in kept] == [9]


def test_null_keys_are_equal_and_lease_text_matters(spark):
    kept, rej = kept_and_rejected(spark, [{"remaining_lease": None}, {"remaining_lease": None},
                                          {"remaining_lease": "67 years"}])
    assert len(kept) == 2 and len(rej) == 1


def test_model_case_is_part_of_the_key(spark):
    kept, rej = kept_and_rejected(spark, [{}, {"flat_model": "TYPE B"}, {}, {"flat_model": "TYPE B"}])
    assert len(kept) == 2 and len(rej) == 2


def test_dedup_laws_with_hot_key(spark):
    """A key holding most rows: one winner, idempotent, independent of partitioning."""
    random.seed(7)
    rows = [{"resale_price": str(400000 + random.randrange(50) * 1000)} for _ in range(300)]
    rows += [{"block": str(100 + i)} for i in range(40)]
    run = ResaleRun.from_staging(staged_rows(spark, rows))
    valid = run.valid_with_lease
    kept, rejected, _ = keep_first(valid, DUPLICATE_KEY, [-F.col("resale_price")],
                                   ("source_path", "source_row_number"))
    assert kept.count() + rejected.count() == valid.count()
    assert kept.groupBy(*DUPLICATE_KEY).count().where("count > 1").count() == 0
    again, none, _ = keep_first(kept, DUPLICATE_KEY, [-F.col("resale_price")],
                                ("source_path", "source_row_number"))
    assert none.count() == 0
    shuffled, _, _ = keep_first(valid.repartition(7), DUPLICATE_KEY, [-F.col("resale_price")],
                                ("source_path", "source_row_number"))
    assert sorted(kept.collect()) == sorted(shuffled.collect())
    hot = [r for r in kept.collect() if r.block == "214"][0]
    best = max(400000 + 1000 * k for k in range(50)
               if any(r["resale_price"] == str(400000 + 1000 * k) for r in rows[:300]))
    assert hot.resale_price == best


def test_exact_quantiles_match_numpy_with_hot_group(spark):
    rng = np.random.default_rng(3)
    data = [("hot", float(v)) for v in rng.normal(5000, 800, 3000)]
    data += [(f"g{i % 17}", float(v)) for i, v in enumerate(rng.uniform(1000, 9000, 700))]
    data += [("one", 42.0), ("two", 1.0), ("two", 3.0), ("nulls", None), ("nulls", 5.0)]
    df = spark.createDataFrame(data, "g string, v double").repartition(5)
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()}
    groups = {}
    for g, v in data:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        arr = np.array(values)
        assert got[g].row_count == len(values)
        for name, p in (("q1", 0.25), ("med", 0.5), ("q3", 0.75)):
            assert got[g][name] == pytest.approx(float(np.quantile(arr, p)), rel=1e-12)


@pytest.mark.parametrize("prices, flagged", [
    ([4000, 4200, 4400, 4600, 4800, 9000], [9000]),
    ([4000, 4200, 4400, 4600, 4800, 5500], []),
    ([4000, 4000, 90000], []),
])
def test_iqr_flags(spark, prices, flagged):
    rows = [{"floor_area_sqm": "100", "resale_price": str(p * 100), "block": str(i + 1)}
            for i, p in enumerate(prices)]
    run = ResaleRun.from_staging(staged_rows(spark, rows))
    got = sorted(r.price_per_sqm for r in run.anomaly_review.collect())
    assert got == [float(f) for f in flagged]
    assert run.cleaned.count() == len(prices)
    q = run.peer_quartiles.first()
    if prices[-1] == 9000:
        assert (q.q1, q.q3, q.lower_fence, q.upper_fence) == (4250.0, 4750.0, 3500.0, 5500.0)


@pytest.mark.parametrize("reuse", ["true", "false"])
def test_exact_quantiles_of_many_values(spark, reuse):
    """Groups larger than the sketch tells apart, with ties, null keys and nulls."""
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        df = spark.range(0, 300_000, 1, 6).select(
            F.when(F.col("id") % 3 > 0, "large").when(F.col("id") % 6 == 0, "small").alias("g"),
            F.when(F.col("id") % 11 > 0, F.pmod(F.xxhash64("id"), F.lit(70_001)) / 7).alias("v"))
        probs = {"low": 0.0, "q1": 0.25, "med": 0.5, "q3": 0.75, "top": 1.0}
        got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    rows = df.where("v is not null").toPandas()
    for g in ("large", "small", None):
        own = rows.v[rows.g.isna()] if g is None else rows.v[rows.g == g]
        assert got[g].row_count == len(own)
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(float(np.quantile(own, p)), rel=1e-12)


def test_row_ids_of_written_tables_are_not_broadcast(spark, tmp_path):
    """Repetitive rows take little room in files, yet their ids must not be gathered in the driver."""
    spark.range(2000).select(F.lit("landing/sales.csv").alias("source_path"), F.col("id").alias("source_row_number"),
                             (F.col("id") % 1500).alias("block"), F.lit(1.0).alias("resale_price")) \
        .write.parquet(str(tmp_path / "rows"))
    kept, rejected, _ = keep_first(spark.read.parquet(str(tmp_path / "rows")), ["block"], [-F.col("resale_price")],
                                   ("source_path", "source_row_number"))
    assert (kept.count(), rejected.count()) == (1500, 500)
    for rows in (kept, rejected):
        rows.collect()
        assert "Broadcast" not in rows._jdf.queryExecution().executedPlan().toString()
