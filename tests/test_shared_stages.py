"""What a run writes for its reports, and how little of the rows groups of duplicates need."""

from __future__ import annotations

import random

import pytest
from conftest import staged_rows

from tessera.functions.text import collapse_whitespace
from tessera.operators.quantiles import exact_quantiles
from tessera.plans import queries, resale
from tessera.plans.reports import duplicate_group_report
from tessera.plans.resale import ResaleRun
from tessera.store import TableStore, write_conf


def test_reports_on_the_cleaned_set_write_the_rows_once(spark, data_root):
    run = queries.load_cleaned(spark, str(data_root / "sf0.001"))
    assert run.cleaned.count() > 0
    written = {path.rsplit("/", 1)[1] for path in run.store.written}
    assert written == {"selection", "categories", "valid", "repeated-keys", "deduplicated", "fences"}


def test_duplicate_groups_read_repeated_rows_only(spark):
    rows = [{"block": str(100 + i)} for i in range(20)] + [
        {"block": "7", "resale_price": p} for p in ("300000", "310000", "310000")]
    run = ResaleRun.from_staging(staged_rows(spark, rows), store=TableStore.for_session(spark))
    assert run.repeated.count() == 3
    group = duplicate_group_report(run).collect()
    assert [(g.block, g.group_rows, g.distinct_prices, g.kept_source_row_number) for g in group] == [("7", 3, 2, 23)]
    assert sorted(r.source_row_number for r in run.duplicate_rejects.collect()) == [22, 24]


@pytest.mark.parametrize("n", [1, 99, 100, 101, 3000, 10000, 10001])
def test_quantiles_are_exact_in_groups_of_every_size(spark, n):
    values = [random.Random(n).choice([i, i // 7]) * 1.0 for i in range(n)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(5)
    row = exact_quantiles(df, ["g"], "v", {"a": 0.0, "b": 0.25, "c": 0.75, "d": 1.0}).first()
    ordered = sorted(values)

    def at(p):
        k = int(p * (n - 1))
        return ordered[k] + (ordered[min(k + 1, n - 1)] - ordered[k]) * (p * (n - 1) - k)

    assert [row.a, row.b, row.c, row.d] == pytest.approx([at(p) for p in (0.0, 0.25, 0.75, 1.0)])


def test_settings_return_after_a_table_is_written(spark):
    key = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(key)
    with write_conf(spark):
        assert int(spark.conf.get(key)) <= 8000
    assert spark.conf.get(key) == before


def test_white_space_at_every_place_is_collapsed(spark):
    texts = ["", " ", "a", " a", "a ", "a b", "a  b", "a b ", "a\tb", "a \u3000b", "\u00e9 b"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(collapse_whitespace("t").alias("t"))
    assert [r.t for r in df.collect()] == [" ".join(t.split()) for t in texts]


def test_many_repeated_keys_move_few_rows(spark, monkeypatch):
    rows = [{"block": str(i)} for i in range(40)] + [{"block": str(i)} for i in range(5)]
    # as if five keys were too many to send around as whole numbers, but not as short ones
    monkeypatch.setattr(resale, "BROADCAST_LIMIT_BYTES", 5 * resale.SHORT_HASH_BYTES)
    run = ResaleRun.from_staging(staged_rows(spark, rows), store=TableStore.for_session(spark))
    run.shared = resale.SHARED_STAGES - {"repeated"}
    plan = run.repeated._jdf.queryExecution().executedPlan().toString()
    assert plan.index("SortMergeJoin") < plan.index("array_contains")       # rows are left out before they move
    assert run.repeated.count() == 10
    assert run.duplicate_rejects.count() == 5


def test_rows_alone_with_their_key_stay_in_place(spark):
    rows = [{"block": str(i)} for i in range(40)] + [{"block": str(i), "resale_price": "600000"} for i in range(5)]
    run = ResaleRun.from_staging(staged_rows(spark, rows), store=TableStore.for_session(spark))
    plan = run.deduplicated._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union"
    alone = plan.children().head().toString()
    assert "Aggregate" not in alone.split("Join", 1)[0] and "Join LeftOuter" in alone
    kept = [r.source_row_number for r in run.deduplicated.collect()]
    assert sorted(kept) == list(range(7, 47))                               # the dearer row of each pair
