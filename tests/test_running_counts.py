"""The state of running counts: few keys a file, and the same failures as in a batch."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.streaming import deliveries as D


def test_state_holds_values_not_their_combinations(spark):
    rows = [("a.csv", "", f"T{i}", f"F{j}", "M") for i in range(9) for j in range(9)] + [
        ("a.csv", "INVALID_BLOCK|INVALID_FLOOR_AREA", "T1", "F1", None), ("b.csv", "INVALID_BLOCK", "", "F1", "X")]
    arrived = spark.createDataFrame(
        rows, "source_path string, local_codes string, town_key string, flat_type_key string, flat_model_key string")
    state = D.failure_parts(arrived).groupBy(*D.VALIDATION_KEYS).agg(F.count(F.lit(1)).alias("rows"))
    assert state.where("source_path = 'a.csv'").count() == 9 + 9 + 2 + 2    # towns, types, models, codes
    counts = {tuple(r) for r in D.validation_counts_from_state(state, 2).collect()}
    assert counts == {("a.csv", "INVALID_BLOCK", 1), ("a.csv", "INVALID_FLOOR_AREA", 1),
                      ("a.csv", "INVALID_FLAT_MODEL", 1), ("b.csv", "INVALID_BLOCK", 1),
                      ("b.csv", "INVALID_TOWN", 1), ("b.csv", "INVALID_FLAT_MODEL", 1)}
