"""Interquartile-range outlier fences within peer groups.

A value is an outlier when it lies strictly outside
``[Q1 - k * IQR, Q3 + k * IQR]`` of its group. Flagging removes no rows.
The fence table has one row per group and is joined back on the group key;
adaptive execution broadcasts it when small and splits skewed partitions
of a sort-merge join when not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quantiles import exact_quantiles


def peer_fences(df: DataFrame, group_cols: Sequence[str], value_col: str, k: float,
                count_col: str = "row_count") -> DataFrame:
    """Per group: count, exact q1 and q3, iqr and the two fences."""
    q = exact_quantiles(df, group_cols, value_col, {"q1": 0.25, "q3": 0.75}, count_col)
    iqr = F.col("q3") - F.col("q1")
    return q.select(*group_cols, count_col, "q1", "q3", iqr.alias("iqr"),
                    (F.col("q1") - F.lit(float(k)) * iqr).alias("lower_fence"),
                    (F.col("q3") + F.lit(float(k)) * iqr).alias("upper_fence"))


def flag_outside(df: DataFrame, fences: DataFrame, group_cols: Sequence[str], value_col: str,
                 flag: str, reason: str, reason_code: str,
                 keep_fences: bool = False) -> DataFrame:
    """Append ``flag`` (never null) and ``reason`` (code when flagged, else null)."""
    f = fences.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols],
                      F.col("lower_fence").alias("_lo"), F.col("upper_fence").alias("_hi"))
    cond = None
    for g in group_cols:
        term = df[g].eqNullSafe(f[f"_g_{g}"])
        cond = term if cond is None else cond & term
    joined = df.join(f, cond, "left")
    v = F.col(value_col)
    outside = F.coalesce((v < F.col("_lo")) | (v > F.col("_hi")), F.lit(False))
    out = joined.withColumn(flag, outside) \
        .withColumn(reason, F.when(outside, F.lit(reason_code)))
    drop = [f"_g_{g}" for g in group_cols]
    if not keep_fences:
        drop += ["_lo", "_hi"]
    return out.drop(*drop)
