"""Exact and approximate group quantiles.

Exact quantiles use linear interpolation between the sorted values at 0-based
position ``p * (n - 1)``. Instead of gathering each group's values into one
aggregate buffer (which a group holding a third of all rows would not survive),
a sketch per group brackets every wanted rank. The rows below a bracket are only
counted, and the few distinct values inside it are counted one by one, so
neither a global sort nor row numbers are needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10000      # a sketched value is off by at most n / accuracy ranks
BRACKET = 3 / SKETCH_ACCURACY
SMALL_GROUP = 100            # groups of fewer values are bracketed whole
SMALL_BRACKET = 3 / SMALL_GROUP


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    probs: Mapping[str, float], count_col: str = "row_count") -> DataFrame:
    """One row per group: ``count_col`` (non-null values) and one column per quantile.

    The job fails if a rank lies outside its bracket, rather than return a
    value next to it.
    """
    groups = list(group_cols)
    keys = F.struct(*groups)
    values = df.select(keys.alias("_g"), F.col(value_col).alias("_v")).where(F.col("_v").isNotNull())
    sides = [min(max(p + side, 0.0), 1.0) for p in probs.values()
             for side in (-BRACKET, BRACKET, -SMALL_BRACKET, SMALL_BRACKET)]
    stats = values.groupBy("_g").agg(
        F.count("_v").alias("_n"), F.min("_v").alias("_min"), F.max("_v").alias("_max"),
        F.percentile_approx("_v", sides, SKETCH_ACCURACY).alias("_s"))
    # A bracket reaches three ranks to either side at least, and a sketch is off by one in groups
    # of up to SKETCH_ACCURACY values.
    few, some = F.col("_n") < SMALL_GROUP, F.col("_n") <= SKETCH_ACCURACY
    brackets = stats.select(F.col("_g").alias("_k"), "_n", F.array(*[F.struct(
        F.lit(i).alias("i"), (F.lit(float(p)) * (F.col("_n") - 1)).alias("at"),
        F.when(few, F.col("_min")).when(some, F.col("_s")[4 * i + 2]).otherwise(F.col("_s")[4 * i]).alias("low"),
        F.when(few, F.col("_max")).when(some, F.col("_s")[4 * i + 3]).otherwise(F.col("_s")[4 * i + 1]).alias("high"),
    ) for i, p in enumerate(probs.values())]).alias("_b"))
    # Values of a bracket keep themselves, those below it are counted as one.
    placed = (values.join(brackets, F.col("_g").eqNullSafe(F.col("_k")))
              .select("_g", "_n", "_v", F.explode("_b").alias("_b")).where("_v <= _b.high")
              .groupBy("_g", "_n", "_b", F.when(F.col("_v") >= F.col("_b.low"), F.col("_v")).alias("_v"))
              .agg(F.count(F.lit(1)).alias("_c")))
    upto = F.sum("_c").over(Window.partitionBy("_g", "_b.i").orderBy(F.col("_v").asc_nulls_first()))
    ranked = placed.withColumn("_end", upto).where(F.col("_v").isNotNull())

    def at_rank(rank):
        return F.max(F.when((rank >= F.col("_end") - F.col("_c")) & (rank < F.col("_end")), F.col("_v")))

    at = F.col("_b.at")
    found = ranked.groupBy("_g", "_n", F.col("_b.i").alias("_i"), at.alias("_at")).agg(
        at_rank(F.floor(at)).alias("_lo"), at_rank(F.ceil(at)).alias("_hi"))
    checked = F.when(F.col("_lo").isNull() | F.col("_hi").isNull(),
                     F.raise_error(F.lit("a quantile's rank lies outside its bracket")).cast("double")) \
        .otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_at") - F.floor("_at")))
    result = found.withColumn("_q", checked).groupBy("_g").agg(
        F.max("_n").cast("bigint").alias(count_col),
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(name) for i, name in enumerate(probs)])
    return result.select(*[F.col("_g")[g].alias(g) for g in groups], count_col, *probs)


def approx_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                     probs: Mapping[str, float], count_col: str = "row_count",
                     accuracy: int = 10000) -> DataFrame:
    """Quantile sketches per group (bounded memory, mergeable partial aggregates).

    Each returned value is a member of the group whose rank is within
    ``n / accuracy`` of the wanted rank.
    """
    names = list(probs)
    sketch = F.percentile_approx(F.col(value_col), [float(probs[n]) for n in names], accuracy)
    agg = df.groupBy(*group_cols).agg(F.count(F.col(value_col)).alias(count_col),
                                      sketch.alias("_q"))
    return agg.select(*group_cols, count_col,
                      *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
