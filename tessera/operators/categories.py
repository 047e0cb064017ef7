"""Category domains derived from value frequencies.

A category value is accepted when it occurs at least ``minimum`` times across
all rows, compared in upper case. The counts are a grouped aggregate (partial
counts per task, then a shuffle of one row per value and task), never a
window, because a single popular value can hold a large share of all rows.
Rows are matched to the domain with a join on the value; adaptive execution
broadcasts the accepted values when they are small at run time and falls
back to a skew-aware sort-merge join when they are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def frequency_domain(df: DataFrame, columns: Sequence[str], minimum: int,
                     never_accept_empty: Sequence[str] = (), apart: Sequence[str] = ()) -> DataFrame:
    """``(column_name, value, row_count, accepted)`` for every non-null upper-cased value.

    Values are counted for each combination of the columns ``apart``, which come first.
    """
    # Rows with equal categories are counted together first, so that few are taken apart by column.
    together = df.groupBy(*apart, *columns).agg(F.count(F.lit(1)).alias("_rows"))
    pairs = together.select(*apart, "_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.upper(F.col(c)).alias("value"))
        for c in columns
    ])).alias("p")).select(*apart, "_rows", "p.column_name", "p.value").where(F.col("value").isNotNull())
    counts = pairs.groupBy(*apart, "column_name", "value").agg(F.sum("_rows").alias("row_count"))
    reject_empty = F.col("column_name").isin(*never_accept_empty) & (F.col("value") == "") \
        if never_accept_empty else F.lit(False)
    return counts.withColumn("accepted", (F.col("row_count") >= minimum) & ~reject_empty)


def with_acceptance(df: DataFrame, domain: DataFrame, columns: Sequence[str],
                    flag_prefix: str = "_ok_", apart: Sequence[str] = ()) -> DataFrame:
    """Append one boolean per column: is the row's upper-cased value accepted.

    Every column joins the same accepted-value table on one composite key
    (column name and value), so the joins share one reused exchange of it.
    """
    accepted = domain.where("accepted").select(
        F.concat_ws("\u0001", *apart, "column_name", "value").alias("_key"))
    out = df
    for c in columns:
        side = accepted.select(F.col("_key").alias(f"_k_{c}"), F.lit(True).alias(flag_prefix + c))
        probe = F.concat_ws("\u0001", *[out[a] for a in apart], F.lit(c), F.upper(out[c]))
        out = out.join(side, probe == side[f"_k_{c}"], "left").drop(f"_k_{c}")
    return out


def acceptance_flag(c: str, flag_prefix: str = "_ok_") -> Column:
    return F.col(flag_prefix + c)
