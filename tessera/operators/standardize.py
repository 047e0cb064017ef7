"""Standardising projections: white space, case, months and lenient numbers.

Narrow projections only: no shuffle, no Python, and no exception on bad text.
Each intermediate value (collapsed text, parsed number) is a column of its
own projection, so Catalyst evaluates it once per row instead of inlining it
into every conditional branch that reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import NUMBER_PATTERN, collapse_whitespace, month_start

_INF = float("inf")


def standardize(df: DataFrame, *, text: Sequence[str] = (), upper: Sequence[str] = (),
                decimal: Sequence[str] = (), whole: Sequence[str] = (),
                month: str | None = None, month_date: str = "month_date") -> DataFrame:
    """Standardise columns in place and append the parsed month.

    ``text`` columns get white-space runs collapsed to one space and trimmed
    (null stays null, blank becomes empty); ``upper`` columns (a subset of
    ``text``) are then upper-cased. ``decimal`` columns become doubles and
    ``whole`` columns longs, null when the trimmed text is not a finite
    number written plainly or in scientific notation (or is not whole).
    ``month`` is parsed from its standardised text into ``month_date``, the
    first day of the month, null when malformed; the text column is kept.
    Other columns pass through in their order.
    """
    numeric = list(decimal) + list(whole)
    cols = df.columns
    # 1. collapsed text for text and numeric columns
    step1 = df.select(*[
        (F.upper(collapse_whitespace(F.col(c))) if c in upper else collapse_whitespace(F.col(c)))
        .alias(c) if c in text else F.col(c)
        for c in cols
    ], *[collapse_whitespace(F.col(c)).alias(f"_t_{c}") for c in numeric])
    # 2. the number written, when the text is a plain or scientific number
    step2 = step1.select(*cols, *[
        F.when(F.col(f"_t_{c}").rlike(NUMBER_PATTERN), F.col(f"_t_{c}").try_cast("double"))
        .alias(f"_v_{c}") for c in numeric])
    # 3. finite (and whole) values only
    out = []
    for c in cols:
        if c in numeric:
            v = F.col(f"_v_{c}")
            finite = ~F.isnan(v) & (F.abs(v) < F.lit(_INF))
            if c in whole:
                out.append(F.when(finite & ((v % F.lit(1.0)) == F.lit(0.0)), v.try_cast("bigint"))
                           .alias(c))
            else:
                out.append(F.when(finite, v).alias(c))
        else:
            out.append(F.col(c))
    result = step2.select(*out)
    if month is not None:
        result = result.withColumn(month_date, month_start(F.col(month)))
    return result
