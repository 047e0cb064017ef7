"""Validation rules and the valid/failed split.

A rule is a ``(code, Column)`` pair whose column is true when a row breaks
the rule. Every rule sees every row; a failed row carries all its codes,
joined by ``|`` in rule order, so one pass explains every problem at once.
Users add their own rules by appending pairs.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import lenient_number

Rule = tuple[str, Column]

REASON_SEPARATOR = "|"


def failure_reason(rules: Sequence[Rule]) -> Column:
    """All codes of the rules a row breaks, in rule order; empty when none."""
    return F.concat_ws(REASON_SEPARATOR,
                       *[F.when(F.coalesce(p, F.lit(False)), F.lit(code)) for code, p in rules])


def tag_failures(df: DataFrame, rules: Sequence[Rule],
                 reason: str = "failure_reason") -> DataFrame:
    """Append the failure-reason column."""
    return df.withColumn(reason, failure_reason(rules))


def split_valid(tagged: DataFrame, reason: str = "failure_reason") -> tuple[DataFrame, DataFrame]:
    """``(valid, failed)``: disjoint, together the input; valid rows drop the reason."""
    valid = tagged.where(F.col(reason) == "").drop(reason)
    failed = tagged.where(F.col(reason) != "")
    return valid, failed


# ---- rule predicates (true = the row fails) --------------------------------

def missing_or_unparsed(c: Column) -> Column:
    return c.isNull()


def outside_period(d: Column, start: dt.date, end: dt.date) -> Column:
    """Present and outside ``[start, end]``."""
    return d.isNotNull() & ~d.between(F.lit(start), F.lit(end))


STOREY_RANGE = r"^[0-9]{2} TO [0-9]{2}\z"


def storey_range_malformed(c: Column) -> Column:
    """Not exactly two ASCII digits, `` TO ``, two ASCII digits."""
    return ~F.coalesce(c.rlike(STOREY_RANGE), F.lit(False))


def storey_range_reversed(c: Column) -> Column:
    """The first two and last two characters both read as numbers, first > last."""
    first, last = F.left(c, F.lit(2)), F.right(c, F.lit(2))
    # two digits each sort like the numbers they write
    return F.coalesce(F.when(c.rlike(STOREY_RANGE), first > last)
                      .otherwise(lenient_number(first) > lenient_number(last)), F.lit(False))


def lacks_digit(c: Column) -> Column:
    """Null, or no ASCII digit."""
    return ~F.coalesce(c.rlike("[0-9]"), F.lit(False))


def null_or_empty(c: Column) -> Column:
    return F.coalesce(c == "", F.lit(True))


def not_positive(c: Column) -> Column:
    """Null or <= 0."""
    return ~F.coalesce(c > 0, F.lit(False))


def year_out_of_range(c: Column, latest_year: int) -> Column:
    """Null, <= 0, or after ``latest_year``."""
    return ~F.coalesce(c.between(1, latest_year), F.lit(False))


def not_accepted(accepted_flag: Column) -> Column:
    """The value's category is not in the accepted domain (null flag counts as not)."""
    return ~F.coalesce(accepted_flag, F.lit(False))
