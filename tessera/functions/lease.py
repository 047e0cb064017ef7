"""Remaining-lease arithmetic on lease start years.

A lease is taken to start on 1 January of its commencement year and to run
for ``lease_years``. The remaining term at an as-of date counts whole months
to expiry, with the as-of month counted as begun; the day is ignored:

    t = max(0, (start + lease_years - as_of.year) * 12 + 1 - as_of.month)

so 1985 with a 99-year lease as of 2026-07-18 leaves 57 years 06 months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def remaining_months(start_year: Column, lease_years: Column | int, as_of_year: Column | int,
                     as_of_month: Column | int) -> Column:
    """Whole months left on the lease, never negative; null when the start is null."""
    ly = F.lit(lease_years) if isinstance(lease_years, int) else lease_years
    ay = F.lit(as_of_year) if isinstance(as_of_year, int) else as_of_year
    am = F.lit(as_of_month) if isinstance(as_of_month, int) else as_of_month
    t = (start_year + ly.cast("bigint") - ay.cast("bigint")) * 12 + 1 - am.cast("bigint")
    return F.when(start_year.isNotNull(), F.greatest(t, F.lit(0).cast("bigint")))


def lease_label(years: Column, months: Column) -> Column:
    """``57 years 06 months``; null when either part is null."""
    return F.when(years.isNotNull() & months.isNotNull(),
                  F.format_string("%d years %02d months", years, months))


def remaining_lease_columns(start_year: Column | str, lease_years: int,
                            as_of: dt.date) -> dict[str, Column]:
    """The four derived lease columns for one run setting, keyed by output name."""
    s = F.col(start_year) if isinstance(start_year, str) else start_year
    t = remaining_months(s, lease_years, as_of.year, as_of.month)
    years = F.floor(t / 12).cast("bigint")
    months = (t % 12).cast("bigint")
    return {
        "remaining_lease_years": years,
        "remaining_lease_months": months,
        "remaining_lease_recomputed": lease_label(years, months),
        "remaining_lease_as_of_date": F.when(s.isNotNull(), F.lit(as_of.isoformat())),
    }
