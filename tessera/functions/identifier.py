"""The nine-character resale identifier and its hash.

``S`` + three block digits + two leading digits of the rounded group mean
price + two-digit sale month + first letter of the town. The identifier is
not unique, and the SHA-256 hash of it is unsalted, so the hash is a stable
join key, not anonymisation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_even_round(c: Column) -> Column:
    """Round to a whole number with exact halves to the even neighbour, as a long."""
    return F.bround(c, 0).try_cast("bigint")


def block_digits(block: Column) -> Column:
    """The ASCII digits of the block in order, first three, left-padded with zeros."""
    return F.lpad(F.regexp_replace(block, "[^0-9]", ""), 3, "0")


def leading_two_digits(whole: Column) -> Column:
    """A whole number in plain decimal, zero-padded to two characters, first two kept."""
    return F.lpad(whole.cast("string"), 2, "0")


def resale_identifier(block: Column, rounded_mean: Column, month_date: Column,
                      town: Column) -> Column:
    """``S`` + block digits + mean digits + month + town initial."""
    return F.concat(
        F.lit("S"),
        block_digits(block),
        leading_two_digits(rounded_mean),
        F.date_format(month_date, "MM"),
        F.substring(town, 1, 1),
    )


def sha256_hex(c: Column) -> Column:
    """SHA-256 of the UTF-8 text as 64 lower-case hex characters."""
    return F.sha2(c, 256)
