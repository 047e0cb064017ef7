"""Column functions: lease terms, identifiers, white space, months and numbers."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tessera.functions import identifier as I
from tessera.functions import text as T
from tessera.functions.lease import remaining_lease_columns


@pytest.mark.parametrize("start, as_of, label, years, months", [
    (1985, dt.date(2026, 7, 17), "57 years 06 months", 57, 6),
    (1985, dt.date(2026, 7, 18), "57 years 06 months", 57, 6),
    (1985, dt.date(2026, 1, 31), "58 years 00 months", 58, 0),
    (1928, dt.date(2026, 12, 31), "0 years 01 months", 0, 1),
    (1900, dt.date(2026, 7, 18), "0 years 00 months", 0, 0),
])
def test_remaining_lease(spark, start, as_of, label, years, months):
    df = spark.createDataFrame([(start,)], "s bigint")
    cols = remaining_lease_columns("s", 99, as_of)
    row = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert row.remaining_lease_recomputed == label
    assert (row.remaining_lease_years, row.remaining_lease_months) == (years, months)
    assert row.remaining_lease_as_of_date == as_of.isoformat()


def test_remaining_lease_null_start(spark):
    df = spark.createDataFrame([(None,)], "s bigint")
    cols = remaining_lease_columns("s", 99, dt.date(2026, 7, 18))
    row = df.select(*[v.alias(k) for k, v in cols.items()]).first()
    assert all(v is None for v in row)


@pytest.mark.parametrize("block, mean, month, expected", [
    ("214", 512000.0, "2014-09-01", "S2145109N"),
    ("12A", 456789.0, "2016-07-01", "S0124507N"),
    ("1234", 1050000.0, "2016-12-01", "S1231012N"),
    ("A1B2", 449999.5, "2016-01-01", "S0124501N"),
    ("7", 8.5, "2016-01-01", "S0070801N"),
])
def test_identifier(spark, block, mean, month, expected):
    df = spark.createDataFrame([(block, mean, dt.date.fromisoformat(month), "NORTH VALE")],
                               "block string, mean double, m date, town string")
    ident = I.resale_identifier(F.col("block"), I.half_even_round(F.col("mean")), F.col("m"),
                                F.col("town"))
    row = df.select(ident.alias("id"), I.sha256_hex(ident).alias("h")).first()
    assert row.id == expected
    assert row.h == hashlib.sha256(expected.encode()).hexdigest()


def test_known_hash(spark):
    df = spark.createDataFrame([("S0124507T",)], "id string")
    assert df.select(I.sha256_hex(F.col("id"))).first()[0] == (
        "d855afcf31e0b67cb670244fb22d0eb89317effd7c5adb5b261d3a8e0083d10f")


def test_half_even(spark):
    df = spark.createDataFrame([(8.5,), (2.5,), (449999.5,), (3.5,)], "x double")
    got = [r[0] for r in df.select(I.half_even_round(F.col("x"))).collect()]
    assert got == [8, 2, 450000, 4]


def test_collapse_whitespace_unicode(spark):
    # made-up values with tab, no-break, ideographic and separator spaces
    values = [" a  b ", "　x\ty ", "", "   ", None, "\x1cq\x1fr"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.collapse_whitespace(F.col("v"))).collect()]
    assert got == ["a b", "x y", "", "", None, "q r"]


@pytest.mark.parametrize("text, expected", [
    ("2016-1", dt.date(2016, 1, 1)), ("2016-01", dt.date(2016, 1, 1)), ("2016-12", dt.date(2016, 12, 1)),
    ("2016/01", None), ("2016-13", None), ("2016-01-15", None), ("2016-001", None),
    (" 2016-01", None), ("2016-01\n", None), ("", None), (None, None), ("16-01", None),
])
def test_month_start(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(T.month_start(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("88.0", 88.0), ("446000.0", 446000.0), ("5.12e5", 512000.0), (" 90 ", 90.0), ("-1", -1.0),
    (".5", 0.5), ("1,000", None), ("12d", None), ("NaN", None), ("inf", None), ("N/A", None),
    ("450000 SGD", None), ("9O", None), ("1e999", None), ("1_000", None), (None, None),
])
def test_lenient_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(T.lenient_number(F.col("v"))).first()[0] == expected


@pytest.mark.parametrize("text, expected", [
    ("1985", 1985), ("1985.0", 1985), ("1985.5", None), ("nineteen", None), ("0", 0), ("1e30", None),
])
def test_whole_number(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(T.whole_number(F.col("v"))).first()[0] == expected
