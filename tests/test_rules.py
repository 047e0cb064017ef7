"""Validation rules: one changed row beside two unchanged base rows."""

from __future__ import annotations

import pytest
from conftest import staged_rows

from tessera.plans.resale import ResaleRun


def reason_of(spark, change: dict, extra: list[dict] | None = None) -> str | None:
    rows = [{}, {"block": "20"}, {**change, "source_path": "in/z.csv"}] + [
        {**e, "source_path": "in/extra.csv"} for e in (extra or [])]
    run = ResaleRun.from_staging(staged_rows(spark, rows))
    failed = {r.source_path: r.failure_reason
              for r in run.validation_failures.select("source_path", "failure_reason").collect()}
    assert "in/a.csv" not in failed
    return failed.get("in/z.csv")


@pytest.mark.parametrize("change, expected", [
    ({}, None),
    ({"month": "2016-1"}, None),
    ({"month": " 2016-01 "}, None),
    ({"month": "2016/01"}, "INVALID_MONTH_FORMAT"),
    ({"month": "2016-13"}, "INVALID_MONTH_FORMAT"),
    ({"month": "2016-01-15"}, "INVALID_MONTH_FORMAT"),
    ({"month": None}, "INVALID_MONTH_FORMAT"),
    ({"month": " 2011-05"}, "MONTH_OUT_OF_SCOPE"),
    ({"town": "  north  vale "}, None),
    ({"town": "NOWHERE"}, "INVALID_TOWN"),
    ({"flat_type": None}, "INVALID_FLAT_TYPE"),
    ({"flat_model": "2-room"}, "INVALID_FLAT_MODEL"),
    ({"flat_model": "TYPE B"}, None),
    ({"storey_range": "7 TO 9"}, "INVALID_STOREY_RANGE"),
    ({"storey_range": "09 TO 07"}, "INVALID_STOREY_ORDER"),
    ({"storey_range": "12-10"}, "INVALID_STOREY_RANGE|INVALID_STOREY_ORDER"),
    ({"block": "ABC"}, "INVALID_BLOCK"),
    ({"street_name": "   "}, "MISSING_STREET_NAME"),
    ({"floor_area_sqm": "0"}, "INVALID_FLOOR_AREA"),
    ({"floor_area_sqm": "inf"}, "INVALID_FLOOR_AREA"),
    ({"lease_commence_date": "2027"}, "INVALID_LEASE_COMMENCE_YEAR"),
    ({"lease_commence_date": "0"}, "INVALID_LEASE_COMMENCE_YEAR"),
    ({"lease_commence_date": "1994.5"}, "INVALID_LEASE_COMMENCE_YEAR"),
    ({"lease_commence_date": "2026"}, None),
    ({"resale_price": "-1"}, "INVALID_RESALE_PRICE"),
    ({"resale_price": "1,000"}, "INVALID_RESALE_PRICE"),
    ({"resale_price": "12d"}, "INVALID_RESALE_PRICE"),
    ({"resale_price": "NaN"}, "INVALID_RESALE_PRICE"),
])
def test_rule_codes(spark, change, expected):
    assert reason_of(spark, change) == expected


def test_rare_town_valid_when_repeated(spark):
    assert reason_of(spark, {"town": "NOWHERE"}, [{"town": "nowhere", "block": "30"}]) is None


def test_blank_town_never_accepted(spark):
    got = reason_of(spark, {"town": ""}, [{"town": " ", "block": "30"}])
    assert got == "INVALID_TOWN"


def test_many_codes_in_rule_order(spark):
    got = reason_of(spark, {"month": "x", "block": "ABC", "resale_price": "abc"})
    assert got == "INVALID_MONTH_FORMAT|INVALID_BLOCK|INVALID_RESALE_PRICE"


def test_split_is_disjoint_and_complete(spark):
    rows = [{}, {"block": "20"}, {"block": "ABC"}, {"month": "bad"}, {"resale_price": "1"}]
    run = ResaleRun.from_staging(staged_rows(spark, rows))
    valid = {r.source_row_number for r in run.valid_with_lease.collect()}
    failed = {r.source_row_number for r in run.validation_failures.collect()}
    assert not valid & failed
    assert valid | failed == {2, 3, 4, 5, 6}
