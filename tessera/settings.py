"""Named run settings of the resale quality job."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclasses.dataclass(frozen=True)
class RunSettings:
    """Parameters of one run.

    ``start_month`` and ``end_month`` bound the sale period (inclusive,
    ``YYYY-MM``); ``minimum_category_frequency`` is the fewest occurrences for
    a town, flat type or model to be accepted; ``anomaly_iqr_multiplier`` is
    k in the fences Q1 - k*IQR and Q3 + k*IQR; ``as_of_date`` is the date the
    remaining lease is computed at.
    """

    config_id: str = "default"
    start_month: str = "2012-01"
    end_month: str = "2016-12"
    lease_years: int = 99
    minimum_category_frequency: int = 2
    anomaly_iqr_multiplier: float = 1.5
    as_of_date: dt.date = dt.date(2026, 7, 18)

    @property
    def start_date(self) -> dt.date:
        y, m = self.start_month.split("-")
        return dt.date(int(y), int(m), 1)

    @property
    def end_date(self) -> dt.date:
        y, m = self.end_month.split("-")
        return dt.date(int(y), int(m), 1)

    def as_dict(self) -> dict:
        return dataclasses.asdict(self)


def settings_from_table(run_settings: DataFrame, config_id: str = "default") -> RunSettings:
    """Read one named row of a run-settings table (a single small row)."""
    rows = run_settings.where(F.col("config_id") == config_id).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"run setting {config_id!r} not found exactly once")
    return settings_from_row(rows[0].asDict())


def settings_from_row(row: dict) -> RunSettings:
    as_of = row["as_of_date"]
    if isinstance(as_of, dt.datetime):
        as_of = as_of.date()
    elif isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return RunSettings(
        config_id=row["config_id"],
        start_month=row["start_month"],
        end_month=row["end_month"],
        lease_years=int(row["lease_years"]),
        minimum_category_frequency=int(row["minimum_category_frequency"]),
        anomaly_iqr_multiplier=float(row["anomaly_iqr_multiplier"]),
        as_of_date=as_of,
    )


def all_settings(run_settings: DataFrame) -> list[RunSettings]:
    """Every named setting, ordered by name. The table is a handful of rows."""
    return [settings_from_row(r.asDict()) for r in run_settings.orderBy("config_id").collect()]
