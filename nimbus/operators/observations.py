"""Silver observations deduplicated by city and observation time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.columns import in_calendar
from nimbus.functions.schemas import SILVER_COLUMNS
from nimbus.operators.latest import latest_per_key

# Default calendar of the date dimension, both ends included.
DEFAULT_CALENDAR = ("2023-01-01", "2024-12-31")


def dedupe_observations(silver: DataFrame) -> DataFrame:
    """One silver row per (city_id, dt): the latest loaded copy, then the greatest request_id.

    Extra columns of the input (beyond the silver ones) are carried along from the
    picked row.
    """
    extra = [c for c in silver.columns if c not in SILVER_COLUMNS]
    return latest_per_key(
        silver, ["city_id", "dt"], ["created_on", "request_id"], columns=[*SILVER_COLUMNS, *extra]
    )


def observations(silver: DataFrame, calendar: tuple[str, str] = DEFAULT_CALENDAR) -> DataFrame:
    """Deduplicated observations whose dt falls on a UTC day of the calendar.

    The calendar filter runs before the deduplication; both keep the same rows because
    dt is part of the deduplication key, and filtering first shrinks the shuffle.
    """
    start, end = calendar
    return dedupe_observations(silver.where(in_calendar(F.col("dt"), start, end)))
