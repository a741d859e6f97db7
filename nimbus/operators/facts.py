"""Hourly and daily facts over silver, with the load stamp of the run that builds them.

Corrected mode (the default functions) keys the hourly fact by city, date and hour
and averages the daily fact per city and date. The `*_as_written` functions reproduce
the literal as-written semantics, kept for tables built that way: hours joined to ids one off (hour 0
lost), no date in the hourly key, and a daily fact made of the rows of each date's
last load, repeated per silver row and per city-dimension variant.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.columns import date_key, in_calendar, utc_hour
from nimbus.functions.schemas import (
    DAILY_FACT_COLUMNS,
    DAILY_MEAN_NAMES,
    HOURLY_FACT_COLUMNS,
    LINEAGE,
    MEASURE_TYPES,
    MEASURES,
)
from nimbus.operators.dimensions import city_dimension_as_written, step_seconds
from nimbus.operators.latest import latest_per_key
from nimbus.operators.observations import DEFAULT_CALENDAR


@dataclass(frozen=True)
class Stamp:
    """Lineage of one load: run id, run start time and author, the same on every row."""

    run_id: str
    start: _dt.datetime
    author: str = "nimbus"

    @staticmethod
    def new(author: str = "nimbus", clock=None) -> "Stamp":
        import uuid

        now = (clock or (lambda: _dt.datetime.now(_dt.timezone.utc)))()
        if now.tzinfo is None:
            now = now.replace(tzinfo=_dt.timezone.utc)
        return Stamp(str(uuid.uuid4()), now.replace(microsecond=0), author)


def stamp_rows(df: DataFrame, stamp: Stamp) -> DataFrame:
    """Set the three lineage columns to the stamp's literals, replacing same-named columns."""
    return df.withColumns(
        {
            "load_run_id": F.lit(stamp.run_id),
            "created_on": F.lit(stamp.start).cast("timestamp"),
            "created_by": F.lit(stamp.author),
        }
    )


def calendar_rows(silver: DataFrame, calendar: tuple[str, str] = DEFAULT_CALENDAR) -> DataFrame:
    """Silver rows on a UTC day of the calendar, with date_key_id and UTC hour added."""
    start, end = calendar
    return silver.where(in_calendar(F.col("dt"), start, end)).withColumns(
        {"date_key_id": date_key(F.col("dt")), "hour": utc_hour(F.col("dt"))}
    )


def hourly_candidates(
    silver: DataFrame, calendar: tuple[str, str] = DEFAULT_CALENDAR, step: str | int | _dt.timedelta = "1 hour"
) -> DataFrame:
    """Calendar rows with their time_id, before the latest-row pick.

    The id is that of the last row, not later than the observation, of a time dimension that
    starts at midnight and has the same step. It follows from the time of day, without a join.
    """
    time_id = F.floor(F.pmod("dt", F.lit(86400)) / step_seconds(step)) + 1
    return calendar_rows(silver, calendar).withColumn("time_id", time_id.cast("int"))


_HOURLY_ORDER = ["created_on", "dt", "request_id"]


def fact_hourly(
    silver: DataFrame,
    stamp: Stamp,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
    watch=None,
    step: str | int | _dt.timedelta = "1 hour",
) -> DataFrame:
    """Latest loaded observation per (city_id, date_key_id, time_id), stamped by the load.

    `step` is that of the time dimension: 15-minute steps keep up to 96 rows a day.

    `watch(df, expr)`, when given, is applied to the calendar rows before the pick, so an
    audited load can log the range of observation times before deduplication.
    """
    candidates = hourly_candidates(silver, calendar, step)
    if watch is not None:
        candidates = watch(candidates, F.to_timestamp(F.col("date")))
    picked = latest_per_key(
        candidates,
        ["city_id", "date_key_id", "time_id"],
        _HOURLY_ORDER,
        columns=["city_id", "date_key_id", "time_id", *MEASURES, "date"],
    )
    return stamp_rows(picked, stamp).select(*HOURLY_FACT_COLUMNS)


def fact_hourly_as_written(
    silver: DataFrame, stamp: Stamp, calendar: tuple[str, str] = DEFAULT_CALENDAR
) -> DataFrame:
    """Latest loaded row per (city_id, time_id) over all dates, time_id being the UTC hour.

    Hour-0 rows find no id and drop out; a city keeps at most 23 rows.
    """
    rows = (
        calendar_rows(silver, calendar)
        .withColumn("time_id", F.col("hour").cast("int"))
        .where(F.col("time_id") >= 1)
    )
    picked = latest_per_key(
        rows,
        ["city_id", "time_id"],
        _HOURLY_ORDER,
        columns=["city_id", "time_id", "date_key_id", *MEASURES, "date"],
    )
    return stamp_rows(picked, stamp).select(*HOURLY_FACT_COLUMNS)


def _daily_means() -> list:
    return [F.avg(m).alias(DAILY_MEAN_NAMES[m]) for m in MEASURES]


def daily_means(silver: DataFrame, calendar: tuple[str, str] = DEFAULT_CALENDAR) -> DataFrame:
    """Per (date_key_id, city_id): mean of each measure (NULLs skipped) and latest load time.

    A hash aggregate with partial aggregation, so a hot city is combined map-side.
    """
    return (
        calendar_rows(silver, calendar)
        .groupBy("date_key_id", "city_id")
        .agg(*_daily_means(), F.max("created_on").alias("created_date"))
    )


def fact_daily(
    silver: DataFrame, stamp: Stamp, calendar: tuple[str, str] = DEFAULT_CALENDAR
) -> DataFrame:
    """Daily means of the ten measures per city and UTC day, with the latest load time."""
    return stamp_rows(daily_means(silver, calendar), stamp).select(*DAILY_FACT_COLUMNS)


def fact_daily_as_written(
    silver: DataFrame, stamp: Stamp, calendar: tuple[str, str] = DEFAULT_CALENDAR
) -> DataFrame:
    """The daily fact made of the rows of each date's last load only.

    For each date D with last load time L (greatest created_on among D's rows), every
    silver row of D loaded at L yields one row per city-dimension variant of its city,
    carrying that city-day's means and created_date = L. Cities absent from D's last
    load are missing; repeats stay.
    """
    rows = calendar_rows(silver, calendar)
    means = rows.groupBy("date_key_id", "city_id").agg(*_daily_means())
    last_load = rows.groupBy("date_key_id").agg(F.max("created_on").alias("created_date"))
    # One row per calendar day, so its size is bounded by the calendar parameter.
    in_last_load = rows.join(F.broadcast(last_load), "date_key_id").where(
        F.col("created_on") == F.col("created_date")
    )
    variants = city_dimension_as_written(silver).select("city_id")
    joined = (
        in_last_load.select("date_key_id", "city_id", "created_date")
        .join(variants, "city_id")
        .join(means, ["date_key_id", "city_id"])
    )
    return stamp_rows(joined, stamp).select(*DAILY_FACT_COLUMNS)


SMOOTHED_MEASURES = [m for m in MEASURES if m != "temp"]


def smooth_measures(hourly: DataFrame) -> DataFrame:
    """Replace the nine measures other than temp with their city-day mean, cast back.

    Integer columns truncate toward zero (1002.5 becomes 1002); float columns take the
    nearest float. The window is keyed by city and date, so each window holds at most
    one day of hourly rows.
    """
    w = Window.partitionBy("city_id", "date_key_id")
    return hourly.withColumns(
        {m: F.avg(m).over(w).cast(MEASURE_TYPES[m]) for m in SMOOTHED_MEASURES}
    ).select(*hourly.columns)


__all__ = [
    "LINEAGE",
    "Stamp",
    "calendar_rows",
    "daily_means",
    "fact_daily",
    "fact_daily_as_written",
    "fact_hourly",
    "fact_hourly_as_written",
    "hourly_candidates",
    "smooth_measures",
    "stamp_rows",
]
