"""Date, time and city dimensions.

Date and time rows are generated inside the plan (`spark.range`), never collected to
the driver; their size is set by the parameters alone. The city dimension is an
aggregate over silver.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.columns import is_weekend, to_date_value, weekday_number
from nimbus.operators.latest import latest_per_key

DIM_DATE_COLUMNS = [
    "date_key_id",
    "date",
    "year",
    "month",
    "day",
    "quarter",
    "day_of_week",
    "day_of_week_number",
    "is_weekend",
]
DIM_CITY_COLUMNS = ["city_id", "city_name", "lat", "lon", "country"]


def date_dimension(
    spark: SparkSession,
    start: str | _dt.date = "2023-01-01",
    end: str | _dt.date = "2024-12-31",
    *,
    as_written: bool = False,
) -> DataFrame:
    """One row per calendar day from start to end, both included.

    day_of_week_number is the ISO number (Monday 1 to Sunday 7); with `as_written` it is
    NULL on every row, as a cast of the short weekday name to INT gives. A start after
    the end raises ValueError.
    """
    d0, d1 = to_date_value(start), to_date_value(end)
    if d0 > d1:
        raise ValueError(f"date dimension start {d0} is after its end {d1}")
    days = (d1 - d0).days + 1
    date = F.date_add(F.lit(d0), F.col("id").cast("int"))
    number = F.lit(None).cast("int") if as_written else weekday_number(F.col("date"))
    return (
        spark.range(days)
        .select(date.alias("date"))
        .select(
            F.date_format("date", "yyyyMMdd").alias("date_key_id"),
            "date",
            F.year("date").alias("year"),
            F.month("date").alias("month"),
            F.dayofmonth("date").alias("day"),
            F.quarter("date").alias("quarter"),
            F.date_format("date", "EEEE").alias("day_of_week"),
            number.cast("int").alias("day_of_week_number"),
            is_weekend(F.col("date")).alias("is_weekend"),
        )
    )


_UNIT_SECONDS = {"second": 1, "minute": 60, "hour": 3600}


def _seconds_of_day(text: str) -> int:
    t = _dt.time.fromisoformat(text)
    return t.hour * 3600 + t.minute * 60 + t.second


def step_seconds(step: str | int | _dt.timedelta) -> int:
    if isinstance(step, _dt.timedelta):
        seconds = int(step.total_seconds())
    elif isinstance(step, int):
        seconds = step
    else:
        m = re.fullmatch(r"\s*(\d+)\s*(second|minute|hour)s?\s*", step.lower())
        if not m:
            raise ValueError(f"unsupported time step {step!r}")
        seconds = int(m.group(1)) * _UNIT_SECONDS[m.group(2)]
    if seconds <= 0:
        raise ValueError("time step must be positive")
    return seconds


def time_dimension(
    spark: SparkSession,
    start: str = "00:00:00",
    end: str = "23:59:59",
    step: str | int | _dt.timedelta = "1 hour",
) -> DataFrame:
    """One row per time start + k*step not later than end, numbered from 1 in time order.

    The end is included only when a step lands on it. The position in the generated
    range is the 1-based id, so no global sort is needed.
    """
    s0, s1, inc = _seconds_of_day(start), _seconds_of_day(end), step_seconds(step)
    if s0 > s1:
        raise ValueError(f"time dimension start {start} is after its end {end}")
    rows = (s1 - s0) // inc + 1
    sec = F.lit(s0) + F.col("id") * F.lit(inc)
    return spark.range(rows).select(
        (F.col("id") + 1).cast("int").alias("time_id"),
        F.format_string(
            "%02d:%02d:%02d",
            (sec / 3600).cast("int"),
            (sec % 3600 / 60).cast("int"),
            (sec % 60).cast("int"),
        ).alias("time"),
        (sec / 3600).cast("int").alias("hour"),
    )


def city_dimension(silver: DataFrame) -> DataFrame:
    """One row per non-NULL city_id with the attributes of its most recently loaded row.

    Ties on load time are broken by the greater observation time, then request id.
    Names are copied exactly.
    """
    return latest_per_key(
        silver.where(F.col("city_id").isNotNull()),
        ["city_id"],
        ["created_on", "dt", "request_id"],
        columns=DIM_CITY_COLUMNS,
    )


def city_dimension_as_written(silver: DataFrame) -> DataFrame:
    """Distinct (city_id, city_name, lat, lon, country) tuples over all silver rows.

    A renamed or moved city has several rows, which multiplies joins on city_id.
    """
    return silver.select(*DIM_CITY_COLUMNS).distinct()


def city_attribute_conflicts(silver: DataFrame) -> DataFrame:
    """City ids whose (name, position, country) varies across silver.

    variants counts distinct tuples (NULL equal to NULL), names distinct non-NULL names,
    rows the city's silver rows. Tuples are counted first (a map-side combined
    aggregate), so the per-city step only sees one row per variant.
    """
    tuples = silver.groupBy(*DIM_CITY_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return (
        tuples.groupBy("city_id")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct("city_name").alias("names"),
            F.sum("n").alias("rows"),
        )
        .where(F.col("variants") > 1)
    )
