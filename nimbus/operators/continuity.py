"""Is the record of each city whole? Freshness at every load, complete hourly series, fact history.

As in `series`, no window is keyed by a city alone: cities are split into chunks of a day, linked
through one row per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.columns import lag_seconds, usable
from nimbus.functions.schemas import MEASURES
from nimbus.operators import facts, responses
from nimbus.operators.latest import latest_per_key
from nimbus.operators.observations import DEFAULT_CALENDAR
from nimbus.operators.series import with_previous

HOUR_KEYS = ["city_id", "date_key_id", "time_id"]


def load_freshness(landed: DataFrame, max_age: int = 21600) -> DataFrame:
    """Age of a city's latest usable observation at each of its loads, and whether it is silent.

    One row per (load_run_id, created_on, city_key), failed requests included. latest_dt is the
    greatest observation time among the city's responses loaded so far; times after the response
    arrived are ignored, so that a wrong future time cannot hide a silent city. `silent` is true when
    the age exceeds `max_age` seconds or there is no observation yet.
    """
    known = responses.with_document(landed)
    dt, arrived = F.col("_doc.dt"), F.unix_micros("fetched_at")
    past = usable(F.col("http_status"), F.col("_doc")) & (dt <= F.floor(arrived / 1_000_000))
    loads = (
        known.withColumn("dt", F.when(past, dt))
        .groupBy("load_run_id", "created_on", "city_key")
        .agg(F.max("dt").alias("dt"))
        .withColumn("day", F.to_date("created_on"))
    )
    earlier = Window.partitionBy("city_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = loads.groupBy("city_key", "day").agg(F.max("dt").alias("of_day"))
    before = days.select("city_key", "day", F.max("of_day").over(earlier).alias("before"))
    # A range frame: loads that started at the same time see each other's responses.
    so_far = (
        Window.partitionBy("city_key", "day")
        .orderBy("created_on")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    latest = F.greatest(F.max("dt").over(so_far), "before")
    joined = loads.alias("l").join(before.alias("b"), F.expr("l.city_key = b.city_key and l.day = b.day"))
    age = lag_seconds(F.col("created_on"), F.col("latest_dt"))
    return (
        joined.select("load_run_id", "created_on", "l.city_key", "l.day", "dt", "before")
        .withColumn("latest_dt", latest)
        .select(
            "load_run_id",
            "created_on",
            "city_key",
            "latest_dt",
            age.alias("age_s"),
            F.coalesce(age > max_age, F.lit(True)).alias("silent"),
        )
    )


def complete_hourly_series(hourly: DataFrame, max_gap: int = 6) -> DataFrame:
    """Every hour from a city's first temperature to its last: observed, interpolated or missing.

    Runs of at most `max_gap` hours without a temperature are filled on the straight line between
    their neighbours; longer ones stay NULL. Each point generates the hours of the gap before it, so
    no calendar is joined.
    """
    start = F.unix_seconds(F.to_timestamp("date_key_id", "yyyyMMdd")) / 3600
    points = hourly.where(F.col("temp").isNotNull()).select(
        "city_id",
        "date_key_id",
        (start + F.col("time_id") - 1).cast("long").alias("at"),
        F.col("temp").cast("double").alias("temp"),
    )
    linked = with_previous(points, "city_id", ["at"], "date_key_id", ["temp"])
    first = F.coalesce(F.col("prev_at") + 1, F.col("at"))
    spread = linked.withColumn("hour", F.explode(F.sequence(first, F.col("at"))))
    steps = F.col("at") - F.col("prev_at")
    on_line = F.col("prev_temp") + (F.col("temp") - F.col("prev_temp")) * (F.col("hour") - F.col("prev_at")) / steps
    observed, short = F.col("hour") == F.col("at"), steps - 1 <= max_gap
    return spread.select(
        "city_id",
        F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        F.when(observed, F.col("temp")).when(short, on_line).alias("temp"),
        F.when(observed, "observed").when(short, "interpolated").otherwise("missing").alias("source"),
    )


def hourly_fact_history(silver: DataFrame, calendar: tuple[str, str] = DEFAULT_CALENDAR) -> DataFrame:
    """All versions of the hourly fact with the load times between which each was current.

    For any time T, the rows with valid_from <= T and valid_to NULL or later are the hourly fact of
    everything loaded up to T. A load's best row per hour replaces the one before it, also when its
    measures are the same.
    """
    versions = latest_per_key(
        facts.hourly_candidates(silver, calendar),
        [*HOUR_KEYS, "created_on"],
        ["dt", "request_id"],
        columns=[*HOUR_KEYS, "created_on", "request_id", *MEASURES, "date"],
    )
    by_load = Window.partitionBy(*HOUR_KEYS).orderBy("created_on")
    return versions.select(
        *HOUR_KEYS,
        F.col("created_on").alias("valid_from"),
        F.lead("created_on").over(by_load).alias("valid_to"),
        "request_id",
        *MEASURES,
        "date",
    )
