"""Naive short-range forecast on the hourly fact, and its backtest.

`forecast` adds, per city, the k hours after its last observed hour, each carrying the
means of the city's last observed day. `forecast_as_written` keeps the literal
as-written semantics: nine measures smoothed in place and each city's five highest hour ids copied
one hour forward on the same date, flagged by text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.schemas import HOURLY_FACT_COLUMNS, LINEAGE, MEASURE_TYPES, MEASURES
from nimbus.operators.facts import smooth_measures

FORECAST_COLUMNS = [*HOURLY_FACT_COLUMNS, "is_forecast"]
FORECAST_AS_WRITTEN_COLUMNS = [*HOURLY_FACT_COLUMNS, "created_date", "Forcasted"]


def observed_rows(hourly: DataFrame) -> DataFrame:
    """Hourly rows that are not earlier forecasts (a missing or NULL flag counts as observed)."""
    if "is_forecast" in hourly.columns:
        hourly = hourly.where(~F.coalesce(F.col("is_forecast"), F.lit(False)))
    return hourly.select(*HOURLY_FACT_COLUMNS)


def forecast(hourly: DataFrame, hours: int = 5) -> DataFrame:
    """Observed hourly rows (flag false) plus `hours` forecast rows per city (flag true).

    A city's last observed hour is its greatest (date_key_id, time_id). Forecast hours
    follow it and roll over midnight (time_id 24 is followed by time_id 1 of the next
    date). Their ten measures are the means over the city's rows of the last observed
    date, cast to each column's type (integers truncate toward zero); lineage copies the
    last observed row; date is the forecast hour's start. Earlier forecast rows in the
    input are dropped first, so running on its own output changes nothing.
    """
    if hours < 0:
        raise ValueError("hours must not be negative")
    observed = observed_rows(hourly)
    last = observed.groupBy("city_id").agg(
        F.max_by(
            F.struct("date_key_id", "time_id", *LINEAGE),
            F.struct("date_key_id", "time_id"),
        ).alias("last")
    ).select("city_id", "last.*")
    means = (
        observed.join(last.select("city_id", "date_key_id"), ["city_id", "date_key_id"])
        .groupBy("city_id", "date_key_id")
        .agg(*[F.avg(m).alias(m) for m in MEASURES])
    )
    base = last.join(means, ["city_id", "date_key_id"])
    step = F.explode(F.sequence(F.lit(1), F.lit(hours))) if hours else None
    if step is None:
        return observed.withColumn("is_forecast", F.lit(False))
    ahead = base.select("*", step.alias("step"))
    hour_index = F.col("time_id") - 1 + F.col("step")
    day = F.date_add(F.to_date(F.col("date_key_id"), "yyyyMMdd"), (hour_index / 24).cast("int"))
    hour = hour_index % 24
    predicted = ahead.select(
        (hour + 1).cast("int").alias("time_id"),
        F.date_format(day, "yyyyMMdd").alias("date_key_id"),
        "city_id",
        *[F.col(m).cast(MEASURE_TYPES[m]).alias(m) for m in MEASURES],
        *LINEAGE,
        F.format_string("%s %02d:00:00", F.date_format(day, "yyyy-MM-dd"), hour).alias("date"),
        F.lit(True).alias("is_forecast"),
    )
    return observed.withColumn("is_forecast", F.lit(False)).unionByName(predicted)


def forecast_as_written(hourly_as_written: DataFrame, hours: int = 5) -> DataFrame:
    """The as-written forecast over the as-written hourly fact.

    Only rows loaded at their date's latest load time take part. Observed rows keep temp
    and get the nine other measures smoothed per city and date ('False'); each city's
    `hours` rows with the highest time_id (ties: greater date) are copied with
    time_id + 1 and the same date ('True'), so copies can collide with observed rows.
    """
    rows = hourly_as_written.select(*HOURLY_FACT_COLUMNS)
    # One row per date: a small aggregate, broadcast back instead of a window keyed by
    # date alone (which would put every city of a date into one task).
    latest = rows.groupBy("date_key_id").agg(F.max("created_on").alias("_latest"))
    rows = (
        rows.join(F.broadcast(latest), "date_key_id")
        .where(F.col("created_on") == F.col("_latest"))
        .select(*HOURLY_FACT_COLUMNS)
    )
    smoothed = smooth_measures(rows).withColumn("created_date", F.col("created_on"))
    observed = smoothed.withColumn("Forcasted", F.lit("False"))
    top = Window.partitionBy("city_id").orderBy(F.desc("time_id"), F.desc("date_key_id"))
    copies = (
        smoothed.withColumn("_rank", F.row_number().over(top))
        .where(F.col("_rank").between(1, hours))
        .withColumn("time_id", (F.col("time_id") + 1).cast("int"))
        .withColumn("Forcasted", F.lit("True"))
        .drop("_rank")
    )
    return observed.unionByName(copies).select(*FORECAST_AS_WRITTEN_COLUMNS)


def forecast_backtest(forecast_rows: DataFrame, actual_hourly: DataFrame) -> DataFrame:
    """Compare forecast rows with the hourly fact observed later, per city, date and hour."""
    keys = ["city_id", "date_key_id", "time_id"]
    predicted = forecast_rows.where(F.col("is_forecast")).select(
        *keys, F.col("temp").alias("forecast_temp")
    )
    actual = actual_hourly.select(*keys, F.col("temp").alias("actual_temp"))
    return predicted.join(actual, keys).select(
        *keys,
        "forecast_temp",
        "actual_temp",
        F.abs(F.col("forecast_temp").cast("double") - F.col("actual_temp").cast("double")).alias(
            "abs_error"
        ),
    )
