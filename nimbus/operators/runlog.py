"""The append-only run log: fold to one row per load, and reconcile it with landed data.

Parquet tables cannot be updated in place, so a load writes a start event and later a
completion (or failure) event; the current state of a load is its latest event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.columns import epoch_ts, seconds_between
from nimbus.operators.latest import latest_per_key
from nimbus.operators.responses import usable_facts

FOLDED_LOG_COLUMNS = [
    "id",
    "load_type",
    "table_name",
    "process_start_time",
    "process_end_time",
    "status",
    "comments",
    "start_date_time",
    "end_date_time",
    "created_on",
    "created_by",
    "duration_s",
]


def run_log_fold(log: DataFrame) -> DataFrame:
    """One row per load id, every column from its latest event by logged_at.

    Among events logged at the same instant, a COMPLETED or FAILED event wins over
    EXTRACTING; the remaining columns break any further tie deterministically. duration_s
    is end minus start in seconds, NULL while the end is NULL.
    """
    terminal = F.when(F.col("status").isin("COMPLETED", "FAILED"), 1).otherwise(0)
    ordered = log.withColumn("_terminal", terminal)
    folded = latest_per_key(
        ordered,
        ["id"],
        [
            "logged_at",
            "_terminal",
            "status",
            "process_end_time",
            "end_date_time",
            "start_date_time",
            "comments",
        ],
        columns=FOLDED_LOG_COLUMNS[:-1],
    )
    return folded.withColumn(
        "duration_s", seconds_between(F.col("process_end_time"), F.col("process_start_time"))
    )


def stuck_loads(folded_log: DataFrame) -> DataFrame:
    """Loads whose latest event is still the start: never completed nor failed."""
    return folded_log.where(F.col("status") == "EXTRACTING").select(
        "id", "load_type", "table_name", "process_start_time", "created_by"
    )


def load_durations(folded_log: DataFrame) -> DataFrame:
    """Per load type and target table: completed loads, their mean and longest duration,
    and failed loads."""
    completed = F.col("status") == "COMPLETED"
    return folded_log.groupBy("load_type", "table_name").agg(
        F.count(F.when(completed, 1)).alias("loads"),
        F.avg(F.when(completed, F.col("duration_s"))).alias("avg_duration_s"),
        F.max(F.when(completed, F.col("duration_s"))).alias("max_duration_s"),
        F.count(F.when(F.col("status") == "FAILED", 1)).alias("failed"),
    )


def load_range(responses: DataFrame) -> DataFrame:
    """Event-time range and usable request count of every landed load.

    Loads without usable rows keep NULL times and a count of 0.
    """
    loads = responses.select("load_run_id").distinct()
    usable = (
        usable_facts(responses, "load_run_id", "dt")
        .groupBy("load_run_id")
        .agg(
            epoch_ts(F.min("dt")).alias("start_date_time"),
            epoch_ts(F.max("dt")).alias("end_date_time"),
            F.count(F.lit(1)).alias("usable_rows"),
        )
    )
    return loads.join(usable, "load_run_id", "left").select(
        "load_run_id",
        "start_date_time",
        "end_date_time",
        F.coalesce(F.col("usable_rows"), F.lit(0)).cast("bigint").alias("usable_rows"),
    )


def lineage_orphans(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Raw loads found only in the data, and completed raw loads found only in the log."""
    data_loads = responses.select("load_run_id").distinct()
    raw_events = log.where(F.col("load_type") == "RAW")
    logged = raw_events.select(F.col("id").alias("load_run_id")).distinct()
    completed = (
        raw_events.where(F.col("status") == "COMPLETED")
        .select(F.col("id").alias("load_run_id"))
        .distinct()
    )
    data_only = data_loads.join(logged, "load_run_id", "left_anti").withColumn(
        "side", F.lit("data_only")
    )
    log_only = completed.join(data_loads, "load_run_id", "left_anti").withColumn(
        "side", F.lit("log_only")
    )
    return data_only.unionByName(log_only)


def load_reconciliation(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Per landed load: rows, requests, usable and quarantined requests, the logged status,
    and whether a completed load's logged range equals the range of its usable rows."""
    counts = responses.groupBy("load_run_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("request_id").alias("requests")
    )
    ranges = load_range(responses)
    folded = run_log_fold(log).select(
        F.col("id").alias("load_run_id"),
        F.col("status").alias("logged_status"),
        F.col("start_date_time").alias("logged_start"),
        F.col("end_date_time").alias("logged_end"),
    )
    joined = counts.join(ranges, "load_run_id", "left").join(folded, "load_run_id", "left")
    matches = F.col("logged_start").eqNullSafe(F.col("start_date_time")) & F.col(
        "logged_end"
    ).eqNullSafe(F.col("end_date_time"))
    return joined.select(
        "load_run_id",
        "rows",
        "requests",
        F.col("usable_rows").alias("usable"),
        (F.col("requests") - F.col("usable_rows")).alias("quarantined"),
        "logged_status",
        F.when(F.col("logged_status") == "COMPLETED", matches).alias("range_matches"),
    )
