"""The pipeline's loads: bronze, silver, dimensions and facts, audited and written to the
warehouse, plus the maintenance jobs that change stored tables (merge, backfill,
forecast overwrite, export, resumable silver)."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.columns import dt_text, epoch_ts
from nimbus.functions.schemas import DAILY_FACT_COLUMNS, HOURLY_FACT_COLUMNS, SILVER_COLUMNS
from nimbus.operators import dimensions, facts, forecast as fc, keys, responses, runlog
from nimbus.operators.dimensions import DIM_CITY_COLUMNS, DIM_DATE_COLUMNS
from nimbus.operators.observations import DEFAULT_CALENDAR
from nimbus.plans.audit import audited_load
from nimbus.plans.warehouse import (
    BRONZE_TABLE,
    DAILY_FACT_TABLE,
    DIM_CITY_TABLE,
    DIM_DATE_TABLE,
    DIM_TIME_TABLE,
    HOURLY_FACT_TABLE,
    QUARANTINE_TABLE,
    SILVER_TABLE,
    Warehouse,
)
from nimbus.session import checkpoint_dir, work_dir
from nimbus.sources.fetch import Fetch, fetch_documents

DIM_TIME_COLUMNS = ["time_id", "time", "hour"]


# Bronze and silver ------------------------------------------------------------------


def land_bronze(wh: Warehouse, landed: DataFrame, stamp: facts.Stamp) -> DataFrame:
    """Audited RAW load of landed responses into bronze; rows keep their own lineage.

    The logged range is the least and greatest decoded dt, as timestamps.
    """
    return audited_load(
        wh,
        "RAW",
        BRONZE_TABLE,
        lambda watch: responses.bronze_rows(landed),
        stamp,
        range_expr=epoch_ts(F.col("dt")),
        stamp_lineage=False,
    )


def silver_from_bronze(bronze: DataFrame) -> DataFrame:
    """Silver rows from stored bronze rows, reusing their decoded columns (no second parse).

    A bronze row is usable when its status is 200 and its decoded id and dt are present
    (the decoded columns are all NULL unless the body was one complete JSON object).
    """
    usable = (F.col("http_status") == 200) & F.col("id").isNotNull() & F.col("dt").isNotNull()
    return bronze.where(usable).select(
        "request_id",
        "dt",
        dt_text(F.col("dt")).alias("date"),
        F.col("id").alias("city_id"),
        F.col("name").alias("city_name"),
        "timezone",
        F.col("sys_country").alias("country"),
        F.col("coord_lat").alias("lat"),
        F.col("coord_lon").alias("lon"),
        F.col("main_temp").alias("temp"),
        F.col("main_temp_min").alias("temp_min"),
        F.col("main_temp_max").alias("temp_max"),
        F.col("main_pressure").alias("pressure"),
        F.col("main_humidity").alias("humidity"),
        "visibility",
        "wind_speed",
        "wind_deg",
        "wind_gust",
        "clouds_all",
        "load_run_id",
        "created_on",
        "created_by",
    )


def load_silver(wh: Warehouse, silver: DataFrame, stamp: facts.Stamp) -> DataFrame:
    """Audited PROCESSED load of silver rows; the logged range is dt as timestamps."""
    return audited_load(
        wh,
        "PROCESSED",
        SILVER_TABLE,
        lambda watch: silver.select(*SILVER_COLUMNS),
        stamp,
        range_expr=epoch_ts(F.col("dt")),
        stamp_lineage=False,
    )


def fetch_to_silver(
    wh: Warehouse,
    city_keys: DataFrame,
    fetch: Fetch,
    bronze_stamp: facts.Stamp,
    silver_stamp: facts.Stamp,
    max_tries: int = 3,
    tasks: int = 8,
    backoff_s: float = 0.5,
) -> DataFrame:
    """Fetch each key once, land the replies in bronze, and build silver from the stored rows.

    The replies are written to the shared folder first, so no later step fetches again. A request
    id joins the second at which the run started and the key; runs start at different seconds.
    Returns the run's bronze rows with the tries made and whether silver holds the request.
    """
    folder = work_dir(wh.spark, "replies")
    fetch_documents(city_keys, fetch, tasks, max_tries, backoff_s).write.parquet(folder)
    replies = wh.spark.read.parquet(folder)
    run = int(bronze_stamp.start.timestamp()) << 31
    landed = facts.stamp_rows(replies.drop("attempts"), bronze_stamp).withColumn(
        "request_id", F.lit(run) + F.col("city_key")
    )
    bronze = land_bronze(wh, landed, bronze_stamp)
    silver = load_silver(wh, silver_from_bronze(bronze), silver_stamp)
    held = silver.select("request_id", F.lit(True).alias("held"))
    return (
        bronze.join(replies.select("city_key", "attempts"), "city_key")
        .join(held, "request_id", "left")
        .withColumn("in_silver", F.col("held").isNotNull())
        .select(
            *["request_id", "city_key", "http_status", "body", "attempts", "id", "dt", "main_temp"],
            *["in_silver", "load_run_id", "created_on", "created_by"],
        )
    )


def land_quarantine(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Append the responses that cannot become observations to their own table."""
    run = uuid.uuid4().hex
    rows = responses.quarantine_rows(landed).withColumn("quarantine_run", F.lit(run))
    wh.append(QUARANTINE_TABLE, rows)
    return wh.table(QUARANTINE_TABLE).where(F.col("quarantine_run") == run).drop("quarantine_run")


# Dimensions and facts ---------------------------------------------------------------


def load_dimensions(
    wh: Warehouse,
    silver: DataFrame,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
    day_start: str = "00:00:00",
    day_end: str = "23:59:59",
    step: str = "1 hour",
) -> None:
    """Create the three dimension tables from their fixed DDL and insert rows by position."""
    spark = wh.spark
    for table in (DIM_DATE_TABLE, DIM_TIME_TABLE, DIM_CITY_TABLE):
        wh.create_from_ddl(table)
    wh.insert_by_position(
        DIM_DATE_TABLE, dimensions.date_dimension(spark, *calendar).select(*DIM_DATE_COLUMNS)
    )
    wh.insert_by_position(
        DIM_TIME_TABLE,
        dimensions.time_dimension(spark, day_start, day_end, step).select(*DIM_TIME_COLUMNS),
    )
    wh.insert_by_position(
        DIM_CITY_TABLE, dimensions.city_dimension(silver).select(*DIM_CITY_COLUMNS)
    )


def load_hourly_fact(
    wh: Warehouse, silver: DataFrame, stamp: facts.Stamp, calendar=DEFAULT_CALENDAR, step: str = "1 hour"
) -> DataFrame:
    """Audited FACT load of the hourly fact; logs the observation-time range of the
    calendar rows before deduplication. `step` must be that of the time dimension."""
    wh.create_from_ddl(HOURLY_FACT_TABLE)
    return audited_load(
        wh,
        "FACT",
        HOURLY_FACT_TABLE,
        lambda watch: facts.fact_hourly(silver, stamp, calendar, watch=watch, step=step),
        stamp,
    )


def load_daily_fact(
    wh: Warehouse, silver: DataFrame, stamp: facts.Stamp, calendar=DEFAULT_CALENDAR
) -> DataFrame:
    """Audited FACT load of the daily fact; logs the range of created_date."""
    wh.create_from_ddl(DAILY_FACT_TABLE)
    return audited_load(
        wh,
        "FACT",
        DAILY_FACT_TABLE,
        lambda watch: facts.fact_daily(silver, stamp, calendar),
        stamp,
        range_expr=F.col("created_date"),
    )


STAR_TABLES = [
    (DIM_DATE_TABLE, "dim.dim_date"),
    (DIM_TIME_TABLE, "dim.dim_time"),
    (DIM_CITY_TABLE, "dim.dim_city"),
    (HOURLY_FACT_TABLE, "fact.hourly_weather_data"),
    (DAILY_FACT_TABLE, "fact.daily_weather_data"),
]


def rebuild_star_schema(
    wh: Warehouse,
    silver: DataFrame,
    hourly_stamp: facts.Stamp,
    daily_stamp: facts.Stamp,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Reset the dim and fact namespaces and rebuild the five star-schema tables.

    Returns one row per table with its stored row count; rebuilding again gives the same
    counts because the namespaces start empty. The silver rows are written once to a working
    folder, as three of the tables are made from them.
    """
    folder = work_dir(wh.spark, "star-schema-silver")
    silver.write.parquet(folder)
    silver = wh.spark.read.schema(silver.schema).parquet(folder)
    wh.reset_namespace("dim")
    wh.reset_namespace("fact")
    load_dimensions(wh, silver, calendar)
    load_hourly_fact(wh, silver, hourly_stamp, calendar)
    load_daily_fact(wh, silver, daily_stamp, calendar)
    counts = [
        wh.table(table).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias("table_name"), "row_count"
        )
        for table, label in STAR_TABLES
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return report


def end_to_end_load(
    wh: Warehouse,
    cities: DataFrame,
    landed: DataFrame,
    author: str = "nimbus",
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
    clock=None,
) -> DataFrame:
    """One whole run: keys, bronze, silver, dimensions, hourly fact and daily fact.

    Landed responses stand in for the fetch. Each of the four loads is audited with its
    own stamp; bronze and silver keep each response's lineage, the facts carry the run's
    stamp. Silver is derived from the stored bronze rows. A failing stage logs FAILED and
    stops the run. Returns one row per audited stage with its status, stored row count
    and logged range.
    """
    valid = keys.city_keys(cities)
    if valid.limit(1).count() == 0:
        raise ValueError("the city list holds no valid key")
    stamps = {s: facts.Stamp.new(author, clock) for s in ("bronze", "silver", "hourly", "daily")}
    bronze = land_bronze(wh, landed, stamps["bronze"])
    silver = load_silver(wh, silver_from_bronze(bronze), stamps["silver"])
    wh.reset_namespace("dim")
    wh.reset_namespace("fact")
    load_dimensions(wh, silver, calendar)
    hourly = load_hourly_fact(wh, silver, stamps["hourly"], calendar)
    daily = load_daily_fact(wh, silver, stamps["daily"], calendar)
    stored = {"bronze": bronze, "silver": silver, "hourly": hourly, "daily": daily}
    stages = [
        ("bronze", BRONZE_TABLE, "RAW"),
        ("silver", SILVER_TABLE, "PROCESSED"),
        ("hourly", HOURLY_FACT_TABLE, "FACT"),
        ("daily", DAILY_FACT_TABLE, "FACT"),
    ]
    # The report is run metadata: one log row and one count per stage.
    events = {
        r.id: r
        for r in runlog.run_log_fold(wh.run_log())
        .where(F.col("id").isin([s.run_id for s in stamps.values()]))
        .collect()
    }
    rows = []
    for stage, table, load_type in stages:
        event = events[stamps[stage].run_id]
        rows.append(
            (
                stage,
                table,
                load_type,
                event.status,
                stored[stage].count(),
                event.start_date_time,
                event.end_date_time,
            )
        )
    return wh.spark.createDataFrame(
        rows,
        "stage string, table_name string, load_type string, status string, row_count bigint, "
        "start_date_time timestamp, end_date_time timestamp",
    )


# Maintenance of stored tables -------------------------------------------------------


def evolve_overwrite(wh: Warehouse, hours: int = 5) -> DataFrame:
    """Write the forecast back into the hourly fact table it reads.

    Adds `is_forecast` only when missing (older rows read NULL until rewritten), drops
    earlier forecast rows, stages the result as its own table, overwrites the fact from
    the staged copy, and drops the staged copy only after the overwrite succeeded.
    Running it again gives the same table.
    """
    wh.add_column_if_missing(HOURLY_FACT_TABLE, "is_forecast", "BOOLEAN")
    current = wh.table(HOURLY_FACT_TABLE)
    tag = uuid.uuid4().hex[:8]
    staged = wh.stage(HOURLY_FACT_TABLE, fc.forecast(current, hours), tag)
    wh.overwrite(HOURLY_FACT_TABLE, staged)
    wh.drop_staging(HOURLY_FACT_TABLE, tag)
    return wh.table(HOURLY_FACT_TABLE)


def merge_hourly_fact(wh: Warehouse, batch_silver: DataFrame, stamp: facts.Stamp) -> DataFrame:
    """Upsert a batch of silver rows into the hourly fact by (city, date, hour).

    The batch's latest row per key replaces or inserts the table's row; rows of keys
    not in the batch keep their old stamp. Only the date partitions the batch touches
    are rewritten, in one commit, from a staged copy.
    """
    keys_ = ["city_id", "date_key_id", "time_id"]
    batch = facts.fact_hourly(batch_silver, stamp)
    tag = uuid.uuid4().hex[:8]
    staged_batch = wh.stage(HOURLY_FACT_TABLE + "_batch", batch, tag)
    touched = staged_batch.select("date_key_id").distinct()
    current = wh.table(HOURLY_FACT_TABLE).join(touched, "date_key_id", "left_semi")
    kept = current.join(staged_batch.select(*keys_), keys_, "left_anti")
    merged = kept.select(*HOURLY_FACT_COLUMNS).unionByName(staged_batch.select(*HOURLY_FACT_COLUMNS))
    staged = wh.stage(HOURLY_FACT_TABLE, merged, tag)
    wh.overwrite(HOURLY_FACT_TABLE, staged, only_partitions=True)
    wh.drop_staging(HOURLY_FACT_TABLE, tag)
    wh.drop_staging(HOURLY_FACT_TABLE + "_batch", tag)
    return wh.table(HOURLY_FACT_TABLE)


def merge_city_dimension(wh: Warehouse, batch_silver: DataFrame) -> DataFrame:
    """Upsert the city dimension: new ids are inserted, known ids take the batch's latest
    attributes; one commit from a staged copy."""
    batch = dimensions.city_dimension(batch_silver)
    current = wh.table(DIM_CITY_TABLE)
    merged = current.join(batch.select("city_id"), "city_id", "left_anti").unionByName(
        batch.select(*current.columns)
    )
    tag = uuid.uuid4().hex[:8]
    staged = wh.stage(DIM_CITY_TABLE, merged, tag)
    wh.overwrite(DIM_CITY_TABLE, staged)
    wh.drop_staging(DIM_CITY_TABLE, tag)
    return wh.table(DIM_CITY_TABLE)


def backfill_daily_dates(
    wh: Warehouse, silver: DataFrame, first_key: str, last_key: str, stamp: facts.Stamp
) -> DataFrame:
    """Recompute the daily fact for date keys first_key..last_key and replace just those
    date partitions, as an audited load; other dates are left exactly as they were."""
    if first_key > last_key:
        raise ValueError(f"backfill range {first_key}..{last_key} is empty")
    wh.create_from_ddl(DAILY_FACT_TABLE)
    in_range = F.col("date_key_id").between(first_key, last_key)
    audited_load(
        wh,
        "FACT",
        DAILY_FACT_TABLE,
        lambda watch: facts.fact_daily(silver, stamp).where(in_range),
        stamp,
        range_expr=F.col("created_date"),
        write=lambda df: wh.overwrite(DAILY_FACT_TABLE, df, only_partitions=True),
    )
    return wh.table(DAILY_FACT_TABLE).where(in_range)


def export_daily_fact_files(spark: SparkSession, daily: DataFrame, folder: str) -> DataFrame:
    """Write the daily fact as Parquet files partitioned by date_key_id, replacing the
    folder's content as a whole, and return the rows read back from it."""
    daily.select(*DAILY_FACT_COLUMNS).write.mode("overwrite").partitionBy("date_key_id").parquet(folder)
    return spark.read.parquet(folder).select(*DAILY_FACT_COLUMNS)


# Resumable silver ------------------------------------------------------------------

SILVER_PROGRESS_TABLE = "silver_load_progress"
INCREMENTAL_SILVER_TABLE = "weather_silver_incremental"


def resume_silver_load(
    wh: Warehouse,
    landed: DataFrame,
    after: _dt.datetime | None = None,
    author: str = "nimbus",
) -> int:
    """Flatten every landed load that is not committed yet into silver.

    A load is pending until its id is recorded, so loads that share a start time and loads
    that land late are found as well. All pending loads are written in one audited pass, each
    into its own partition, and then recorded. After a stop between the two, the next run
    writes the same partitions again; readers see recorded loads only. Returns the number of
    loads committed by this call.
    """
    checkpoint_dir(wh.spark)
    pending = landed.groupBy("load_run_id").agg(F.min("created_on").alias("created_on"))
    if after is not None:
        pending = pending.where(F.col("created_on") > F.lit(after))
    if wh.exists(SILVER_PROGRESS_TABLE):
        done = wh.table(SILVER_PROGRESS_TABLE).select("load_run_id")
        pending = pending.join(done, "load_run_id", "left_anti")
    pending = pending.checkpoint()
    count = pending.count()
    if count == 0 and wh.exists(INCREMENTAL_SILVER_TABLE):
        return 0
    rows = responses.silver_rows(landed.join(pending.select("load_run_id"), "load_run_id", "left_semi"))
    audited_load(
        wh,
        "PROCESSED",
        INCREMENTAL_SILVER_TABLE,
        lambda watch: rows,
        facts.Stamp.new(author),
        range_expr=epoch_ts(F.col("dt")),
        stamp_lineage=False,
        write=lambda df: wh.replace_partitions(INCREMENTAL_SILVER_TABLE, df, "load_run_id"),
    )
    record_silver_loads(wh, pending)
    return count


def record_silver_loads(wh: Warehouse, written: DataFrame) -> None:
    """Record loads (load_run_id, created_on) as committed."""
    wh.append(SILVER_PROGRESS_TABLE, written.withColumn("committed_at", F.current_timestamp()))


def incremental_silver(wh: Warehouse, after: _dt.datetime | None = None) -> DataFrame:
    """Committed rows of the incremental silver table loaded after `after` (all when None)."""
    done = wh.table(SILVER_PROGRESS_TABLE).select("load_run_id")
    rows = wh.table(INCREMENTAL_SILVER_TABLE).join(done, "load_run_id", "left_semi").select(*SILVER_COLUMNS)
    return rows if after is None else rows.where(F.col("created_on") > F.lit(after))
