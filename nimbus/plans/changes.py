"""Loads that touch only what changed: new responses taken up, faulty loads withdrawn.

Both start from the silver rows that came or go. The keys in them name the rows of the city
dimension and of the facts to compute again; all other rows keep their values and stamps. Bronze
and silver are partitioned by raw load, so a load is dropped without rewriting its neighbours.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.columns import epoch_ts
from nimbus.operators import dimensions, facts, responses
from nimbus.operators.dimensions import DIM_CITY_COLUMNS
from nimbus.operators.observations import DEFAULT_CALENDAR
from nimbus.plans.audit import WRITTEN_BY, audited_load
from nimbus.plans.loads import silver_from_bronze
from nimbus.plans.warehouse import (
    BRONZE_TABLE,
    DAILY_FACT_TABLE,
    DIM_CITY_TABLE,
    HOURLY_FACT_TABLE,
    SILVER_TABLE,
    Warehouse,
)
from nimbus.session import checkpoint_dir

LOAD, DATE = "load_run_id", "date_key_id"
REQUEST = [LOAD, "request_id"]
HOUR_KEYS, DAY_KEYS = ["city_id", DATE, "time_id"], ["city_id", DATE]

#: Which runs' rows each step has taken up, so that a stopped run is finished by the next one.
PROGRESS_TABLE = "warehouse_progress"

CHANGED_TABLES = [BRONZE_TABLE, SILVER_TABLE, DIM_CITY_TABLE, HOURLY_FACT_TABLE, DAILY_FACT_TABLE]


def replace_keys(
    wh: Warehouse, table: str, keys: list[str], affected: DataFrame, rows: DataFrame, by_date: bool = True
) -> None:
    """Put `rows` in the place of the table's rows of the affected keys.

    With `by_date` only the date partitions in which such keys lie are rewritten, from a staged copy;
    one that is left without rows is dropped.
    """
    current, dates = wh.table(table), None
    if by_date:
        dates = {r[0] for r in affected.select(DATE).distinct().collect()}  # as many as the calendar has
        current = current.where(F.col(DATE).isin(list(dates)))
    kept = current.join(affected, keys, "left_anti").select(*current.columns)
    tag = uuid.uuid4().hex[:8]
    # Staged by themselves, as a load's range is observed on them: Spark may plan away an empty input.
    new = wh.stage(f"{table}_new", rows.select(*current.columns), tag)
    staged = wh.stage(table, kept.unionByName(new), tag)
    wh.overwrite(table, staged, only_partitions=by_date)
    if by_date:
        wh.drop_partitions(table, DATE, dates - {r[0] for r in staged.select(DATE).distinct().collect()})
    wh.drop_staging(table, tag)
    wh.drop_staging(f"{table}_new", tag)


def refresh_star_schema(
    wh: Warehouse,
    silver: DataFrame,
    touched: DataFrame,
    author: str,
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
    since: Column | None = None,
) -> dict[str, int]:
    """Compute again the city, hourly and daily rows whose keys occur in the touched silver rows;
    returns the rows written per table.

    `since` may narrow the silver rows that can hold the latest row of a touched key. Means always
    need all rows of their day.
    """
    for table in (DIM_CITY_TABLE, HOURLY_FACT_TABLE, DAILY_FACT_TABLE):
        wh.create_from_ddl(table)
    latest = silver if since is None else silver.where(since)
    cities = touched.select("city_id").distinct().checkpoint()
    replace_keys(
        wh,
        DIM_CITY_TABLE,
        ["city_id"],
        cities,
        dimensions.city_dimension(latest.join(cities, "city_id", "left_semi")).select(*DIM_CITY_COLUMNS),
        by_date=False,
    )
    hours = facts.hourly_candidates(touched, calendar).select(*HOUR_KEYS).distinct().checkpoint()
    days = hours.select(*DAY_KEYS).distinct().checkpoint()
    first, last = touched.agg(F.min("dt"), F.max("dt")).first()
    # Whole UTC days around the touched rows, so that the scan skips the others.
    near = F.lit(False) if first is None else F.col("dt").between(first // 86400 * 86400, last // 86400 * 86400 + 86399)
    of_days = lambda rows: facts.calendar_rows(rows.where(near), calendar).join(days, DAY_KEYS, "left_semi")

    written = {DIM_CITY_TABLE: wh.table(DIM_CITY_TABLE).join(cities, "city_id", "left_semi").count()}
    hourly = lambda stamp: facts.fact_hourly(of_days(latest), stamp, calendar).join(hours, HOUR_KEYS, "left_semi")
    daily = lambda stamp: facts.fact_daily(of_days(silver), stamp, calendar)
    for table, keys, affected, build, logged in (
        (HOURLY_FACT_TABLE, HOUR_KEYS, hours, hourly, F.to_timestamp("date")),
        (DAILY_FACT_TABLE, DAY_KEYS, days, daily, F.col("created_date")),
    ):
        stamp = facts.Stamp.new(author)
        put = lambda rows, table=table, keys=keys, affected=affected: replace_keys(wh, table, keys, affected, rows)
        rows = build(stamp)
        written[table] = audited_load(wh, "FACT", table, lambda watch, rows=rows: rows, stamp, logged, write=put).count()
    return written


# New responses ------------------------------------------------------------------------


def _pending(wh: Warehouse, table: str, step: str) -> tuple[DataFrame, DataFrame]:
    """Rows of the table that the step has not taken up, and the runs that wrote them."""
    runs = wh.table(table).select(WRITTEN_BY).distinct()
    if wh.exists(PROGRESS_TABLE):
        runs = runs.join(wh.table(PROGRESS_TABLE).where(F.col("step") == step), WRITTEN_BY, "left_anti")
    runs = runs.checkpoint()
    return wh.table(table).join(F.broadcast(runs), WRITTEN_BY, "left_semi"), runs


def _unstored(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """The rows whose request is not stored yet."""
    if not wh.exists(table):
        return rows
    return rows.join(wh.table(table).select(*REQUEST), REQUEST, "left_anti")


def _new_responses(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Each landed response that bronze does not hold, once, with all its columns decoded.

    Loads without a new request are told by their keys alone, so that their bodies are not moved.
    Bodies are decoded last, as the decoded rows are much wider.
    """
    if wh.exists(BRONZE_TABLE):
        loads = _unstored(wh, BRONZE_TABLE, landed.select(*REQUEST)).select(F.col(LOAD).alias("_load")).distinct()
        landed = landed.join(F.broadcast(loads.checkpoint()), F.col(LOAD).eqNullSafe(F.col("_load")), "left_semi")
    fresh = _unstored(wh, BRONZE_TABLE, landed).select(*landed.columns).distinct()
    return responses.decoded_rows(fresh.hint("rebalance", LOAD))


def _append_new(wh: Warehouse, load_type: str, table: str, rows: DataFrame, author: str) -> int:
    """Audited load of new rows into partitions by raw load."""
    stored = audited_load(
        wh,
        load_type,
        table,
        lambda watch: rows,
        facts.Stamp.new(author),
        epoch_ts(F.col("dt")),
        stamp_lineage=False,
        write=lambda df: wh.append(table, df, partition_by=LOAD),
    )
    return stored.count()


def load_new_responses(
    wh: Warehouse, landed: DataFrame, author: str = "nimbus", calendar: tuple[str, str] = DEFAULT_CALENDAR
) -> DataFrame:
    """Bring all tables to what a full rebuild over `landed` would give, from new responses only.

    Returns table_name, rows_written and row_count for bronze, silver, the city dimension and the
    two facts. Requests that are stored already are skipped; without new ones nothing is written.
    A run that was stopped is finished by the next one: each step takes up what its source has and
    it has not recorded yet.
    """
    checkpoint_dir(wh.spark)
    written = {BRONZE_TABLE: _append_new(wh, "RAW", BRONZE_TABLE, _new_responses(wh, landed), author)}
    bronze, bronze_runs = _pending(wh, BRONZE_TABLE, "silver")
    silver = _unstored(wh, SILVER_TABLE, silver_from_bronze(bronze)).hint("rebalance", LOAD)
    written[SILVER_TABLE] = _append_new(wh, "PROCESSED", SILVER_TABLE, silver, author)
    wh.append(PROGRESS_TABLE, bronze_runs.withColumn("step", F.lit("silver")))

    added, silver_runs = _pending(wh, SILVER_TABLE, "star schema")
    # A new row outranks all rows loaded before it, so older loads cannot hold a touched key's latest row.
    first_load = added.agg(F.min("created_on")).first()[0]
    since = F.lit(True) if first_load is None else F.col("created_on") >= F.lit(first_load)
    written |= refresh_star_schema(wh, wh.table(SILVER_TABLE), added, author, calendar, since)
    wh.append(PROGRESS_TABLE, silver_runs.withColumn("step", F.lit("star schema")))
    rows = [(table, written[table], wh.table(table).count()) for table in CHANGED_TABLES]
    return wh.spark.createDataFrame(rows, "table_name string, rows_written bigint, row_count bigint")


# Withdrawn loads ----------------------------------------------------------------------


def withdraw_loads(
    wh: Warehouse,
    load_ids: Iterable[str],
    author: str = "nimbus",
    calendar: tuple[str, str] = DEFAULT_CALENDAR,
) -> DataFrame:
    """Take raw loads out of every table and bring back the values that they had replaced.

    Returns each city-day of the daily fact that the loads had rows for, with its number of hours and
    its mean temperature before and after (0 and NULL when it is gone). Unknown ids are ignored, and a
    second withdrawal finds nothing to change. The loads' own rows go last, so a stopped withdrawal
    can simply be repeated.
    """
    checkpoint_dir(wh.spark)
    ids, silver = sorted(set(load_ids)), wh.table(SILVER_TABLE)
    withdrawn = F.col(LOAD).isin(ids)
    gone = silver.where(withdrawn)
    days = facts.calendar_rows(gone, calendar).select(*DAY_KEYS).distinct()

    def state(when: str) -> DataFrame:
        hours = wh.table(HOURLY_FACT_TABLE).groupBy(*DAY_KEYS).agg(F.count(F.lit(1)).alias(f"hours_{when}"))
        means = wh.table(DAILY_FACT_TABLE).select(*DAY_KEYS, F.col("avg_temperature").alias(f"temperature_{when}"))
        return means.join(hours, DAY_KEYS, "left")

    before = state("before").join(days, DAY_KEYS, "left_semi").checkpoint()
    stamp = facts.Stamp.new(author)
    log = dict(run_id=stamp.run_id, load_type="WITHDRAWAL", table_name=BRONZE_TABLE, author=author)
    wh.log_event(start=stamp.start, status="EXTRACTING", comments=", ".join(ids), **log)
    if before.limit(1).count() or gone.limit(1).count():
        refresh_star_schema(wh, silver.where(~withdrawn), gone, author, calendar)
    for table in (SILVER_TABLE, BRONZE_TABLE):
        wh.drop_partitions(table, LOAD, ids)
    wh.log_event(
        start=stamp.start, status="COMPLETED", end=facts.Stamp.new().start, comments=", ".join(ids), **log
    )
    return (
        before.join(state("after"), DAY_KEYS, "left")
        .select(
            *DAY_KEYS,
            F.coalesce("hours_before", F.lit(0)).alias("hours_before"),
            F.coalesce("hours_after", F.lit(0)).alias("hours_after"),
            "temperature_before",
            "temperature_after",
        )
    )
