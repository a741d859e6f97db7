"""Runnable jobs: each reads the landing tables from a folder and returns its result.

Every job takes `(spark, tables_dir)`, where `tables_dir` holds `weather_responses`,
`cities` and `load_log` as `<name>.parquet`, and uses default parameters. The
operators they compose live in `nimbus.operators` and take DataFrames and parameters,
so a data team can call them on catalog tables just as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.operators import (
    city_audit,
    climate,
    continuity,
    dimensions,
    facts,
    forecast as fc,
    keys,
    models,
    observations,
    quality,
    responses,
    runlog,
    series,
    sketches,
)
from nimbus.session import prepare
from nimbus.sources.tables import read_cities, read_polls, read_responses, read_run_log

DEFAULT_CALENDAR = observations.DEFAULT_CALENDAR


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_responses(spark, tables_dir)


def silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver observations of the landed responses (no table is written)."""
    return responses.silver_rows(_responses(spark, tables_dir))


def job_stamp() -> facts.Stamp:
    """Stamp of a job run: a new run id, the current time and the library as author."""
    return facts.Stamp.new("nimbus")


# Keys -------------------------------------------------------------------------------


def city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return keys.city_keys(read_cities(spark, tables_dir))


def rejected_city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return keys.rejected_city_keys(read_cities(spark, tables_dir))


# Bronze, quarantine, silver -------------------------------------------------------


def dedupe_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations.dedupe_observations(silver(spark, tables_dir))


# Dimensions -------------------------------------------------------------------------


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dimensions.date_dimension(spark, *DEFAULT_CALENDAR)


def dim_date_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dimensions.date_dimension(spark, *DEFAULT_CALENDAR, as_written=True)


def dim_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return dimensions.time_dimension(spark)


def dim_city_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.city_dimension(silver(spark, tables_dir))


def dim_city_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.city_dimension_as_written(silver(spark, tables_dir))


def city_attribute_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions.city_attribute_conflicts(silver(spark, tables_dir))


# Facts ------------------------------------------------------------------------------


def fact_hourly_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_hourly(silver(spark, tables_dir), job_stamp())


def fact_hourly_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_hourly_as_written(silver(spark, tables_dir), job_stamp())


def fact_daily_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_daily(silver(spark, tables_dir), job_stamp())


def fact_daily_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.fact_daily_as_written(silver(spark, tables_dir), job_stamp())


def smooth_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts.smooth_measures(fact_hourly_rows(spark, tables_dir))


def forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast(fact_hourly_rows(spark, tables_dir))


def forecast_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fc.forecast_as_written(fact_hourly_as_written(spark, tables_dir))


def forecast_backtest(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Forecast from the rows loaded up to `cutoff` (default: the median load time) and
    compare with the hourly fact of everything loaded."""
    rows = silver(spark, tables_dir)
    if cutoff is None:
        loads = _responses(spark, tables_dir).select("created_on").distinct()
        cutoff = loads.agg(F.percentile_approx("created_on", 0.5)).first()[0]
    stamp = job_stamp()
    earlier = facts.fact_hourly(rows.where(F.col("created_on") <= F.lit(cutoff)), stamp)
    return fc.forecast_backtest(fc.forecast(earlier), facts.fact_hourly(rows, stamp))


def learned_temperature_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.learned_temperature_forecast(fact_hourly_rows(spark, tables_dir))


# Observation reports ----------------------------------------------------------------

def _extras() -> dict:
    """Body fields some reports carry along with each observation."""
    return {
        "condition_main": F.get(responses.document_field("weather"), 0)["main"],
        "condition_description": F.get(responses.document_field("weather"), 0)["description"],
        "condition_mains": responses.document_field("weather.main"),
        "sunrise": responses.document_field("sys.sunrise"),
        "sunset": responses.document_field("sys.sunset"),
    }


def _observations(spark: SparkSession, tables_dir: str, *extras: str) -> DataFrame:
    prepare(spark)
    available = _extras()
    wanted = {k: available[k] for k in extras}
    rows = responses.silver_rows(_responses(spark, tables_dir), wanted)
    return observations.observations(rows, DEFAULT_CALENDAR)


def hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.hourly_profile(_observations(spark, tables_dir))


def daily_extremes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.daily_extremes(_observations(spark, tables_dir))


def monthly_city_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.monthly_city_climate(_observations(spark, tables_dir))


def country_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.country_daily_summary(_observations(spark, tables_dir), dim_city_rows(spark, tables_dir))


def weekend_weekday_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.weekend_weekday_means(_observations(spark, tables_dir))


def local_day_daily_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.local_day_daily_fact(silver(spark, tables_dir), DEFAULT_CALENDAR)


def daily_wind_vector_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.daily_wind_vector_mean(_observations(spark, tables_dir))


def observation_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.observation_coverage(_observations(spark, tables_dir))


def top_hottest_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.top_hottest_city_days(fact_daily_rows(spark, tables_dir), dim_city_rows(spark, tables_dir))


def latest_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    obs = _observations(spark, tables_dir, "condition_main", "condition_description")
    return climate.latest_conditions(obs)


def condition_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.condition_daily_counts(_observations(spark, tables_dir, "condition_mains"))


def daylight_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.daylight_hours(_observations(spark, tables_dir, "sunrise", "sunset"))


def temperature_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.temperature_anomalies(_observations(spark, tables_dir))


def observation_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.observation_gaps(_observations(spark, tables_dir))


def rolling_24h_mean_temp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.rolling_24h_mean_temp(_observations(spark, tables_dir))


def hour_over_hour_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.hour_over_hour_change(_observations(spark, tables_dir))


def exp_smoothed_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.exp_smoothed_temperature(_observations(spark, tables_dir))


def city_attribute_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series.city_attribute_history(silver(spark, tables_dir))


def climate_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.climate_clusters(_observations(spark, tables_dir))


# Sketches ---------------------------------------------------------------------------


def approx_distinct_cities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct_cities_daily(_observations(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_temperature_quantiles(
        _observations(spark, tables_dir), dim_city_rows(spark, tables_dir)
    )


def approx_top_requested_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.top_requested_keys(_responses(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_lag_quantiles(quality._lags(_responses(spark, tables_dir)))


# Data quality -----------------------------------------------------------------------


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(_responses(spark, tables_dir))


def response_status_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.response_status_daily(_responses(spark, tables_dir))


def stale_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.stale_observations(_responses(spark, tables_dir))


def lateness_by_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.lateness_by_load(_responses(spark, tables_dir))


def city_id_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.city_id_redirects(_responses(spark, tables_dir))


def canonical_city_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.canonical_city_ids(spark, city_id_redirects(spark, tables_dir))


def city_list_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_audit.city_list_audit(read_cities(spark, tables_dir), _responses(spark, tables_dir))


# Hourly polls -----------------------------------------------------------------------


def _polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_polls(spark, tables_dir)


def load_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return continuity.load_freshness(_polls(spark, tables_dir))


def complete_hourly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = responses.silver_rows(_polls(spark, tables_dir))
    return continuity.complete_hourly_series(facts.fact_hourly(rows, job_stamp()))


def forecast_backtest_default_cutoff(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Forecast the polled cities from the loads up to `cutoff` (default: the middle load time) and
    compare with what was observed later."""
    polls, stamp = _polls(spark, tables_dir), job_stamp()
    cutoff, rows = cutoff or middle_load_time(polls), responses.silver_rows(polls)
    known = facts.fact_hourly(rows.where(F.col("created_on") <= F.lit(cutoff)), stamp)
    return fc.forecast_backtest(fc.forecast(known), facts.fact_hourly(rows, stamp))


def hourly_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all versions of the hourly fact of the polled cities as a table and return its rows."""
    wh, table = _warehouse(spark), "fact.hourly_weather_history"
    history = continuity.hourly_fact_history(responses.silver_rows(_polls(spark, tables_dir)))
    wh.append(table, history, partition_by="date_key_id")
    return wh.table(table).select(*history.columns)


# Run log ----------------------------------------------------------------------------


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return read_run_log(spark, tables_dir)


def run_log_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_log_fold(_log(spark, tables_dir))


def stuck_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.stuck_loads(run_log_fold(spark, tables_dir))


def load_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_durations(run_log_fold(spark, tables_dir))


def load_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_range(_responses(spark, tables_dir))


def lineage_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.lineage_orphans(_responses(spark, tables_dir), _log(spark, tables_dir))


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.load_reconciliation(_responses(spark, tables_dir), _log(spark, tables_dir))


# Jobs that write tables -------------------------------------------------------------


def _warehouse(spark: SparkSession):
    """A fresh warehouse under the shared checkpoint folder, with its own namespaces."""
    import uuid

    from nimbus.plans.warehouse import Warehouse
    from nimbus.session import work_dir

    prepare(spark)
    return Warehouse(spark, work_dir(spark, "warehouse"), prefix=f"nb{uuid.uuid4().hex[:10]}_")


def ingest_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the captured responses as an audited RAW load and return the stored bronze rows."""
    from nimbus.plans import loads

    wh = _warehouse(spark)
    stored = loads.land_bronze(wh, _responses(spark, tables_dir), job_stamp())
    return stored.select(*responses.BRONZE_COLUMNS)


def flatten_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten usable responses into silver as an audited PROCESSED load; stored rows."""
    from nimbus.plans import loads

    from nimbus.functions.schemas import SILVER_COLUMNS

    wh = _warehouse(spark)
    landed = _responses(spark, tables_dir)
    loads.land_quarantine(wh, landed)
    return loads.load_silver(wh, responses.silver_rows(landed), job_stamp()).select(*SILVER_COLUMNS)


def quarantine_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quarantined responses to their own table and return the stored rows."""
    from nimbus.plans import loads

    return loads.land_quarantine(_warehouse(spark), _responses(spark, tables_dir))


def dim_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the city dimension table and return its rows."""
    from nimbus.plans.warehouse import DIM_CITY_TABLE

    wh = _warehouse(spark)
    wh.create_from_ddl(DIM_CITY_TABLE)
    columns = dimensions.DIM_CITY_COLUMNS
    wh.insert_by_position(DIM_CITY_TABLE, dim_city_rows(spark, tables_dir).select(*columns))
    return wh.table(DIM_CITY_TABLE).select(*columns)


def fact_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the hourly fact table as an audited load and return its rows."""
    from nimbus.functions.schemas import HOURLY_FACT_COLUMNS
    from nimbus.plans import loads

    stored = loads.load_hourly_fact(_warehouse(spark), silver(spark, tables_dir), job_stamp())
    return stored.select(*HOURLY_FACT_COLUMNS)


def fact_by_time_step(spark: SparkSession, tables_dir: str, step: str = "15 minutes") -> DataFrame:
    """Rebuild the time dimension and the observation fact at one step; returns the fact's rows
    with the label of their time."""
    from nimbus.functions.schemas import HOURLY_FACT_COLUMNS
    from nimbus.plans import loads
    from nimbus.plans.warehouse import DIM_TIME_TABLE

    wh, rows = _warehouse(spark), silver(spark, tables_dir)
    loads.load_dimensions(wh, rows, step=step)
    stored = loads.load_hourly_fact(wh, rows, job_stamp(), step=step)
    labels = wh.table(DIM_TIME_TABLE).select("time_id", "time")
    first, *others = HOURLY_FACT_COLUMNS
    return stored.join(labels, "time_id", "left").select(first, "time", *others)


def fact_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the daily fact table as an audited load and return its rows."""
    from nimbus.functions.schemas import DAILY_FACT_COLUMNS
    from nimbus.plans import loads

    stored = loads.load_daily_fact(_warehouse(spark), silver(spark, tables_dir), job_stamp())
    return stored.select(*DAILY_FACT_COLUMNS)


def audited_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten silver as an audited load stamped with the run's id, start time and author."""
    from nimbus.functions.schemas import SILVER_COLUMNS
    from nimbus.plans.audit import audited_load
    from nimbus.plans.warehouse import SILVER_TABLE

    from nimbus.functions.columns import epoch_ts
    wh = _warehouse(spark)
    landed = _responses(spark, tables_dir)
    stored = audited_load(
        wh,
        "PROCESSED",
        SILVER_TABLE,
        lambda watch: responses.silver_rows(landed),
        job_stamp(),
        range_expr=epoch_ts(F.col("dt")),
    )
    return stored.select(*SILVER_COLUMNS)


def rebuild_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.plans import loads

    wh = _warehouse(spark)
    rows = silver(spark, tables_dir)
    return loads.rebuild_star_schema(wh, rows, job_stamp(), job_stamp())


def end_to_end_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.plans import loads

    wh = _warehouse(spark)
    return loads.end_to_end_load(wh, read_cities(spark, tables_dir), _responses(spark, tables_dir))


def evolve_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the hourly fact, then write the forecast back into it twice (same result)."""
    from nimbus.plans import loads
    from nimbus.operators.forecast import FORECAST_COLUMNS

    wh = _warehouse(spark)
    loads.load_hourly_fact(wh, silver(spark, tables_dir), job_stamp())
    loads.evolve_overwrite(wh)
    return loads.evolve_overwrite(wh).select(*FORECAST_COLUMNS)


def _median_load_time(spark: SparkSession, tables_dir: str):
    loads_ = _responses(spark, tables_dir).select("created_on").distinct()
    return loads_.agg(F.percentile_approx("created_on", 0.5)).first()[0]


def merge_hourly_fact(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Build the hourly fact from loads up to `cutoff` (default: the median load time),
    then upsert the later loads into it."""
    from nimbus.functions.schemas import HOURLY_FACT_COLUMNS
    from nimbus.plans import loads

    cutoff = cutoff or _median_load_time(spark, tables_dir)
    wh = _warehouse(spark)
    rows = silver(spark, tables_dir)
    loads.load_hourly_fact(wh, rows.where(F.col("created_on") <= F.lit(cutoff)), job_stamp())
    merged = loads.merge_hourly_fact(wh, rows.where(F.col("created_on") > F.lit(cutoff)), job_stamp())
    return merged.select(*HOURLY_FACT_COLUMNS)


def merge_city_dimension(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    from nimbus.operators.dimensions import DIM_CITY_COLUMNS
    from nimbus.plans import loads
    from nimbus.plans.warehouse import DIM_CITY_TABLE

    cutoff = cutoff or _median_load_time(spark, tables_dir)
    wh = _warehouse(spark)
    rows = silver(spark, tables_dir)
    wh.create_from_ddl(DIM_CITY_TABLE)
    early = dimensions.city_dimension(rows.where(F.col("created_on") <= F.lit(cutoff)))
    wh.insert_by_position(DIM_CITY_TABLE, early.select(*DIM_CITY_COLUMNS))
    later = rows.where(F.col("created_on") > F.lit(cutoff))
    return loads.merge_city_dimension(wh, later).select(*DIM_CITY_COLUMNS)


def backfill_daily_dates(
    spark: SparkSession, tables_dir: str, first_key: str = "20240201", last_key: str = "20240229"
) -> DataFrame:
    """Fill the daily fact, then recompute and replace the dates first_key..last_key."""
    from nimbus.functions.schemas import DAILY_FACT_COLUMNS
    from nimbus.plans import loads

    wh = _warehouse(spark)
    rows = silver(spark, tables_dir)
    loads.load_daily_fact(wh, rows, job_stamp())
    out = loads.backfill_daily_dates(wh, rows, first_key, last_key, job_stamp())
    return out.select(*DAILY_FACT_COLUMNS)


def export_daily_fact_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.plans import loads
    from nimbus.session import work_dir

    folder = work_dir(spark, "daily-export")
    return loads.export_daily_fact_files(spark, fact_daily_rows(spark, tables_dir), folder)


def resume_silver_load(spark: SparkSession, tables_dir: str, after=None) -> DataFrame:
    """Run the resumable silver load over all pending loads and return the silver rows
    loaded after `after`."""
    from nimbus.plans import loads

    wh = _warehouse(spark)
    loads.resume_silver_load(wh, _responses(spark, tables_dir), after)
    return loads.incremental_silver(wh, after)


def middle_load_time(landed: DataFrame):
    """Of the distinct load times in order, the one in the middle (the earlier of two)."""
    loads_ = landed.select(F.unix_micros("created_on").alias("t")).distinct()
    middle = loads_.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY t)").cast("long").alias("t"))
    return middle.select(F.timestamp_micros("t")).first()[0]


def incremental_warehouse_run(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Load the responses up to `cutoff` (default: the middle load time), then all of them, then all
    of them again; returns what each run wrote and left per table."""
    from nimbus.plans.changes import load_new_responses

    wh, landed = _warehouse(spark), _responses(spark, tables_dir)
    cutoff = cutoff or middle_load_time(landed)
    runs = [
        load_new_responses(wh, rows).select(F.lit(run).alias("run"), "table_name", "rows_written", "row_count")
        for run, rows in enumerate((landed.where(F.col("created_on") <= F.lit(cutoff)), landed, landed), 1)
    ]
    return runs[0].unionByName(runs[1]).unionByName(runs[2])


def withdraw_loads(spark: SparkSession, tables_dir: str, load_ids=None) -> DataFrame:
    """Build the warehouse from the hourly polls, then back out loads (default: those of the latest
    day); returns the city-days that they had rows for, before and after."""
    from nimbus.plans import changes

    prepare(spark)
    wh, landed = _warehouse(spark), read_polls(spark, tables_dir)
    changes.load_new_responses(wh, landed)
    if load_ids is None:
        days = landed.select("load_run_id", F.to_date("created_on").alias("day")).distinct()
        last = days.agg(F.max("day")).first()[0]
        load_ids = [r[0] for r in days.where(F.col("day") == F.lit(last)).collect()]
    return changes.withdraw_loads(wh, load_ids)


# Streaming jobs ---------------------------------------------------------------------


def stream_source(tables_dir: str, name: str) -> str:
    """Stream source pattern of a landing table stored as one file or a folder of files."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def _stream_job(spark: SparkSession, tables_dir: str, run, table: str = "weather_responses") -> DataFrame:
    from nimbus.session import work_dir

    wh = _warehouse(spark)
    return run(wh, stream_source(tables_dir, table), work_dir(spark, "stream-checkpoint"))


def stream_bronze_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_bronze_ingest)


def stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_silver)


def stream_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver stream and return what it set aside."""
    from nimbus.streaming import jobs as sj

    def run(wh, source: str, checkpoint: str) -> DataFrame:
        sj.stream_silver(wh, source, checkpoint)
        return sj.stream_quarantine(wh)

    return _stream_job(spark, tables_dir, run)


def stream_hourly_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_hourly_latest)


def stream_daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_daily_means)


def stream_daily_means_watermarked(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_daily_means_watermarked)


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_status_counts)


def stream_stuck_load_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from nimbus.streaming import jobs as sj

    return _stream_job(spark, tables_dir, sj.stream_stuck_load_alerts, table="load_log")
