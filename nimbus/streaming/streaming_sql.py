"""DuckDB statements of the final results of the streaming jobs, once the whole table
has been read. They do not depend on how the input was split into micro-batches."""

from __future__ import annotations

from nimbus.operators.climate_sql import CALENDAR_SQL
from nimbus.operators.responses import BRONZE_SQL, SILVER_SQL, SILVER_SQL_CTE

STREAM_HOURLY_LATEST_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + f"""
SELECT time_id, date_key_id, city_id, temp, wind_speed, temp_min, temp_max, pressure, humidity,
       visibility, wind_deg, wind_gust, clouds_all, load_run_id, created_on, created_by, date
FROM (
  SELECT *, strftime(make_timestamp(dt * 1000000), '%Y%m%d') AS date_key_id,
         CAST(hour(make_timestamp(dt * 1000000)) + 1 AS INTEGER) AS time_id,
         row_number() OVER (
           PARTITION BY city_id, strftime(make_timestamp(dt * 1000000), '%Y%m%d'),
                        hour(make_timestamp(dt * 1000000))
           ORDER BY created_on DESC, dt DESC, request_id DESC) AS rn
  FROM silver WHERE {CALENDAR_SQL}
) WHERE rn = 1"""
)

STREAM_DAILY_MEANS_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + f"""
SELECT strftime(make_timestamp(dt * 1000000), '%Y%m%d') AS date_key_id, city_id,
       avg(temp) AS avg_temperature, avg(wind_speed) AS avg_wind_speed,
       avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max,
       avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity,
       avg(visibility) AS avg_visibility, avg(wind_deg) AS avg_wind_deg,
       avg(wind_gust) AS avg_wind_gust, avg(clouds_all) AS avg_clouds_all,
       max(created_on) AS created_date
FROM silver WHERE {CALENDAR_SQL} GROUP BY ALL"""
)

STREAM_STATUS_COUNTS_SQL = """
SELECT date_trunc('hour', timezone('UTC', fetched_at)) AS window_start,
       date_trunc('hour', timezone('UTC', fetched_at)) + INTERVAL 1 HOUR AS window_end,
       http_status, count(DISTINCT request_id) AS responses
FROM weather_responses GROUP BY ALL"""

STREAM_STUCK_LOAD_ALERTS_SQL = """
WITH starts AS (
  SELECT id, load_type, table_name, process_start_time, logged_at AS started FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY logged_at, load_type, table_name,
                                 process_start_time) AS rn
    FROM load_log WHERE status = 'EXTRACTING'
  ) WHERE rn = 1
),
ends AS (SELECT id, logged_at FROM load_log WHERE status IN ('COMPLETED', 'FAILED'))
SELECT s.id, s.load_type, s.table_name, s.process_start_time,
       coalesce(bool_or(e.logged_at > s.started + INTERVAL 3600 SECOND), false) AS completed_late
FROM starts s LEFT JOIN ends e ON e.id = s.id
GROUP BY s.id, s.load_type, s.table_name, s.process_start_time, s.started
HAVING NOT coalesce(bool_or(e.logged_at >= s.started AND e.logged_at <= s.started + INTERVAL 3600 SECOND), false)"""

ORACLE_SQL = {
    "stream_bronze_ingest": BRONZE_SQL,
    "stream_silver": SILVER_SQL,
    "stream_hourly_latest": STREAM_HOURLY_LATEST_SQL,
    "stream_daily_means": STREAM_DAILY_MEANS_SQL,
    "stream_status_counts": STREAM_STATUS_COUNTS_SQL,
    "stream_stuck_load_alerts": STREAM_STUCK_LOAD_ALERTS_SQL,
}
