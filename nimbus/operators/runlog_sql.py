"""DuckDB statements of the run-log jobs over the `load_log` and `weather_responses` views."""

from __future__ import annotations

from nimbus.operators.quality_sql import USABLE_SQL_CTE

FOLDED_LOG_SQL_CTE = """
folded AS (
  SELECT id, load_type, table_name, process_start_time, process_end_time, status, comments,
         start_date_time, end_date_time, created_on, created_by,
         (epoch_us(process_end_time) - epoch_us(process_start_time)) / 1000000.0 AS duration_s
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY logged_at DESC, CASE WHEN status IN ('COMPLETED', 'FAILED') THEN 1 ELSE 0 END DESC,
               status DESC) AS rn
    FROM load_log
  ) WHERE rn = 1
)"""

RUN_LOG_FOLD_SQL = "WITH " + FOLDED_LOG_SQL_CTE + "\nSELECT * FROM folded"

STUCK_LOADS_SQL = (
    "WITH "
    + FOLDED_LOG_SQL_CTE
    + """
SELECT id, load_type, table_name, process_start_time, created_by FROM folded
WHERE status = 'EXTRACTING'"""
)

LOAD_DURATIONS_SQL = (
    "WITH "
    + FOLDED_LOG_SQL_CTE
    + """
SELECT load_type, table_name,
       count(*) FILTER (WHERE status = 'COMPLETED') AS loads,
       avg(duration_s) FILTER (WHERE status = 'COMPLETED') AS avg_duration_s,
       max(duration_s) FILTER (WHERE status = 'COMPLETED') AS max_duration_s,
       count(*) FILTER (WHERE status = 'FAILED') AS failed
FROM folded GROUP BY ALL"""
)

LOAD_RANGE_SQL_CTE = (
    USABLE_SQL_CTE
    + """,
load_range AS (
  SELECT l.load_run_id, make_timestamp(min(u.dt) * 1000000) AS start_date_time,
         make_timestamp(max(u.dt) * 1000000) AS end_date_time,
         count(DISTINCT u.request_id) AS usable_rows
  FROM (SELECT DISTINCT load_run_id FROM weather_responses) l
  LEFT JOIN usable u USING (load_run_id)
  GROUP BY l.load_run_id
)"""
)

LOAD_RANGE_SQL = "WITH " + LOAD_RANGE_SQL_CTE + "\nSELECT * FROM load_range"

LINEAGE_ORPHANS_SQL = """
SELECT DISTINCT load_run_id, 'data_only' AS side FROM weather_responses
WHERE load_run_id NOT IN (SELECT id FROM load_log WHERE load_type = 'RAW')
UNION ALL
SELECT DISTINCT id AS load_run_id, 'log_only' AS side FROM load_log
WHERE load_type = 'RAW' AND status = 'COMPLETED'
  AND id NOT IN (SELECT load_run_id FROM weather_responses)"""

LOAD_RECONCILIATION_SQL = (
    "WITH "
    + LOAD_RANGE_SQL_CTE
    + ","
    + FOLDED_LOG_SQL_CTE
    + """,
counts AS (
  SELECT load_run_id, count(*) AS rows, count(DISTINCT request_id) AS requests
  FROM weather_responses GROUP BY load_run_id
)
SELECT c.load_run_id, c.rows, c.requests, r.usable_rows AS usable,
       c.requests - r.usable_rows AS quarantined, f.status AS logged_status,
       CASE WHEN f.status = 'COMPLETED' THEN
            (f.start_date_time IS NOT DISTINCT FROM timezone('UTC', r.start_date_time))
        AND (f.end_date_time IS NOT DISTINCT FROM timezone('UTC', r.end_date_time)) END AS range_matches
FROM counts c LEFT JOIN load_range r USING (load_run_id)
LEFT JOIN folded f ON f.id = c.load_run_id"""
)

ORACLE_SQL = {
    "run_log_fold": RUN_LOG_FOLD_SQL,
    "stuck_loads": STUCK_LOADS_SQL,
    "load_durations": LOAD_DURATIONS_SQL,
    "load_range": LOAD_RANGE_SQL,
    "lineage_orphans": LINEAGE_ORPHANS_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
}
