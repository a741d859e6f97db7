"""DuckDB statements of the data-quality jobs over the `weather_responses` view."""

from __future__ import annotations

from nimbus.operators.responses import DOCUMENTS_SQL_CTE, USABLE_SQL_CONDITION, sql_bigint, sql_int

USABLE_SQL_CTE = (
    DOCUMENTS_SQL_CTE
    + f""",
usable AS (
  SELECT request_id, city_key, load_run_id, created_on, fetched_at,
         {sql_int('$.id')} AS id, {sql_bigint('$.dt')} AS dt,
         (epoch_us(created_on) - {sql_bigint('$.dt')} * 1000000) / 1000000.0 AS lag_s
  FROM documents WHERE {USABLE_SQL_CONDITION}
)"""
)

DUPLICATE_DELIVERIES_SQL = """
SELECT request_id, count(*) AS copies, min(load_run_id) AS load_run_id
FROM weather_responses GROUP BY request_id HAVING count(*) > 1"""

RESPONSE_STATUS_DAILY_SQL = """
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_date, http_status,
       count(DISTINCT request_id) AS responses
FROM weather_responses GROUP BY ALL"""

STALE_OBSERVATIONS_SQL = (
    "WITH "
    + USABLE_SQL_CTE
    + """
SELECT request_id, id AS city_id, dt, created_on, lag_s,
       CASE WHEN dt * 1000000 > epoch_us(fetched_at) THEN 'future' ELSE 'stale' END AS kind
FROM usable
WHERE dt * 1000000 > epoch_us(fetched_at) OR lag_s > 7200"""
)

LATENESS_BY_LOAD_SQL = (
    "WITH "
    + USABLE_SQL_CTE
    + """,
ranked AS (
  SELECT load_run_id, lag_s,
         row_number() OVER (PARTITION BY load_run_id ORDER BY lag_s) AS k,
         count(*) OVER (PARTITION BY load_run_id) AS n
  FROM usable
)
SELECT load_run_id, max(n) AS usable_rows,
       max(CASE WHEN k = CAST(ceil(n / 2.0) AS BIGINT) THEN lag_s END) AS median_lag_s,
       max(lag_s) AS max_lag_s, count(*) FILTER (WHERE lag_s > 7200) AS stale_rows
FROM ranked GROUP BY load_run_id"""
)

CITY_ID_REDIRECTS_SQL = (
    "WITH "
    + USABLE_SQL_CTE
    + """
SELECT city_key, CAST(id AS BIGINT) AS city_id, count(*) AS requests,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM usable WHERE id <> city_key GROUP BY ALL"""
)

CANONICAL_CITY_IDS_SQL = (
    "WITH RECURSIVE "
    + USABLE_SQL_CTE
    + """,
pairs AS (SELECT DISTINCT city_key AS a, CAST(id AS BIGINT) AS b FROM usable WHERE id <> city_key),
edges AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach(v, w) AS (
  SELECT a, a FROM edges
  UNION
  SELECT reach.v, edges.b FROM reach JOIN edges ON reach.w = edges.a
)
SELECT v AS city_id, min(w) AS canonical_id FROM reach GROUP BY v"""
)

ORACLE_SQL = {
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "response_status_daily": RESPONSE_STATUS_DAILY_SQL,
    "stale_observations": STALE_OBSERVATIONS_SQL,
    "lateness_by_load": LATENESS_BY_LOAD_SQL,
    "city_id_redirects": CITY_ID_REDIRECTS_SQL,
    "canonical_city_ids": CANONICAL_CITY_IDS_SQL,
}
