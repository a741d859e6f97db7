"""DuckDB statements of the ordered per-city series, written with whole-city windows and
a recursive query: the plain sequential definitions the chunked Spark jobs must match."""

from __future__ import annotations

from nimbus.operators.climate_sql import OBSERVATIONS_SQL_CTE
from nimbus.operators.responses import SILVER_SQL_CTE

OBSERVATION_GAPS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, make_timestamp(prev_dt * 1000000) AS gap_start,
       make_timestamp(dt * 1000000) AS gap_end, (dt - prev_dt) / 3600.0 AS gap_hours
FROM (SELECT city_id, dt, lag(dt) OVER (PARTITION BY city_id ORDER BY dt) AS prev_dt FROM observations)
WHERE dt - prev_dt > 21600"""
)

HOUR_OVER_HOUR_CHANGE_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, dt, prev_dt, CAST(temp AS DOUBLE) - CAST(prev_temp AS DOUBLE) AS temp_change,
       (CAST(temp AS DOUBLE) - CAST(prev_temp AS DOUBLE)) / ((dt - prev_dt) / 3600.0) AS change_per_hour
FROM (
  SELECT city_id, dt, temp,
         lag(dt) OVER (PARTITION BY city_id ORDER BY dt) AS prev_dt,
         lag(temp) OVER (PARTITION BY city_id ORDER BY dt) AS prev_temp
  FROM observations
) WHERE prev_dt IS NOT NULL"""
)

ROLLING_24H_MEAN_TEMP_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, dt, temp,
       avg(temp) OVER w AS mean_temp_24h, count(temp) OVER w AS n_24h
FROM observations
WINDOW w AS (PARTITION BY city_id ORDER BY dt RANGE BETWEEN 86399 PRECEDING AND CURRENT ROW)"""
)

EXP_SMOOTHED_TEMPERATURE_SQL = (
    "WITH RECURSIVE "
    + OBSERVATIONS_SQL_CTE
    + """,
base AS (
  SELECT city_id, dt, temp, row_number() OVER (PARTITION BY city_id ORDER BY dt) AS k
  FROM observations WHERE temp IS NOT NULL
),
smoothing AS (
  SELECT city_id, dt, temp, k, CAST(temp AS DOUBLE) AS smoothed FROM base WHERE k = 1
  UNION ALL
  SELECT b.city_id, b.dt, b.temp, b.k, 0.3 * b.temp + 0.7 * s.smoothed
  FROM base b JOIN smoothing s ON b.city_id = s.city_id AND b.k = s.k + 1
)
SELECT city_id, dt, temp, smoothed FROM smoothing"""
)

CITY_ATTRIBUTE_HISTORY_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """,
ordered AS (
  SELECT city_id, created_on, city_name, lat, lon, country,
         row_number() OVER w AS k,
         lag(city_name) OVER w AS p_name, lag(lat) OVER w AS p_lat,
         lag(lon) OVER w AS p_lon, lag(country) OVER w AS p_country
  FROM silver
  WINDOW w AS (PARTITION BY city_id ORDER BY created_on, dt, request_id)
),
starts AS (
  SELECT *, CASE WHEN k = 1 OR city_name IS DISTINCT FROM p_name OR lat IS DISTINCT FROM p_lat
                      OR lon IS DISTINCT FROM p_lon OR country IS DISTINCT FROM p_country
                 THEN 1 ELSE 0 END AS s
  FROM ordered
),
versions AS (
  SELECT *, sum(s) OVER (PARTITION BY city_id ORDER BY k ROWS UNBOUNDED PRECEDING) AS version
  FROM starts
)
SELECT city_id, CAST(version AS INTEGER) AS version, city_name, lat, lon, country,
       created_on AS valid_from,
       lead(created_on) OVER (PARTITION BY city_id ORDER BY version) AS valid_to,
       lead(created_on) OVER (PARTITION BY city_id ORDER BY version) IS NULL AS is_current
FROM versions WHERE s = 1"""
)

ORACLE_SQL = {
    "observation_gaps": OBSERVATION_GAPS_SQL,
    "hour_over_hour_change": HOUR_OVER_HOUR_CHANGE_SQL,
    "rolling_24h_mean_temp": ROLLING_24H_MEAN_TEMP_SQL,
    "exp_smoothed_temperature": EXP_SMOOTHED_TEMPERATURE_SQL,
    "city_attribute_history": CITY_ATTRIBUTE_HISTORY_SQL,
}
