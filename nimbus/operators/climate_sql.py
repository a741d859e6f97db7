"""DuckDB statements of the observation reports, dimensions and key checks.

Each constant states one job's result over the landing tables registered as views
(`weather_responses`, `cities`, `load_log`); the tests compare the Spark jobs with
them. Observations are deduplicated by (city_id, dt) on the default calendar
2023-01-01 to 2024-12-31 (epoch seconds 1672531200 to 1735689600).
"""

from __future__ import annotations

from nimbus.operators.responses import SILVER_SQL_CTE, sql_bigint, sql_text

CALENDAR_SQL = "dt >= 1672531200 AND dt < 1735689600"

OBSERVATIONS_SQL_CTE = (
    SILVER_SQL_CTE
    + f""",
observations AS (
  SELECT * EXCLUDE (rn, ts), ts,
         strftime(ts, '%Y%m%d') AS date_key_id,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM (
    SELECT *, make_timestamp(dt * 1000000) AS ts,
           row_number() OVER (PARTITION BY city_id, dt ORDER BY created_on DESC, request_id DESC) AS rn
    FROM silver WHERE {CALENDAR_SQL}
  ) WHERE rn = 1
),
dim_city AS (
  SELECT city_id, city_name, lat, lon, country FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id
                                 ORDER BY created_on DESC, dt DESC, request_id DESC) AS rn
    FROM silver WHERE city_id IS NOT NULL
  ) WHERE rn = 1
)"""
)

DEDUPE_OBSERVATIONS_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id, dt ORDER BY created_on DESC, request_id DESC) AS rn
  FROM silver
) WHERE rn = 1"""
)

_TRIMMED = "trim(id, ' ' || chr(9) || chr(13) || chr(10))"
_SIGNIFICANT = f"CASE WHEN ltrim({_TRIMMED}, '0') = '' THEN '0' ELSE ltrim({_TRIMMED}, '0') END"
_DIGITS = f"regexp_full_match({_TRIMMED}, '[0-9]+')"
_FITS = (
    f"(length({_SIGNIFICANT}) < 10 OR (length({_SIGNIFICANT}) = 10 AND {_SIGNIFICANT} <= '2147483647'))"
)

CITY_KEYS_SQL = f"""
SELECT DISTINCT CAST({_SIGNIFICANT} AS INTEGER) AS city_id
FROM cities WHERE {_DIGITS} AND {_FITS}"""

REJECTED_CITY_KEYS_SQL = f"""
SELECT id, name,
       CASE WHEN {_TRIMMED} = '' THEN 'blank'
            WHEN {_DIGITS} THEN 'too_large'
            ELSE 'not_digits' END AS reason
FROM cities WHERE NOT ({_DIGITS} AND {_FITS})"""

DIM_DATE_SQL = """
SELECT strftime(d, '%Y%m%d') AS date_key_id, CAST(d AS DATE) AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter,
       strftime(d, '%A') AS day_of_week, CAST(isodow(d) AS INTEGER) AS day_of_week_number,
       isodow(d) IN (6, 7) AS is_weekend
FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) AS t(d)"""

DIM_DATE_AS_WRITTEN_SQL = DIM_DATE_SQL.replace(
    "CAST(isodow(d) AS INTEGER) AS day_of_week_number", "CAST(NULL AS INTEGER) AS day_of_week_number"
)

DIM_TIME_SQL = """
SELECT CAST(i + 1 AS INTEGER) AS time_id, printf('%02d:00:00', i) AS time, CAST(i AS INTEGER) AS hour
FROM range(24) AS t(i)"""

DIM_CITY_SQL = "WITH " + OBSERVATIONS_SQL_CTE + "\nSELECT * FROM dim_city"

DIM_CITY_AS_WRITTEN_SQL = (
    "WITH " + SILVER_SQL_CTE + "\nSELECT DISTINCT city_id, city_name, lat, lon, country FROM silver"
)

CITY_ATTRIBUTE_CONFLICTS_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """
SELECT city_id, count(*) AS variants, count(DISTINCT city_name) AS names, sum(n) AS rows
FROM (SELECT city_id, city_name, lat, lon, country, count(*) AS n FROM silver GROUP BY ALL)
GROUP BY city_id HAVING count(*) > 1"""
)

HOURLY_PROFILE_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, hour, count(*) AS observations, avg(temp) AS avg_temp, avg(humidity) AS avg_humidity
FROM observations GROUP BY city_id, hour"""
)

DAILY_EXTREMES_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, date_key_id, CAST(max(temp_max) AS DOUBLE) AS max_temp,
       CAST(min(temp_min) AS DOUBLE) AS min_temp,
       CAST(max(temp_max) AS DOUBLE) - CAST(min(temp_min) AS DOUBLE) AS temp_range,
       count(*) AS observations
FROM observations GROUP BY city_id, date_key_id"""
)

MONTHLY_CITY_CLIMATE_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       count(*) AS observations, count(DISTINCT date_key_id) AS days_observed,
       avg(temp) AS avg_temp, avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity,
       CAST(min(temp_min) AS DOUBLE) AS min_temp, CAST(max(temp_max) AS DOUBLE) AS max_temp
FROM observations GROUP BY ALL"""
)

COUNTRY_DAILY_SUMMARY_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT c.country, o.date_key_id, count(DISTINCT o.city_id) AS cities, count(*) AS observations,
       avg(o.temp) AS avg_temp
FROM observations o LEFT JOIN dim_city c USING (city_id)
GROUP BY c.country, o.date_key_id"""
)

WEEKEND_WEEKDAY_MEANS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, isodow(ts) IN (6, 7) AS is_weekend, count(*) AS observations, avg(temp) AS avg_temp
FROM observations GROUP BY ALL"""
)

LOCAL_DAY_DAILY_FACT_SQL = (
    "WITH "
    + SILVER_SQL_CTE
    + """
SELECT strftime(make_timestamp((dt + timezone) * 1000000), '%Y%m%d') AS local_date_key, city_id,
       avg(temp) AS avg_temperature, avg(wind_speed) AS avg_wind_speed,
       avg(temp_min) AS avg_temp_min, avg(temp_max) AS avg_temp_max,
       avg(pressure) AS avg_pressure, avg(humidity) AS avg_humidity,
       avg(visibility) AS avg_visibility, avg(wind_deg) AS avg_wind_deg,
       avg(wind_gust) AS avg_wind_gust, avg(clouds_all) AS avg_clouds_all, count(*) AS rows
FROM silver
WHERE timezone IS NOT NULL AND dt + timezone >= 1672531200 AND dt + timezone < 1735689600
GROUP BY ALL"""
)

DAILY_WIND_VECTOR_MEAN_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """,
v AS (
  SELECT city_id, date_key_id, avg(cos(radians(wind_deg))) AS c, avg(sin(radians(wind_deg))) AS s,
         avg(wind_speed) AS mean_speed
  FROM observations WHERE wind_deg IS NOT NULL GROUP BY ALL
)
SELECT city_id, date_key_id,
       CASE WHEN sqrt(c * c + s * s) >= 1e-9 THEN (degrees(atan2(s, c)) + 360) % 360 END AS mean_wind_deg,
       sqrt(c * c + s * s) AS resultant_length, mean_speed
FROM v"""
)

OBSERVATION_COVERAGE_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """
SELECT city_id, date_key_id, CAST(count(DISTINCT hour) AS INTEGER) AS hours_observed,
       CAST(24 - count(DISTINCT hour) AS INTEGER) AS missing_hours, count(*) AS observations
FROM observations GROUP BY ALL"""
)

TOP_HOTTEST_CITY_DAYS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + f""",
calendar_silver AS (
  SELECT *, strftime(make_timestamp(dt * 1000000), '%Y%m%d') AS date_key_id
  FROM silver WHERE {CALENDAR_SQL}
),
daily AS (
  SELECT date_key_id, city_id, avg(temp) AS avg_temperature FROM calendar_silver GROUP BY ALL
)
SELECT * FROM (
  SELECT c.country,
         CAST(row_number() OVER (PARTITION BY c.country
                                 ORDER BY d.avg_temperature DESC, d.city_id, d.date_key_id) AS INTEGER) AS rank,
         d.city_id, d.date_key_id, d.avg_temperature
  FROM daily d LEFT JOIN dim_city c USING (city_id)
  WHERE d.avg_temperature IS NOT NULL
) WHERE rank <= 10"""
)

LATEST_CONDITIONS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + f"""
SELECT o.city_id, o.dt, o.temp, o.humidity, o.wind_speed,
       {sql_text('$.weather[0].main')} AS condition_main,
       {sql_text('$.weather[0].description')} AS condition_description
FROM (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY dt DESC) AS rn FROM observations
) o JOIN documents d USING (request_id)
WHERE o.rn = 1"""
)

CONDITION_DAILY_COUNTS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """,
listed AS (
  SELECT DISTINCT o.request_id, o.date_key_id,
         CASE WHEN json_type(w.value, '$.main') = 'VARCHAR' THEN json_extract_string(w.value, '$.main')
              WHEN json_type(w.value, '$.main') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN')
              THEN CAST(json_extract(w.value, '$.main') AS VARCHAR) END AS condition
  FROM observations o JOIN documents d USING (request_id), json_each(d.doc, '$.weather') AS w
  WHERE json_type(d.doc, '$.weather') = 'ARRAY'
)
SELECT date_key_id, condition, count(*) AS observations
FROM listed WHERE condition IS NOT NULL GROUP BY ALL"""
)

DAYLIGHT_HOURS_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + f""",
latest AS (
  SELECT o.city_id, o.date_key_id, {sql_bigint('$.sys.sunrise')} AS sunrise,
         {sql_bigint('$.sys.sunset')} AS sunset,
         row_number() OVER (PARTITION BY o.city_id, o.date_key_id ORDER BY o.dt DESC) AS rn
  FROM observations o JOIN documents d USING (request_id)
)
SELECT city_id, date_key_id, make_timestamp(sunrise * 1000000) AS sunrise,
       make_timestamp(sunset * 1000000) AS sunset, (sunset - sunrise) / 3600.0 AS day_length_h
FROM latest WHERE rn = 1"""
)

TEMPERATURE_ANOMALIES_SQL = (
    "WITH "
    + OBSERVATIONS_SQL_CTE
    + """,
t AS (SELECT city_id, dt, temp, hour FROM observations WHERE temp IS NOT NULL),
s AS (SELECT city_id, hour, avg(temp) AS mean, stddev_pop(temp) AS std FROM t GROUP BY ALL)
SELECT city_id, dt, temp, mean, std, (temp - mean) / std AS z
FROM t JOIN s USING (city_id, hour)
WHERE std > 0 AND abs((temp - mean) / std) > 3"""
)

ORACLE_SQL = {
    "city_keys": CITY_KEYS_SQL,
    "rejected_city_keys": REJECTED_CITY_KEYS_SQL,
    "dedupe_observations": DEDUPE_OBSERVATIONS_SQL,
    "dim_date": DIM_DATE_SQL,
    "dim_date_as_written": DIM_DATE_AS_WRITTEN_SQL,
    "dim_time": DIM_TIME_SQL,
    "dim_city": DIM_CITY_SQL,
    "dim_city_as_written": DIM_CITY_AS_WRITTEN_SQL,
    "city_attribute_conflicts": CITY_ATTRIBUTE_CONFLICTS_SQL,
    "hourly_profile": HOURLY_PROFILE_SQL,
    "daily_extremes": DAILY_EXTREMES_SQL,
    "monthly_city_climate": MONTHLY_CITY_CLIMATE_SQL,
    "country_daily_summary": COUNTRY_DAILY_SUMMARY_SQL,
    "weekend_weekday_means": WEEKEND_WEEKDAY_MEANS_SQL,
    "local_day_daily_fact": LOCAL_DAY_DAILY_FACT_SQL,
    "daily_wind_vector_mean": DAILY_WIND_VECTOR_MEAN_SQL,
    "observation_coverage": OBSERVATION_COVERAGE_SQL,
    "top_hottest_city_days": TOP_HOTTEST_CITY_DAYS_SQL,
    "latest_conditions": LATEST_CONDITIONS_SQL,
    "condition_daily_counts": CONDITION_DAILY_COUNTS_SQL,
    "daylight_hours": DAYLIGHT_HOURS_SQL,
    "temperature_anomalies": TEMPERATURE_ANOMALIES_SQL,
}
