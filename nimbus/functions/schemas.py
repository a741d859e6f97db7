"""Declared schemas and column lists shared by every job.

The landing tables are read with these schemas instead of inferring them, so a
file with a drifted type fails loudly at the scan instead of deep in a plan.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Landing table of captured fetch responses, one row per delivered response.
RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("load_run_id", T.StringType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("city_key", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

# The key list of cities to fetch.
CITIES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField(
            "coord",
            T.StructType(
                [T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())]
            ),
        ),
        T.StructField("added_on", T.TimestampType()),
    ]
)

# The run log: append-only events, one start event and normally one completion per load.
RUN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("load_type", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("process_start_time", T.TimestampType()),
        T.StructField("process_end_time", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("start_date_time", T.TimestampType()),
        T.StructField("end_date_time", T.TimestampType()),
        T.StructField("created_on", T.TimestampType()),
        T.StructField("created_by", T.StringType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


# The current-weather document. Differences from the service's loose typing: wind speed
# is FLOAT (the service sends both 4 and 3.6), cod is STRING (sent as 200 or "404"), and
# epoch seconds are BIGINT.
WEATHER_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("visibility", T.IntegerType()),
        T.StructField("timezone", T.IntegerType()),
        T.StructField(
            "main",
            T.StructType(
                [
                    T.StructField("temp", T.FloatType()),
                    T.StructField("feels_like", T.FloatType()),
                    T.StructField("temp_min", T.FloatType()),
                    T.StructField("temp_max", T.FloatType()),
                    T.StructField("pressure", T.IntegerType()),
                    T.StructField("humidity", T.IntegerType()),
                    T.StructField("sea_level", T.IntegerType()),
                    T.StructField("grnd_level", T.IntegerType()),
                ]
            ),
        ),
        T.StructField("clouds", T.StructType([T.StructField("all", T.FloatType())])),
        T.StructField(
            "sys",
            T.StructType(
                [
                    T.StructField("country", T.StringType()),
                    T.StructField("sunrise", T.LongType()),
                    T.StructField("sunset", T.LongType()),
                ]
            ),
        ),
        T.StructField("dt", T.LongType()),
        T.StructField(
            "coord",
            T.StructType(
                [T.StructField("lon", T.FloatType()), T.StructField("lat", T.FloatType())]
            ),
        ),
        T.StructField("name", T.StringType()),
        T.StructField(
            "weather",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("id", T.IntegerType()),
                        T.StructField("main", T.StringType()),
                        T.StructField("description", T.StringType()),
                        T.StructField("icon", T.StringType()),
                    ]
                )
            ),
        ),
        T.StructField("cod", T.StringType()),
        T.StructField("id", T.IntegerType()),
        T.StructField(
            "wind",
            T.StructType(
                [
                    T.StructField("speed", T.FloatType()),
                    T.StructField("deg", T.IntegerType()),
                    T.StructField("gust", T.FloatType()),
                ]
            ),
        ),
        T.StructField("base", T.StringType()),
    ]
)

# Lineage columns stamped on every stored row of an audited load.
LINEAGE = ["load_run_id", "created_on", "created_by"]

# The ten weather measures of an observation, in fact-table order.
MEASURES = [
    "temp",
    "wind_speed",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "visibility",
    "wind_deg",
    "wind_gust",
    "clouds_all",
]

# Spark type of each measure column in silver and in the hourly fact.
MEASURE_TYPES = {
    "temp": "float",
    "wind_speed": "float",
    "temp_min": "float",
    "temp_max": "float",
    "pressure": "int",
    "humidity": "int",
    "visibility": "int",
    "wind_deg": "int",
    "wind_gust": "float",
    "clouds_all": "float",
}

# Name of each daily-fact mean column, by measure.
DAILY_MEAN_NAMES = {
    "temp": "avg_temperature",
    "wind_speed": "avg_wind_speed",
    "temp_min": "avg_temp_min",
    "temp_max": "avg_temp_max",
    "pressure": "avg_pressure",
    "humidity": "avg_humidity",
    "visibility": "avg_visibility",
    "wind_deg": "avg_wind_deg",
    "wind_gust": "avg_wind_gust",
    "clouds_all": "avg_clouds_all",
}

SILVER_COLUMNS = [
    "request_id",
    "dt",
    "date",
    "city_id",
    "city_name",
    "timezone",
    "country",
    "lat",
    "lon",
    "temp",
    "temp_min",
    "temp_max",
    "pressure",
    "humidity",
    "visibility",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "clouds_all",
    *LINEAGE,
]

HOURLY_FACT_COLUMNS = ["time_id", "date_key_id", "city_id", *MEASURES, *LINEAGE, "date"]

DAILY_FACT_COLUMNS = [
    "date_key_id",
    "city_id",
    *DAILY_MEAN_NAMES.values(),
    "created_date",
    *LINEAGE,
]

# Fixed column definitions of the star-schema tables, as SQL DDL column lists.
DIM_DATE_DDL = (
    "date_key_id STRING, date DATE, year INT, month INT, day INT, quarter INT, "
    "day_of_week STRING, day_of_week_number INT, is_weekend BOOLEAN"
)
DIM_TIME_DDL = "time_id INT, time STRING, hour INT"
DIM_CITY_DDL = "city_id INT, city_name STRING, lat FLOAT, lon FLOAT, country STRING"
HOURLY_FACT_DDL = (
    "time_id INT, date_key_id STRING, city_id INT, temp FLOAT, wind_speed FLOAT, "
    "temp_min FLOAT, temp_max FLOAT, pressure INT, humidity INT, visibility INT, "
    "wind_deg INT, wind_gust FLOAT, clouds_all FLOAT, load_run_id STRING, "
    "created_on TIMESTAMP, created_by STRING, date STRING"
)
DAILY_FACT_DDL = (
    "date_key_id STRING, city_id INT, avg_temperature DOUBLE, avg_wind_speed DOUBLE, "
    "avg_temp_min DOUBLE, avg_temp_max DOUBLE, avg_pressure DOUBLE, avg_humidity DOUBLE, "
    "avg_visibility DOUBLE, avg_wind_deg DOUBLE, avg_wind_gust DOUBLE, "
    "avg_clouds_all DOUBLE, created_date TIMESTAMP, load_run_id STRING, "
    "created_on TIMESTAMP, created_by STRING"
)
RUN_LOG_DDL = (
    "id STRING, load_type STRING, table_name STRING, process_start_time TIMESTAMP, "
    "process_end_time TIMESTAMP, status STRING, comments STRING, "
    "start_date_time TIMESTAMP, end_date_time TIMESTAMP, created_on TIMESTAMP, "
    "created_by STRING, logged_at TIMESTAMP"
)
