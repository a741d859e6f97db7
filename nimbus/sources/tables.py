"""Readers of the landing tables, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nimbus.functions.schemas import CITIES_SCHEMA, RESPONSES_SCHEMA, RUN_LOG_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of a landing table stored as '<name>.parquet' under a folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured fetch responses (one row per delivery; redeliveries are exact copies)."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(tables_dir, "weather_responses"))


def read_polls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Responses of the hourly polls, shaped like `read_responses`."""
    return spark.read.schema(RESPONSES_SCHEMA).parquet(table_path(tables_dir, "hourly_polls"))


def read_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The city key list, ids as listed (text)."""
    return spark.read.schema(CITIES_SCHEMA).parquet(table_path(tables_dir, "cities"))


def read_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The append-only run log of loads."""
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(table_path(tables_dir, "load_log"))
