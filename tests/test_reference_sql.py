"""Every job with a DuckDB statement of its result matches it, on a regular table set and on
the odd one (NULLs, repeated rows and repeated keys)."""

import pytest

from nimbus import jobs
from nimbus.operators import climate_sql, quality_sql, responses, runlog_sql, series_sql
from nimbus.streaming import streaming_sql

from compare import assert_same_rows, duckdb_frame

STATEMENTS = {
    "ingest_bronze": responses.BRONZE_SQL,
    "quarantine_responses": responses.QUARANTINE_SQL,
    "flatten_silver": responses.SILVER_SQL,
    "resume_silver_load": responses.SILVER_SQL,
    **climate_sql.ORACLE_SQL,
    **quality_sql.ORACLE_SQL,
    **runlog_sql.ORACLE_SQL,
    **series_sql.ORACLE_SQL,
    **streaming_sql.ORACLE_SQL,
}


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql(spark, sf001, name):
    got = getattr(jobs, name)(spark, sf001).toPandas()
    assert_same_rows(got, duckdb_frame(STATEMENTS[name], sf001))


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference_sql_on_odd_tables(spark, odd, name):
    got = getattr(jobs, name)(spark, odd).toPandas()
    assert_same_rows(got, duckdb_frame(STATEMENTS[name], odd))
