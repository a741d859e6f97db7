"""New responses taken up and loads withdrawn, against warehouses built at once."""

import uuid

import pytest
from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.functions.schemas import LINEAGE, SILVER_COLUMNS
from nimbus.operators import dimensions, facts, responses
from nimbus.plans import changes
from nimbus.plans.warehouse import Warehouse
from nimbus.session import work_dir
from nimbus.sources.tables import read_polls, read_responses

STAMP = facts.Stamp.new("test")


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, work_dir(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def rows(df, *without):
    return sorted((tuple(r) for r in df.drop(*without).collect()), key=str)


def assert_rebuilt(wh, landed):
    """All tables hold what a rebuild from `landed` gives, stamps of the facts aside."""
    silver = responses.silver_rows(landed)
    stored = wh.table(changes.SILVER_TABLE).select(*SILVER_COLUMNS)
    assert rows(stored) == rows(silver)
    bronze = responses.BRONZE_COLUMNS
    assert rows(wh.table(changes.BRONZE_TABLE).select(*bronze)) == rows(responses.bronze_rows(landed).select(*bronze))
    for table, expected in {
        changes.DIM_CITY_TABLE: dimensions.city_dimension(silver),
        changes.HOURLY_FACT_TABLE: facts.fact_hourly(silver, STAMP),
        changes.DAILY_FACT_TABLE: facts.fact_daily(silver, STAMP),
    }.items():
        rounded = [F.round(c, 6).alias(c) if t == "double" else F.col(c) for c, t in expected.dtypes]
        dropped = LINEAGE if table != changes.DIM_CITY_TABLE else []
        assert rows(wh.table(table).select(*rounded), *dropped) == rows(expected.select(*rounded), *dropped), table


def test_runs_take_up_new_responses_only(wh, spark, sf0001):
    landed = read_responses(spark, sf0001)
    middle = jobs.middle_load_time(landed)
    # The second run also gets loads older than some of the first, as late deliveries.
    late = F.crc32(F.col("load_run_id").cast("binary")) % 5 == 0
    first = landed.where((F.col("created_on") <= F.lit(middle)) & ~late)
    changes.load_new_responses(wh, first)
    assert_rebuilt(wh, first)
    hourly = wh.table(changes.HOURLY_FACT_TABLE)
    stamps = {tuple(r[:3]): r[3] for r in hourly.select(*changes.HOUR_KEYS, "load_run_id").collect()}
    written = {r.table_name: r.rows_written for r in changes.load_new_responses(wh, landed).collect()}
    assert_rebuilt(wh, landed)
    after = {tuple(r[:3]): r[3] for r in wh.table(changes.HOURLY_FACT_TABLE).select(*changes.HOUR_KEYS, "load_run_id").collect()}
    new = responses.silver_rows(landed).join(responses.silver_rows(first), "request_id", "left_anti")
    touched = {tuple(r) for r in facts.hourly_candidates(new).select(*changes.HOUR_KEYS).distinct().collect()}
    assert {k for k in after if after[k] != stamps.get(k)} == touched
    assert written[changes.HOURLY_FACT_TABLE] == len(touched) and written[changes.SILVER_TABLE] == new.count()
    assert {r.rows_written for r in changes.load_new_responses(wh, landed).collect()} == {0}


def test_a_stopped_run_is_finished_by_the_next(wh, spark, sf0001, monkeypatch):
    landed = read_responses(spark, sf0001)

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    for step in ("silver_from_bronze", "refresh_star_schema"):
        with monkeypatch.context() as patched:
            patched.setattr(changes, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                changes.load_new_responses(wh, landed)
    changes.load_new_responses(wh, landed)
    assert_rebuilt(wh, landed)


def test_withdrawn_loads_leave_no_trace(wh, spark, sf0001):
    polls = read_polls(spark, sf0001)
    changes.load_new_responses(wh, polls)
    loads = sorted({r[0] for r in polls.select("load_run_id").distinct().collect()})
    gone = [*loads[::7], "unknown", "it's"]
    kept = polls.where(~F.col("load_run_id").isin(gone))
    report = changes.withdraw_loads(wh, gone).collect()
    assert_rebuilt(wh, kept)
    lost = responses.silver_rows(polls).where(F.col("load_run_id").isin(gone))
    days = {tuple(r) for r in facts.calendar_rows(lost).select(*changes.DAY_KEYS).distinct().collect()}
    assert {(r.city_id, r.date_key_id) for r in report} == days
    assert all(r.hours_before >= r.hours_after >= 0 for r in report)
    stored = rows(wh.table(changes.HOURLY_FACT_TABLE))
    assert changes.withdraw_loads(wh, gone).count() == 0
    assert rows(wh.table(changes.HOURLY_FACT_TABLE)) == stored
    everything = changes.withdraw_loads(wh, loads).collect()
    assert {(r.hours_after, r.temperature_after) for r in everything} == {(0, None)}
    assert all(wh.table(table).count() == 0 for table in changes.CHANGED_TABLES)
