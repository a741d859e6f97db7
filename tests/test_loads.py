"""Table-writing jobs in fresh warehouses: audited loads, merges, backfill, overwrite,
export, resumable silver and the whole run."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.functions.schemas import HOURLY_FACT_COLUMNS, SILVER_COLUMNS
from nimbus.operators import dimensions, facts, forecast, responses
from nimbus.plans import loads
from nimbus.plans.audit import audited_load
from nimbus.plans.warehouse import DAILY_FACT_TABLE, DIM_CITY_TABLE, Warehouse
from nimbus.session import work_dir
from nimbus.sources.tables import read_cities, read_responses

UTC = dt.timezone.utc


@pytest.fixture()
def wh(spark):
    return Warehouse(spark, work_dir(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_")


def stamp(author="tester"):
    return facts.Stamp(str(uuid.uuid4()), dt.datetime(2024, 6, 1, 12, tzinfo=UTC), author)


def without_lineage(df):
    return sorted(tuple(r) for r in df.drop("load_run_id", "created_on", "created_by").collect())


def events(wh, run_id):
    return [
        (r.status, r.start_date_time, r.end_date_time, r.comments, r.created_by)
        for r in wh.run_log().where(F.col("id") == run_id).orderBy("logged_at").collect()
    ]


def test_audited_append_stamps_logs_and_returns_stored_rows(spark, wh, sf0001):
    landed = read_responses(spark, sf0001)
    s = stamp("ops'etl")
    stored = audited_load(
        wh, "PROCESSED", "weather_silver", lambda watch: responses.silver_rows(landed), s,
        range_expr=F.timestamp_seconds("dt"),
    )
    rows = stored.collect()
    assert len(rows) == responses.silver_rows(landed).count()
    assert {(r.load_run_id, r.created_by) for r in rows} == {(s.run_id, "ops'etl")}
    log = events(wh, s.run_id)
    assert [e[0] for e in log] == ["EXTRACTING", "COMPLETED"]
    dts = [r.dt for r in rows]
    assert log[1][1] == dt.datetime.fromtimestamp(min(dts), UTC).replace(tzinfo=None)
    assert log[1][2] == dt.datetime.fromtimestamp(max(dts), UTC).replace(tzinfo=None)
    assert log[1][4] == "ops'etl"


def test_empty_load_completes_with_null_range(spark, wh, sf0001):
    landed = read_responses(spark, sf0001).where(F.lit(False))
    s = stamp()
    stored = audited_load(
        wh, "PROCESSED", "weather_silver", lambda watch: responses.silver_rows(landed), s,
        range_expr=F.timestamp_seconds("dt"),
    )
    assert stored.count() == 0
    assert events(wh, s.run_id)[-1][:3] == ("COMPLETED", None, None)


def test_failing_load_logs_failure_and_reraises(spark, wh):
    def broken(watch):
        raise RuntimeError("upstream table missing")

    s = stamp()
    with pytest.raises(RuntimeError, match="upstream table missing"):
        audited_load(wh, "FACT", "fact.daily_weather_data", broken, s, range_expr=F.lit(None))
    log = events(wh, s.run_id)
    assert [e[0] for e in log] == ["EXTRACTING", "FAILED"]
    assert "upstream table missing" in log[1][3]


def test_evolve_overwrite_is_forecast_of_hourly_fact_and_repeatable(spark, wh, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001))
    s = stamp()
    loads.load_hourly_fact(wh, silver, s)
    expected = sorted(tuple(r) for r in forecast.forecast(facts.fact_hourly(silver, s)).collect())
    first = sorted(tuple(r) for r in loads.evolve_overwrite(wh).select(*forecast.FORECAST_COLUMNS).collect())
    second = sorted(tuple(r) for r in loads.evolve_overwrite(wh).select(*forecast.FORECAST_COLUMNS).collect())
    assert first == expected
    assert second == expected


def test_merge_hourly_fact_equals_full_rebuild(spark, wh, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001))
    cutoff = silver.agg(F.percentile_approx("created_on", 0.5)).first()[0]
    loads.load_hourly_fact(wh, silver.where(F.col("created_on") <= cutoff), stamp())
    merged = loads.merge_hourly_fact(wh, silver.where(F.col("created_on") > cutoff), stamp())
    assert without_lineage(merged.select(*HOURLY_FACT_COLUMNS)) == without_lineage(
        facts.fact_hourly(silver, stamp())
    )


def test_merge_city_dimension_equals_full_rebuild(spark, wh, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001))
    cutoff = silver.agg(F.percentile_approx("created_on", 0.5)).first()[0]
    wh.create_from_ddl(DIM_CITY_TABLE)
    early = dimensions.city_dimension(silver.where(F.col("created_on") <= cutoff))
    wh.insert_by_position(DIM_CITY_TABLE, early.select(*dimensions.DIM_CITY_COLUMNS))
    merged = loads.merge_city_dimension(wh, silver.where(F.col("created_on") > cutoff))
    assert sorted(map(tuple, merged.select(*dimensions.DIM_CITY_COLUMNS).collect())) == sorted(
        map(tuple, dimensions.city_dimension(silver).collect())
    )


def test_backfill_replaces_only_its_dates(spark, wh, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001))
    first, second = stamp(), stamp()
    loads.load_daily_fact(wh, silver, first)
    before = {(r.date_key_id, r.city_id): r for r in wh.table(DAILY_FACT_TABLE).collect()}
    keys_ = sorted({k[0] for k in before})
    lo, hi = keys_[len(keys_) // 3], keys_[2 * len(keys_) // 3]
    loads.backfill_daily_dates(wh, silver, lo, hi, second)
    after = {(r.date_key_id, r.city_id): r for r in wh.table(DAILY_FACT_TABLE).collect()}
    assert after.keys() == before.keys()
    for key, row in after.items():
        inside = lo <= key[0] <= hi
        assert row.load_run_id == (second.run_id if inside else first.run_id)
        if not inside:
            assert row == before[key]


def test_export_replaces_folder_content(spark, sf0001):
    daily = facts.fact_daily(responses.silver_rows(read_responses(spark, sf0001)), stamp())
    folder = work_dir(spark, "test-export")
    loads.export_daily_fact_files(spark, daily, folder)
    again = loads.export_daily_fact_files(spark, daily.where(F.col("city_id") % 2 == 0), folder)
    assert again.count() == daily.where(F.col("city_id") % 2 == 0).count()
    assert again.select("date_key_id").distinct().count() > 1


def committed(wh) -> list[tuple]:
    return sorted(map(tuple, loads.incremental_silver(wh).select(*SILVER_COLUMNS).collect()))


def test_resume_silver_load_finds_late_loads_and_equal_start_times(spark, wh, sf0001):
    landed = read_responses(spark, sf0001)
    every = [r[0] for r in landed.select("load_run_id").distinct().orderBy("load_run_id").collect()]
    same_start = landed.withColumn("created_on", F.lit("2024-01-05 00:00:00").cast("timestamp"))
    early = same_start.where(F.col("load_run_id").isin(every[::2]))
    assert loads.resume_silver_load(wh, early) == len(every[::2])
    assert loads.resume_silver_load(wh, same_start) == len(every[1::2])
    assert loads.resume_silver_load(wh, same_start) == 0
    assert committed(wh) == sorted(map(tuple, responses.silver_rows(same_start).collect()))


def test_resume_silver_load_after_a_stop_before_the_record(spark, wh, sf0001, monkeypatch):
    landed = read_responses(spark, sf0001)
    loads.resume_silver_load(wh, landed.limit(0))
    assert committed(wh) == []

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "record_silver_loads", stop)
        with pytest.raises(RuntimeError):
            loads.resume_silver_load(wh, landed)
    assert committed(wh) == []
    assert loads.resume_silver_load(wh, landed) > 0
    assert committed(wh) == sorted(map(tuple, responses.silver_rows(landed).collect()))


def test_rebuild_star_schema_twice_gives_same_counts(spark, wh, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001))
    first = sorted(map(tuple, loads.rebuild_star_schema(wh, silver, stamp(), stamp()).collect()))
    second = sorted(map(tuple, loads.rebuild_star_schema(wh, silver, stamp(), stamp()).collect()))
    assert first == second
    counts = dict(first)
    assert counts["dim.dim_date"] == 731 and counts["dim.dim_time"] == 24


def test_end_to_end_load_twice_counts_alike(spark, wh, sf0001):
    run = lambda: loads.end_to_end_load(wh, read_cities(spark, sf0001), read_responses(spark, sf0001))
    stages = lambda report: sorted(tuple(r)[:1] + tuple(r)[3:] for r in report.collect())
    assert stages(run()) == stages(run())


def test_end_to_end_load(spark, wh, sf0001):
    report = loads.end_to_end_load(wh, read_cities(spark, sf0001), read_responses(spark, sf0001))
    rows = {r.stage: r for r in report.collect()}
    assert set(rows) == {"bronze", "silver", "hourly", "daily"}
    assert {r.status for r in rows.values()} == {"COMPLETED"}
    landed = read_responses(spark, sf0001)
    assert rows["bronze"].row_count == landed.select("request_id").distinct().count()
    assert rows["silver"].row_count == responses.silver_rows(landed).count()
    assert wh.run_log().count() == 8


def test_job_wrappers_write_in_fresh_warehouses(spark, sf0001):
    assert jobs.ingest_bronze(spark, sf0001).count() == read_responses(spark, sf0001).select(
        "request_id"
    ).distinct().count()


def test_fact_finds_the_labels_of_its_time_step(spark, sf0001):
    rows = jobs.fact_by_time_step(spark, sf0001).collect()
    silver = {(r.city_id, r.date): r.dt for r in jobs.silver(spark, sf0001).collect()}
    assert rows and len({(r.city_id, r.date_key_id, r.time_id) for r in rows}) == len(rows)
    for r in rows:
        quarter = silver[r.city_id, r.date] % 86400 // 900
        assert (r.time_id, r.time) == (quarter + 1, f"{quarter // 4:02d}:{quarter % 4 * 15:02d}:00")
    hourly = jobs.fact_by_time_step(spark, sf0001, "1 hour").drop("time")
    assert without_lineage(hourly) == without_lineage(jobs.fact_hourly(spark, sf0001))


def test_replies_are_fetched_once_and_reach_silver(spark, wh):
    def fetch(key):  # made-up replies: even keys fail
        return (200, '{"id":%d,"dt":1704067200}' % key) if key % 2 else (503, None)

    first, second = stamp(), stamp()
    keys = spark.createDataFrame([(k,) for k in range(1, 7)], "city_id int")
    rows = loads.fetch_to_silver(wh, keys, fetch, first, second, backoff_s=0.0).collect()
    assert {(r.city_key, r.attempts, r.in_silver) for r in rows} == {(k, 3 - k % 2 * 2, k % 2 == 1) for k in range(1, 7)}
    assert [e[0] for e in events(wh, first.run_id) + events(wh, second.run_id)] == ["EXTRACTING", "COMPLETED"] * 2
