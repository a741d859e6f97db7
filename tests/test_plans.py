"""Physical plans stay on the JVM where they should and never window over a whole city.
Jobs that need their input several times compute it once."""

import re
import uuid

from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.operators import facts, models, responses
from nimbus.plans import changes, loads
from nimbus.plans.warehouse import Warehouse
from nimbus.session import work_dir
from nimbus.sources.tables import read_responses


def physical(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python(spark, sf0001):
    for name in ("flatten_silver_rows", "fact_hourly", "fact_daily", "dim_city", "hourly_profile"):
        df = jobs.silver(spark, sf0001) if name == "flatten_silver_rows" else getattr(jobs, name)(spark, sf0001)
        plan = physical(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_latest_row_picks_are_partial_aggregates(spark, sf0001):
    plan = physical(jobs.fact_hourly_rows(spark, sf0001))
    assert "partial_max_by" in plan


def test_series_windows_are_keyed_by_chunk(spark, sf0001):
    """A window keyed by city alone may only run over the one-row-per-chunk summary, which
    is ordered by the chunk column; every row-level window also carries the chunk key."""
    for name in ("hour_over_hour_change", "rolling_24h_mean_temp", "observation_gaps"):
        plan = physical(getattr(jobs, name)(spark, sf0001))
        specs = re.findall(r"Window \[.*?\], \[([^\]]*)\], \[([^\]]*)\]", plan)
        assert specs, name
        for keys, order in specs:
            parts = [k.strip() for k in keys.split(",") if k.strip()]
            assert parts, f"{name}: a window without partition keys"
            if all(k.startswith("city_id#") for k in parts):
                assert order.strip().startswith("_day"), f"{name}: city-wide window over rows: {order}"


def test_calendar_filter_needs_no_join(spark, sf0001):
    plan = physical(jobs.fact_daily_rows(spark, sf0001))
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" not in plan


def counted(spark, rows, column):
    """The rows with a count of how often a value of the column is computed."""
    count = spark.sparkContext.accumulator(0)

    def passed(value):
        count.add(1)
        return value

    return rows.withColumn(column, F.udf(passed, rows.schema[column].dataType)(column)), count


def test_clusters_read_each_observation_once(spark, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001)).checkpoint()
    rows, count = counted(spark, silver, "dt")
    assert models.climate_clusters(rows).count() > 0
    assert count.value == silver.count()


def test_learned_forecast_reads_each_hour_once(spark, sf0001):
    hourly = jobs.fact_hourly_rows(spark, sf0001).checkpoint()
    rows, count = counted(spark, hourly, "time_id")
    assert models.learned_temperature_forecast(rows).count() > 0
    assert count.value == hourly.where("temp IS NOT NULL").count()


def test_star_schema_reads_each_silver_row_once(spark, sf0001):
    silver = responses.silver_rows(read_responses(spark, sf0001)).checkpoint()
    rows, count = counted(spark, silver, "dt")
    wh = Warehouse(spark, work_dir(spark, "test-plans"), prefix=f"p{uuid.uuid4().hex[:8]}_")
    loads.rebuild_star_schema(wh, rows, facts.Stamp.new("t"), facts.Stamp.new("t"))
    assert count.value == silver.count()


def test_new_responses_are_moved_before_they_are_decoded(spark, sf0001):
    wh = Warehouse(spark, work_dir(spark, "test-plans"), prefix=f"p{uuid.uuid4().hex[:8]}_")
    rows = changes._new_responses(wh, read_responses(spark, sf0001))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.index("from_json") < plan.index("RebalancePartitions")


def test_quarantine_decodes_each_body_once(spark, sf0001):
    rows = responses.quarantine_rows(read_responses(spark, sf0001), "created_on")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1
