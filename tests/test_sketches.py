"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.functions.columns import date_key
from nimbus.sources.tables import read_responses


def test_distinct_cities_estimate(spark, sf001):
    got = {r.date_key_id: r.cities_estimate for r in jobs.approx_distinct_cities_daily(spark, sf001).collect()}
    obs = jobs._observations(spark, sf001).withColumn("date_key_id", date_key(F.col("dt")))
    exact = {r.date_key_id: r.n for r in obs.groupBy("date_key_id").agg(F.count_distinct("city_id").alias("n")).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert got[day] == n
        else:
            assert abs(got[day] - n) <= 0.15 * n


def test_temperature_quantiles_rank_error(spark, sf001):
    got = jobs.approx_temperature_quantiles(spark, sf001).collect()
    obs = jobs._observations(spark, sf001).where(F.col("temp").isNotNull())
    obs = obs.join(jobs.dim_city(spark, sf001).select("city_id", F.col("country").alias("c")), "city_id", "left")
    ts = F.timestamp_seconds("dt")
    grouped = obs.groupBy(F.col("c").alias("country"), F.year(ts).alias("year"), F.month(ts).alias("month")).agg(
        F.sort_array(F.collect_list(F.col("temp").cast("double"))).alias("temps")
    )
    temps = {(r.country, r.year, r.month): r.temps for r in grouped.collect()}
    for r in got:
        values = temps[(r.country, r.year, r.month)]
        n = len(values)
        assert r.observations == n
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_requested_keys_bounds(spark, sf001):
    got = {r.city_key: r.requests_estimate for r in jobs.approx_top_requested_keys(spark, sf001).collect()}
    landed = read_responses(spark, sf001).select("request_id", "city_key").distinct()
    total = landed.count()
    exact = {r.city_key: r["count"] for r in landed.groupBy("city_key").count().collect()}
    for key, n in exact.items():
        if n > 0.01 * total:
            assert key in got
        if n < 0.005 * total:
            assert key not in got
    for key, estimate in got.items():
        assert exact[key] <= estimate <= exact[key] + math.ceil(0.001 * total)


def test_lag_quantiles_rank_error(spark, sf001):
    from nimbus.operators import quality

    lags = quality._lags(read_responses(spark, sf001))
    by_load = {
        r.load_run_id: sorted(r.v)
        for r in lags.groupBy("load_run_id").agg(F.collect_list("lag_s").alias("v")).collect()
    }
    for r in jobs.approx_lag_quantiles(spark, sf001).collect():
        values = by_load[r.load_run_id]
        n = len(values)
        assert r.usable_rows == n
        for q, v in ((0.5, r.p50_lag_s), (0.95, r.p95_lag_s), (0.99, r.p99_lag_s)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1
