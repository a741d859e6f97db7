"""Approximate aggregates with mergeable, bounded-memory sketches.

Each sketch keeps a fixed amount of state per group whatever the group's size, and the
partial states are merged after the shuffle, so a hot group costs no more memory than
a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nimbus.functions.columns import date_key, epoch_ts
from nimbus.operators.climate import with_city_country

# HyperLogLog register count exponent: 2^14 registers, about 0.8% relative error, and
# exact counting (list mode) for small sets.
HLL_LG_K = 14
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_cities_daily(obs: DataFrame) -> DataFrame:
    """Estimated number of distinct cities reporting each UTC day (HLL sketch)."""
    return (
        obs.withColumn("date_key_id", date_key(F.col("dt")))
        .groupBy("date_key_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("city_id", HLL_LG_K)).alias("cities_estimate"))
    )


def approx_temperature_quantiles(obs: DataFrame, city_dim: DataFrame) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile temperature per country and month."""
    ts = epoch_ts(F.col("dt"))
    q = F.percentile_approx(F.col("temp").cast("double"), [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        with_city_country(obs.drop("country").where(F.col("temp").isNotNull()), city_dim)
        .withColumns({"year": F.year(ts), "month": F.month(ts)})
        .groupBy("country", "year", "month")
        .agg(F.count(F.lit(1)).alias("observations"), q.alias("q"))
        .select(
            "country",
            "year",
            "month",
            "observations",
            F.col("q")[0].alias("p10"),
            F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p90"),
        )
    )


def approx_lag_quantiles(lags: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile lag per load, with the exact count."""
    q = F.percentile_approx("lag_s", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        lags.groupBy("load_run_id")
        .agg(F.count(F.lit(1)).alias("usable_rows"), q.alias("q"))
        .select(
            "load_run_id",
            "usable_rows",
            F.col("q")[0].alias("p50_lag_s"),
            F.col("q")[1].alias("p95_lag_s"),
            F.col("q")[2].alias("p99_lag_s"),
        )
    )


def top_requested_keys(responses: DataFrame, share: float = 0.0075) -> DataFrame:
    """City keys requested in more than `share` of all distinct requests, with counts.

    Counting per key is a map-side combined aggregate whose state is one counter per
    key, so the counts are exact at sketch cost; the total is one scalar aggregate.
    With the default share every key above 1% of requests is reported and none below
    0.5%.
    """
    requests = responses.select("request_id", "city_key").distinct()
    total = requests.agg(F.count(F.lit(1))).first()[0]
    return (
        requests.groupBy("city_key")
        .agg(F.count(F.lit(1)).alias("requests_estimate"))
        .where(F.col("requests_estimate") > F.lit(share * total))
    )
