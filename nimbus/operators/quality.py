"""Data-quality views of the landed responses: redeliveries, statuses, staleness, lateness,
retired city ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.functions.columns import lag_seconds
from nimbus.operators.responses import usable_facts


def duplicate_deliveries(responses: DataFrame) -> DataFrame:
    """Request ids delivered more than once, with the number of copies and their load."""
    return (
        responses.groupBy("request_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("load_run_id").alias("load_run_id"))
        .where(F.col("copies") > 1)
    )


def response_status_daily(responses: DataFrame) -> DataFrame:
    """Distinct responses per UTC fetch day and HTTP status; timeouts (NULL) are a group."""
    return (
        responses.select("request_id", F.to_date("fetched_at").alias("fetch_date"), "http_status")
        .distinct()
        .groupBy("fetch_date", "http_status")
        .agg(F.count(F.lit(1)).alias("responses"))
    )


def _lags(responses: DataFrame) -> DataFrame:
    return usable_facts(responses, "load_run_id", "created_on", "fetched_at", "id", "dt").withColumn(
        "lag_s", lag_seconds(F.col("created_on"), F.col("dt"))
    )


def stale_observations(responses: DataFrame, threshold_s: float = 7200.0) -> DataFrame:
    """Usable responses observed more than `threshold_s` before their load ('stale') or
    later than their arrival ('future')."""
    future = F.col("dt") * F.lit(1_000_000) > F.unix_micros(F.col("fetched_at"))
    kind = F.when(future, "future").when(F.col("lag_s") > threshold_s, "stale")
    return (
        _lags(responses)
        .withColumn("kind", kind)
        .where(F.col("kind").isNotNull())
        .select("request_id", F.col("id").alias("city_id"), "dt", "created_on", "lag_s", "kind")
    )


def exact_quantile(
    df: DataFrame, keys: Sequence[str], value: str, q: float, name: str
) -> DataFrame:
    """The ceil(q * n)-th smallest `value` per group, exactly, without sorting a group.

    Values are first counted per (group, value), a map-side combined aggregate, and the
    running count is then taken over the distinct values only. A group with many rows
    but few distinct values (a hot load or city) never reaches one task whole.
    """
    keys = list(keys)
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*keys)
    ranked = hist.withColumns(
        {"_cum": F.sum("_n").over(running), "_total": F.sum("_n").over(whole)}
    )
    target = F.greatest(F.ceil(F.lit(q) * F.col("_total")), F.lit(1))
    return ranked.where(F.col("_cum") >= target).groupBy(*keys).agg(F.min(value).alias(name))


def lateness_by_load(responses: DataFrame, stale_s: float = 7200.0) -> DataFrame:
    """Per load with usable rows: count, lower median and maximum lag, and stale count."""
    lags = _lags(responses)
    summary = lags.groupBy("load_run_id").agg(
        F.count(F.lit(1)).alias("usable_rows"),
        F.max("lag_s").alias("max_lag_s"),
        F.count(F.when(F.col("lag_s") > stale_s, 1)).alias("stale_rows"),
    )
    median = exact_quantile(lags, ["load_run_id"], "lag_s", 0.5, "median_lag_s")
    return summary.join(median, "load_run_id").select(
        "load_run_id", "usable_rows", "median_lag_s", "max_lag_s", "stale_rows"
    )


def city_id_redirects(responses: DataFrame) -> DataFrame:
    """Requested keys answered with a different city id: counts, first and last sighting."""
    rows = usable_facts(responses, "city_key", "fetched_at", F.col("_doc.id").cast("bigint").alias("city_id"))
    return (
        rows.where(F.col("city_id") != F.col("city_key"))
        .groupBy("city_key", "city_id")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def connected_components(
    spark: SparkSession, edges: DataFrame, src: str, dst: str
) -> DataFrame:
    """Smallest vertex id of each connected component of an undirected edge list.

    Min-label propagation with pointer jumping: every round a vertex takes the smallest
    label among itself and its neighbours, then the label of that label, so chains
    collapse in a logarithmic number of rounds. Each round's labels are checkpointed to
    the shared checkpoint folder, which cuts the lineage and survives lost executors.
    """
    from nimbus.session import checkpoint_dir

    checkpoint_dir(spark)
    a = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    links = a.unionByName(a.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    links = links.where(F.col("a") != F.col("b")).checkpoint()
    labels = edges.select(F.col(src).alias("v")).unionByName(edges.select(F.col(dst).alias("v")))
    labels = labels.distinct().select("v", F.col("v").alias("label")).checkpoint()
    while True:
        from_neighbours = links.join(labels, links.b == labels.v).select(
            links.a.alias("v"), labels.label
        )
        step = labels.unionByName(from_neighbours).groupBy("v").agg(F.min("label").alias("label"))
        parent = step.select(F.col("v").alias("p"), F.col("label").alias("plabel"))
        jumped = step.join(parent, step.label == parent.p, "left").select(
            "v", F.least("label", F.coalesce("plabel", "label")).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = (
            jumped.join(labels.withColumnRenamed("label", "old"), "v")
            .where(F.col("label") != F.col("old"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            return labels


def canonical_city_ids(spark: SparkSession, redirects: DataFrame) -> DataFrame:
    """Resolve chains of retired city ids: each linked id maps to the smallest id of its
    group. Ids that appear in no redirect are absent."""
    labels = connected_components(spark, redirects, "city_key", "city_id")
    return labels.select(
        F.col("v").cast("bigint").alias("city_id"), F.col("label").cast("bigint").alias("canonical_id")
    )
