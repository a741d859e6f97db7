"""Learned models over the facts: climate clusters of cities and a temperature model for the
next hours."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.functions.columns import epoch_ts
from nimbus.session import checkpoint_dir

PROFILE_MEASURES = ["temp", "humidity", "pressure"]


def climate_profiles(obs: DataFrame) -> DataFrame:
    """Per city: mean temperature, humidity and pressure of each calendar month.

    Months without observations take the city's overall mean, so every city has the
    same 36 features. One row per city.
    """
    month = F.month(epoch_ts(F.col("dt")))
    monthly = (
        obs.withColumn("month", month)
        .groupBy("city_id")
        .pivot("month", list(range(1, 13)))
        .agg(*[F.avg(m).alias(m) for m in PROFILE_MEASURES])
    )
    overall = obs.groupBy("city_id").agg(*[F.avg(m).alias(f"all_{m}") for m in PROFILE_MEASURES])
    joined = monthly.join(overall, "city_id")
    features = {
        f"{m}_{mo}": F.coalesce(F.col(f"{mo}_{m}"), F.col(f"all_{m}"))
        for m in PROFILE_MEASURES
        for mo in range(1, 13)
    }
    return joined.select(
        "city_id",
        *[c.alias(n) for n, c in features.items()],
        *[F.col(f"all_{m}").alias(f"avg_{m}") for m in PROFILE_MEASURES],
    ).where(
        F.col("avg_temp").isNotNull()
        & F.col("avg_humidity").isNotNull()
        & F.col("avg_pressure").isNotNull()
    )


def climate_clusters(obs: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Group cities by climate profile with k-means on standardised monthly means.

    Returns city_id, cluster (0 to k-1) and the city's overall means. Training runs
    distributed in MLlib; the model is k centres of 36 features.
    """
    checkpoint_dir(obs.sparkSession)
    # Two kinds of means read the observations, and training reads the profiles many times.
    stored = obs.select("city_id", "dt", *PROFILE_MEASURES).checkpoint()
    profiles = climate_profiles(stored).checkpoint()
    feature_cols = [f"{m}_{mo}" for m in PROFILE_MEASURES for mo in range(1, 13)]
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(profiles)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(vectors)
    data = scaled.transform(vectors)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(data)
    return model.transform(data).select(
        "city_id", F.col("cluster").cast("int"), "avg_temp", "avg_humidity", "avg_pressure"
    )


#: Hours over which a past temperature loses most of its bearing on the next.
MEMORY_HOURS = 6.0


def _with_features(rows: DataFrame) -> DataFrame:
    """Features of a temperature `gap` hours after a known one. All but the known temperature
    vanish as the gap does, so the model starts from it."""
    fade = 1 - F.exp(-F.col("gap") / MEMORY_HOURS)
    angle = lambda hour: 2 * math.pi * F.pmod(hour, F.lit(24)) / 24
    before, after = angle(F.col("hour_index")), angle(F.col("hour_index") + F.col("gap"))
    features = {
        "fade": fade,
        "fading_temp": fade * F.col("temp"),
        "sin_before": fade * F.sin(before),
        "cos_before": fade * F.cos(before),
        "sin_after": fade * F.sin(after),
        "cos_after": fade * F.cos(after),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        rows.withColumns(features)
    )


def learned_temperature_forecast(hourly: DataFrame, hours: int = 5) -> DataFrame:
    """Predict each city's temperature for the `hours` hours after its last observed hour.

    One linear model serves all cities: it learns how far a temperature moves from the last
    known one, given the hours between them and both times of day. A city with a single
    observation is therefore predicted like any other. Columns: city_id, date_key_id,
    time_id, predicted_temp. Cities without a temperature have no rows.
    """
    day = F.unix_date(F.to_date(F.col("date_key_id"), "yyyyMMdd")).cast("bigint")
    rows = hourly.where(F.col("temp").isNotNull()).select(
        F.col("city_id").cast("int"),
        (day * 24 + F.col("time_id") - 1).alias("hour_index"),
        F.col("temp").cast("double"),
    )
    checkpoint_dir(hourly.sparkSession)
    rows = rows.checkpoint()  # read for both kinds of pairs, by each pass of the fit and for the latest hour
    # At most 24 rows per city and calendar day, whatever the volume of raw data.
    following = Window.partitionBy("city_id").orderBy("hour_index")
    pairs = rows.select(
        "*",
        (F.lead("hour_index").over(following) - F.col("hour_index")).alias("gap"),
        (F.lead("temp").over(following) - F.col("temp")).alias("change"),
    ).where(F.col("gap") <= 24)
    # No time, no change: known without data, and enough to fit when no city has a pair.
    still = rows.select("*", F.lit(0).cast("bigint").alias("gap"), F.lit(0.0).alias("change"))
    model = LinearRegression(
        featuresCol="features", labelCol="change", fitIntercept=False, regParam=1e-3
    ).fit(_with_features(pairs.unionByName(still)))
    latest = rows.groupBy("city_id").agg(
        F.max("hour_index").alias("hour_index"), F.max_by("temp", "hour_index").alias("temp")
    )
    ahead = latest.withColumn("gap", F.explode(F.sequence(F.lit(1).cast("bigint"), F.lit(hours).cast("bigint"))))
    hour = F.col("hour_index") + F.col("gap")
    return model.transform(_with_features(ahead)).select(
        "city_id",
        F.date_format(F.date_from_unix_date(F.floor(hour / 24).cast("int")), "yyyyMMdd").alias("date_key_id"),
        (F.pmod(hour, F.lit(24)) + 1).cast("int").alias("time_id"),
        (F.col("temp") + F.col("prediction")).alias("predicted_temp"),
    )
