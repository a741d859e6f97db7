"""The key list against what the service reports: ids that no longer answer, and wrong attributes."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.operators import dimensions, responses
from nimbus.operators.keys import key_status

#: Listed and reported positions agree within this many degrees.
POSITION_TOLERANCE = 0.01


def canonical_names(names: DataFrame) -> DataFrame:
    """(name, canonical) per distinct name: composed accents (NFC), no white space around, lower case.

    Spark has no canonical composition, so names pass through Arrow, each distinct one once.
    """
    normalize = unicodedata.normalize

    def compose(batches):
        for batch in batches:
            canonical = [normalize("NFC", name).strip().lower() for name in batch["name"]]
            yield pd.DataFrame({"name": batch["name"], "canonical": canonical})

    return names.where("name is not null").distinct().mapInPandas(compose, "name string, canonical string")


def city_list_audit(cities: DataFrame, landed: DataFrame) -> DataFrame:
    """One row per valid key of the list: its status, and whether name, country and position agree.

    status is 'reported' when the service returned records of that id, 'redirected' when requests
    were answered with another city, 'failed' when none gave a usable response, else
    'never_requested'. An id may be listed several times; it is enough that one entry agrees. A
    comparison is NULL when no entry has the value or the city is not reported.
    """
    key, _ = key_status(F.col("id"))
    listed = cities.select(
        key.alias("city_id"), "name", F.col("country"), F.col("coord.lat").alias("lat"), F.col("coord.lon").alias("lon")
    ).where("city_id is not null")
    reported = dimensions.city_dimension(responses.silver_rows(landed)).select(
        F.col("city_id").alias("reported_id"),
        F.col("city_name").alias("reported_name"),
        F.col("country").alias("reported_country"),
        F.col("lat").cast("double").alias("reported_lat"),
        F.col("lon").cast("double").alias("reported_lon"),
    )
    answered = responses.usable_documents(landed).select("city_key").distinct().withColumn("answered", F.lit(True))
    requested = landed.select("city_key").distinct().join(answered, "city_key", "left")
    names = canonical_names(listed.select("name").unionByName(reported.select(F.col("reported_name").alias("name"))))
    reported_names = names.select(F.col("name").alias("reported_name"), F.col("canonical").alias("reported_canonical"))

    def near(a: str, b: str) -> Column:
        # A hair wider than stated: reported positions are 32-bit floats.
        return F.abs(F.col(a) - F.col(b)) <= POSITION_TOLERANCE + 1e-5

    compared = (
        listed.join(reported, F.col("city_id") == F.col("reported_id"), "left")
        .join(names, "name", "left")
        .join(reported_names, "reported_name", "left")
        .groupBy("city_id")
        .agg(
            F.max(F.col("reported_id").isNotNull()).alias("reported"),
            F.max(F.col("canonical") == F.col("reported_canonical")).alias("name_matches"),
            F.max(F.col("country") == F.col("reported_country")).alias("country_matches"),
            F.max(
                F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(), near("lat", "reported_lat") & near("lon", "reported_lon"))
            ).alias("position_matches"),
        )
    )
    status = (
        F.when(F.col("reported"), "reported")
        .when(F.col("answered"), "redirected")
        .when(F.col("city_key").isNotNull(), "failed")
        .otherwise("never_requested")
    )
    return compared.join(requested, F.col("city_id") == F.col("city_key"), "left").select(
        "city_id", status.alias("status"), "name_matches", "country_matches", "position_matches"
    )
