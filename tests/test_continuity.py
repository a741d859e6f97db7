"""Freshness, complete series, fact history and the city list audit, against plain Python."""

import datetime as dt
import json
import unicodedata

import pytest
from pyspark.sql import functions as F

from nimbus import jobs
from nimbus.functions.schemas import CITIES_SCHEMA, LINEAGE, RESPONSES_SCHEMA
from nimbus.operators import city_audit, continuity, facts, responses
from nimbus.sources.tables import read_polls

START = dt.datetime(2024, 3, 4)


def polls(spark, observed: dict[int, list[tuple]], status: int = 200):
    """One response per (load hour, observation hour, temperature) of each city, made up for the test."""
    rows = []
    for city, points in observed.items():
        for load, hour, temp in points:
            at = START + dt.timedelta(hours=load)
            seen = int((START + dt.timedelta(hours=hour)).replace(tzinfo=dt.timezone.utc).timestamp())
            body = json.dumps({"id": city, "dt": seen, "main": {"temp": temp}})
            rows.append((len(rows), f"load {load}", at, "test", city, at + dt.timedelta(seconds=5), status, body))
    return spark.createDataFrame(rows + rows[:2], RESPONSES_SCHEMA)


def test_freshness_of_every_load(spark, sf0001):
    table = read_polls(spark, sf0001)
    rows = [r for r in table.distinct().collect()]

    def observed(row):
        try:
            body = json.loads(row.body or "")
        except ValueError:
            return None
        known = isinstance(body, dict) and type(body.get("id")) is int and type(body.get("dt")) is int
        arrived = row.fetched_at.replace(tzinfo=dt.timezone.utc).timestamp()
        return body["dt"] if known and row.http_status == 200 and body["dt"] <= arrived else None

    seen = [(r.city_key, r.created_on, observed(r)) for r in rows]
    expected = {}
    for load, at, city in {(r.load_run_id, r.created_on, r.city_key) for r in rows}:
        times = [d for c, t, d in seen if c == city and t <= at and d is not None]
        age = (at - dt.datetime(1970, 1, 1)) / dt.timedelta(seconds=1) - max(times) if times else None
        expected[load, at, city] = (max(times, default=None), age is None or age > 21600, age)
    found = continuity.load_freshness(table).collect()
    assert len(found) == len(expected)
    for row in found:
        latest, silent, age = expected[row.load_run_id, row.created_on, row.city_key]
        assert (row.latest_dt, row.silent) == (latest, silent)
        assert row.age_s == (None if age is None else pytest.approx(age))
    assert {r.silent for r in found} == {True, False}


def test_gaps_of_six_hours_are_filled_and_longer_ones_marked(spark):
    table = polls(spark, {1: [(9, 0, 280.0), (9, 1, 281.0), (40, 8, 288.0), (40, 16, 270.0)], 2: [(1, 22, 290.0)], 3: [(1, 1, None)]})
    rows = facts.fact_hourly(responses.silver_rows(table), facts.Stamp.new())
    series = {(r.city_id, r.hour): (r.temp, r.source) for r in continuity.complete_hourly_series(rows).collect()}
    hours = [series.pop((1, START + dt.timedelta(hours=h))) for h in range(17)]
    assert [source for _, source in hours] == [
        "observed", "observed", *["interpolated"] * 6, "observed", *["missing"] * 7, "observed",
    ]
    assert [temp for temp, _ in hours[1:9]] == pytest.approx([281 + k for k in range(8)])
    assert [temp for temp, _ in hours[9:16]] == [None] * 7
    assert series == {(2, START + dt.timedelta(hours=22)): (290.0, "observed")}


def test_history_gives_the_fact_of_any_time(spark, sf0001):
    silver = responses.silver_rows(read_polls(spark, sf0001)).checkpoint()
    history = continuity.hourly_fact_history(silver).checkpoint()
    loads = sorted(r[0] for r in silver.select("created_on").distinct().collect())
    for at in (loads[0], loads[len(loads) // 2], loads[-1]):
        then = facts.fact_hourly(silver.where(F.col("created_on") <= F.lit(at)), facts.Stamp.new()).drop(*LINEAGE)
        current = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert sorted(map(str, current.select(*then.columns).collect())) == sorted(map(str, then.collect()))


def test_backtest_scores_forecasts_by_default(spark, sf0001):
    scores = jobs.forecast_backtest_default_cutoff(spark, sf0001).collect()
    assert scores and all(s.abs_error == pytest.approx(abs(s.forecast_temp - s.actual_temp)) for s in scores if s.abs_error is not None)


def test_city_list_audit(spark):
    listed = lambda name, country="DE", lat=50.0, lon=8.0: (name, None, country, (lon, lat), None)
    composed = "Zürich"
    cities = spark.createDataFrame(
        [
            ("1", *listed(" " + unicodedata.normalize("NFD", composed.upper()))),
            ("01", *listed("other", "FR", 51.0)),
            ("1", *listed("other", "FR", 51.0)),
            ("2", *listed("Rome", "IT", None)),
            ("3", *listed("retired")),
            ("4", *listed("failing")),
            ("5", *listed(None)),
            ("no id", *listed("Rome")),
        ],
        CITIES_SCHEMA,
    )
    at = START
    body = lambda city, name: json.dumps({"id": city, "dt": 1709510400, "name": name, "sys": {"country": "DE"}, "coord": {"lat": 50.01, "lon": 8}})
    answers = [(1, 200, body(1, composed)), (2, 200, body(2, "Roma")), (3, 200, body(1, composed)), (4, 404, "{}")]
    landed = spark.createDataFrame(
        [(k, "load", at, "test", city, at, status, text) for k, (city, status, text) in enumerate(answers)], RESPONSES_SCHEMA
    )
    found = {r.city_id: tuple(r)[1:] for r in city_audit.city_list_audit(cities, landed).collect()}
    assert found == {
        1: ("reported", True, True, True),
        2: ("reported", False, False, None),
        3: ("redirected", None, None, None),
        4: ("failed", None, None, None),
        5: ("never_requested", None, None, None),
    }
