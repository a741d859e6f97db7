"""Malformed input that the jobs must set aside or decode to NULL, made up for these tests."""

import datetime as dt
import math

import pytest

from nimbus.functions.columns import parse_document
from nimbus.functions.schemas import RESPONSES_SCHEMA
from nimbus.operators import keys, models, responses

GOOD = '{"id":1,"dt":1704067200,"name":"x","main":{"temp":280.5}}'


@pytest.mark.parametrize(
    "body", [GOOD + " junk", GOOD + GOOD, GOOD + "," + GOOD, "{'id':1,'dt':2}", "null", "[1]", GOOD[:20], None]
)
def test_only_one_complete_object_decodes(spark, body):
    row = spark.createDataFrame([(body,)], "body string").select(parse_document("body").alias("d")).first()
    assert row.d is None


def test_wrong_types_are_null_and_the_rest_stays(spark):
    body = '{"id":1,"dt":2,"main":{"temp":"NaN","pressure":1000}}'
    d = spark.createDataFrame([(body,)], "body string").select(parse_document("body").alias("d")).first().d
    assert (d.id, d.dt, d.main.temp) == (1, 2, None)


def landed(spark, *bodies):
    at = dt.datetime(2024, 1, 1, 1)
    rows = [
        {"request_id": k, "load_run_id": "r", "created_on": at, "created_by": "t", "city_key": 1, "fetched_at": at,
         "http_status": 200, "body": body}
        for k, body in enumerate(bodies)
    ]
    return spark.createDataFrame(rows, RESPONSES_SCHEMA)


def test_absurd_observation_time_keeps_its_row(spark):
    rows = responses.silver_rows(landed(spark, GOOD, '{"id":1,"dt":99999999999999999}')).orderBy("dt").collect()
    assert [r.date for r in rows] == ["2024-01-01 00:00:00", None]


def test_ids_ending_in_a_line_separator_are_rejected(spark):
    cities = spark.createDataFrame([("12\u0085", "a"), ("12\u2028", "b"), ("012", "c")], "id string, name string")
    assert [r.city_id for r in keys.city_keys(cities).collect()] == [12]
    assert {r.reason for r in keys.rejected_city_keys(cities).collect()} == {"not_digits"}


def test_forecast_covers_every_city_and_follows_the_day(spark):
    curve = lambda h: 280.0 + 5 * math.sin(h / 24 * 6.283185)
    rows = [(c, f"2024010{1 + h // 24}", h % 24 + 1, curve(h)) for c in range(5) for h in range(60 + c)]
    rows.append((99, "20240101", 7, 290.0))
    hourly = spark.createDataFrame(rows, "city_id int, date_key_id string, time_id int, temp double")
    got = models.learned_temperature_forecast(hourly).collect()
    assert len(got) == 6 * 5 and {r.city_id for r in got} == {0, 1, 2, 3, 4, 99}
    known = [(r.predicted_temp, curve(r.time_id - 1)) for r in got if r.city_id != 99]
    model = sum(abs(a - b) for a, b in known) / len(known)
    day_mean = sum(abs(280.0 - b) for _, b in known) / len(known)
    assert model < day_mean / 2
