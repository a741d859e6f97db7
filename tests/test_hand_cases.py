"""Small hand-made inputs with known answers, for each as-written quirk in both
modes, and for the decoding and key rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from nimbus.functions.schemas import RESPONSES_SCHEMA, SILVER_COLUMNS
from nimbus.operators import dimensions, facts, forecast, keys, responses

UTC = dt.timezone.utc
STAMP = facts.Stamp("run-test", dt.datetime(2024, 6, 1, tzinfo=UTC), "tester")


def ts(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def silver_frame(spark, rows):
    """Silver rows from (request_id, city_id, date, created_on, temp, wind_deg, wind_gust)."""
    data = []
    for request_id, city, date, created, temp, deg, gust in rows:
        seconds = int(ts(date).timestamp())
        data.append(
            {
                "request_id": request_id,
                "dt": seconds,
                "date": date,
                "city_id": city,
                "temp": float(temp),
                "wind_deg": deg,
                "wind_gust": None if gust is None else float(gust),
                "load_run_id": "load",
                "created_on": ts(created),
                "created_by": "loader",
            }
        )
    schema = (
        "request_id bigint, dt bigint, date string, city_id int, city_name string, timezone int, "
        "country string, lat float, lon float, temp float, temp_min float, temp_max float, "
        "pressure int, humidity int, visibility int, wind_speed float, wind_deg int, "
        "wind_gust float, clouds_all float, load_run_id string, created_on timestamp, "
        "created_by string"
    )
    full = [{c: r.get(c) for c in SILVER_COLUMNS} for r in data]
    return spark.createDataFrame(full, schema)


FACT_ROWS = [
    (1, 1, "2024-01-01 00:10:00", "2024-01-01 06:00:00", 280, 350, None),  # a
    (2, 1, "2024-01-01 05:10:00", "2024-01-01 06:00:00", 282, 10, 4),  # b
    (3, 1, "2024-01-01 05:40:00", "2024-01-02 00:00:00", 284, 20, 6),  # c
    (4, 1, "2024-01-01 23:15:00", "2024-01-02 00:00:00", 286, 40, None),  # d
    (5, 2, "2024-01-01 05:20:00", "2024-01-01 06:00:00", 290, 180, None),  # e
    (6, 1, "2024-01-02 05:05:00", "2024-01-02 06:00:00", 270, 90, 2),  # f
    (7, 2, "2025-01-01 05:00:00", "2025-01-01 06:00:00", 300, 200, 1),  # g, outside the calendar
]
LETTER = {280: "a", 282: "b", 284: "c", 286: "d", 290: "e", 270: "f", 300: "g"}


def picked(df):
    return sorted((LETTER[round(r.temp)], r.time_id) for r in df.collect())


def test_hourly_fact_corrected(spark):
    out = facts.fact_hourly(silver_frame(spark, FACT_ROWS), STAMP)
    assert picked(out) == [("a", 1), ("c", 6), ("d", 24), ("e", 6), ("f", 6)]
    stamps = {(r.load_run_id, r.created_by) for r in out.collect()}
    assert stamps == {("run-test", "tester")}


def test_hourly_fact_as_written(spark):
    out = facts.fact_hourly_as_written(silver_frame(spark, FACT_ROWS), STAMP)
    assert picked(out) == [("d", 23), ("e", 5), ("f", 5)]


def _daily(df):
    return sorted(
        (r.city_id, r.date_key_id, r.avg_temperature, r.avg_wind_deg, r.avg_wind_gust)
        for r in df.collect()
    )


def test_daily_fact_corrected(spark):
    out = _daily(facts.fact_daily(silver_frame(spark, FACT_ROWS), STAMP))
    assert out == [
        (1, "20240101", 283.0, 105.0, 5.0),
        (1, "20240102", 270.0, 90.0, 2.0),
        (2, "20240101", 290.0, 180.0, None),
    ]


def test_daily_fact_as_written(spark):
    out = _daily(facts.fact_daily_as_written(silver_frame(spark, FACT_ROWS), STAMP))
    assert out == [
        (1, "20240101", 283.0, 105.0, 5.0),
        (1, "20240101", 283.0, 105.0, 5.0),
        (1, "20240102", 270.0, 90.0, 2.0),
    ]


def hourly_frame(spark):
    rows = []
    for i, hour in enumerate(range(18, 24)):
        rows.append(
            (hour, "20240101", 7, 280.0 + i, 1000 + i, "run-1", ts("2024-01-02 00:00:00"), "me",
             f"2024-01-01 {hour - 1:02d}:30:00")
        )
    schema = (
        "time_id int, date_key_id string, city_id int, temp float, pressure int, "
        "load_run_id string, created_on timestamp, created_by string, date string"
    )
    base = spark.createDataFrame(rows, schema)
    missing = {
        "wind_speed": "float", "temp_min": "float", "temp_max": "float", "humidity": "int",
        "visibility": "int", "wind_deg": "int", "wind_gust": "float", "clouds_all": "float",
    }
    return base.withColumns({c: F.lit(None).cast(t) for c, t in missing.items()})


def test_forecast_corrected(spark):
    out = forecast.forecast(hourly_frame(spark)).collect()
    observed = sorted((r.time_id, r.temp, r.pressure) for r in out if not r.is_forecast)
    assert observed == [(18 + i, 280.0 + i, 1000 + i) for i in range(6)]
    ahead = sorted((r.date_key_id, r.time_id, r.temp, r.pressure, r.date) for r in out if r.is_forecast)
    assert ahead == [
        ("20240101", 24, 282.5, 1002, "2024-01-01 23:00:00"),
        ("20240102", 1, 282.5, 1002, "2024-01-02 00:00:00"),
        ("20240102", 2, 282.5, 1002, "2024-01-02 01:00:00"),
        ("20240102", 3, 282.5, 1002, "2024-01-02 02:00:00"),
        ("20240102", 4, 282.5, 1002, "2024-01-02 03:00:00"),
    ]
    assert {r.load_run_id for r in out} == {"run-1"}


def test_forecast_is_idempotent(spark):
    once = forecast.forecast(hourly_frame(spark))
    twice = forecast.forecast(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_forecast_as_written(spark):
    out = forecast.forecast_as_written(hourly_frame(spark)).collect()
    observed = sorted((r.time_id, r.temp, r.pressure, r.Forcasted) for r in out if r.Forcasted == "False")
    assert observed == [(18 + i, 280.0 + i, 1002, "False") for i in range(6)]
    copies = sorted((r.date_key_id, r.time_id, r.temp, r.pressure) for r in out if r.Forcasted == "True")
    assert copies == [("20240101", 20 + i, 281.0 + i, 1002) for i in range(5)]


def test_date_dimension(spark):
    rows = dimensions.date_dimension(spark, "2023-01-01", "2024-12-31").collect()
    assert len(rows) == 731
    assert sum(r.is_weekend for r in rows) == 209
    by_key = {r.date_key_id: r for r in rows}
    assert "20240229" in by_key
    assert by_key["20240101"].day_of_week == "Monday"
    assert by_key["20240101"].day_of_week_number == 1
    written = dimensions.date_dimension(spark, "2024-01-01", "2024-01-07", as_written=True).collect()
    assert {r.day_of_week_number for r in written} == {None}
    with pytest.raises(ValueError):
        dimensions.date_dimension(spark, "2024-02-01", "2024-01-01")


def test_time_dimension(spark):
    rows = dimensions.time_dimension(spark).orderBy("time_id").collect()
    assert len(rows) == 24
    assert tuple(rows[0]) == (1, "00:00:00", 0)
    assert tuple(rows[-1]) == (24, "23:00:00", 23)
    quarter = dimensions.time_dimension(spark, "00:00:00", "01:00:00", "15 minutes").collect()
    assert [r.time for r in quarter] == ["00:00:00", "00:15:00", "00:30:00", "00:45:00", "01:00:00"]


def test_city_dimension_modes(spark):
    base = silver_frame(spark, [FACT_ROWS[0], FACT_ROWS[1]])
    names = F.when(F.col("request_id") == 1, "Old Town").otherwise("New Town")
    silver = base.withColumn("city_name", names)
    assert dimensions.city_dimension_as_written(silver).count() == 2
    corrected = dimensions.city_dimension(silver).collect()
    assert [(r.city_id, r.city_name) for r in corrected] == [(1, "New Town")]


def responses_frame(spark, rows):
    """Landed responses from (request_id, city_key, status, body); made up for the test."""
    data = [
        (rid, "load-1", ts("2024-01-01 06:00:00"), "loader", key, ts("2024-01-01 06:05:00"), status, body)
        for rid, key, status, body in rows
    ]
    return spark.createDataFrame(data, RESPONSES_SCHEMA)


def test_decoding_and_quarantine(spark):
    good = '{"id": 1, "dt": 1704067200, "wind": {"speed": 3.6}, "clouds": {"all": 75}, "cod": 200}'
    landed = responses_frame(
        spark,
        [
            (1, 1, 200, good),
            (1, 1, 200, good),  # a redelivered copy
            (2, 5, 404, '{"cod":"404","message":"city not found"}'),
            (3, 6, 200, "<html>bad gateway</html>"),
            (4, 7, 200, '{"id": 7, "dt": 1704067200, "main": {"temp": 1'),
            (5, 8, 200, "{}"),
            (6, 9, None, None),
            (7, 10, 200, '{"id": 10, "dt": 1.7e9}'),
        ],
    )
    silver = responses.silver_rows(landed).collect()
    assert len(silver) == 1
    row = silver[0]
    assert row.wind_speed == pytest.approx(3.6)
    assert row.clouds_all == 75.0
    assert row.wind_gust is None
    reasons = {r.request_id: r.reason for r in responses.quarantine_rows(landed).collect()}
    assert reasons == {2: "http_error", 3: "not_json", 4: "not_json", 5: "incomplete", 6: "timeout", 7: "incomplete"}
    bronze = {r.request_id: r for r in responses.bronze_rows(landed).collect()}
    assert len(bronze) == 7
    assert bronze[1].cod == "200"
    assert bronze[2].cod == "404"
    assert bronze[4].main_temp is None and bronze[4].id is None


def test_city_key_rules(spark):
    ids = [" 0003001234\t", "3001234", "abc", "", "N/A", "3.0e6", "-1", "99999999999", "2147483647", "2147483648"]
    cities = spark.createDataFrame([(i, f"name {n}") for n, i in enumerate(ids)], "id string, name string")
    assert sorted(r.city_id for r in keys.city_keys(cities).collect()) == [3001234, 2147483647]
    rejected = {r.id: r.reason for r in keys.rejected_city_keys(cities).collect()}
    assert rejected == {
        "abc": "not_digits",
        "": "blank",
        "N/A": "not_digits",
        "3.0e6": "not_digits",
        "-1": "not_digits",
        "99999999999": "too_large",
        "2147483648": "too_large",
    }
    assert [r.city_id for r in keys.city_keys(cities, n=1).collect()] == [3001234]
