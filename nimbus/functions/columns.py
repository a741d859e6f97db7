"""Column expressions shared by the jobs: document decoding, time keys, calendar parts.

Everything here is a built-in Spark expression, so it stays inside whole-stage codegen
and Catalyst can prune, push down and reuse it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from nimbus.functions.schemas import WEATHER_DOCUMENT_SCHEMA

#: Strict JSON only: no single quotes and no NaN written as text.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

#: Epoch seconds of the years 1 to 9999; a timestamp holds no others.
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799


def parse_document(body: Column | str) -> Column:
    """Decode a response body into the weather document struct.

    Fields are read by name: unknown keys are ignored, missing keys and values of the
    wrong JSON type are NULL, integer literals are accepted for float fields and any
    scalar is accepted as text for string fields. A body that is not one complete JSON
    object (cut off, HTML, trailing text, two objects, NULL) decodes to a NULL struct: it is
    read as the only element of a list, which accepts nothing else.
    """
    body = F.col(body) if isinstance(body, str) else body
    listed = F.from_json(
        F.concat(F.lit("["), body, F.lit("]")), ArrayType(WEATHER_DOCUMENT_SCHEMA), _JSON_OPTIONS
    )
    # Bound to a lambda variable, so that Spark decodes once for the test and the result.
    only = F.transform(F.array(listed), lambda found: F.when(F.size(found) == 1, F.get(found, 0)))
    return F.get(only, 0)


def is_complete_object(body: Column | str) -> Column:
    """True when the body is one complete JSON object ('{}' included)."""
    return parse_document(body).isNotNull()


def usable(http_status: Column, doc: Column) -> Column:
    """A response can become an observation: status 200 and integer top-level id and dt."""
    return F.coalesce(
        (http_status == 200) & doc["id"].isNotNull() & doc["dt"].isNotNull(), F.lit(False)
    )


def representable(seconds: Column) -> Column:
    """Epoch seconds that a timestamp can hold; others, which only faulty data has, are NULL."""
    return F.when(seconds.between(_FIRST_SECOND, _LAST_SECOND), seconds)


def epoch_ts(seconds: Column) -> Column:
    """Epoch seconds as a TIMESTAMP (UTC)."""
    return F.timestamp_seconds(representable(seconds))


def dt_text(seconds: Column) -> Column:
    """Epoch seconds as 'yyyy-MM-dd HH:mm:ss' in the session time zone (UTC)."""
    return F.from_unixtime(representable(seconds), "yyyy-MM-dd HH:mm:ss")


def date_key(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds as the 'yyyyMMdd' key."""
    return F.date_format(epoch_ts(seconds), "yyyyMMdd")


def utc_hour(seconds: Column) -> Column:
    """UTC hour of day, 0 to 23, of epoch seconds."""
    return F.hour(epoch_ts(seconds))


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds as DOUBLE, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def lag_seconds(load_time: Column, dt: Column) -> Column:
    """How far an observation (epoch seconds) lies before a load time, in seconds."""
    return (F.unix_micros(load_time) - representable(dt) * F.lit(1_000_000)) / F.lit(1_000_000.0)


def to_date_value(value: str | _dt.date) -> _dt.date:
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) == 8 and text.isdigit():
        return _dt.datetime.strptime(text, "%Y%m%d").date()
    return _dt.date.fromisoformat(text)


def calendar_bounds(start: str | _dt.date, end: str | _dt.date) -> tuple[int, int]:
    """Epoch-second bounds [lo, hi) of the UTC days from start to end, both included."""
    d0, d1 = to_date_value(start), to_date_value(end)
    if d0 > d1:
        raise ValueError(f"calendar start {d0} is after its end {d1}")
    epoch = _dt.date(1970, 1, 1)
    return (d0 - epoch).days * 86400, ((d1 - epoch).days + 1) * 86400


def in_calendar(seconds: Column, start: str | _dt.date, end: str | _dt.date) -> Column:
    """True when epoch seconds fall on a UTC day of the calendar [start, end].

    Equivalent to an inner join with the date dimension on the date key, but evaluated
    as a range predicate, so no join or broadcast is needed.
    """
    lo, hi = calendar_bounds(start, end)
    return (seconds >= F.lit(lo)) & (seconds < F.lit(hi))


def weekday_number(date: Column) -> Column:
    """ISO weekday number, 1 for Monday to 7 for Sunday."""
    return F.weekday(date) + 1


def is_weekend(date: Column) -> Column:
    """Saturday or Sunday."""
    return F.weekday(date).isin(5, 6)
