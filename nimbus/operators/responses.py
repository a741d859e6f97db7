"""Landed responses to bronze, quarantine and silver rows.

Redelivered responses are exact copies of one row (same request_id, same content), so
one row per request_id is a plain DISTINCT over any projection that keeps request_id.
A DISTINCT is a hash aggregate with map-side combine, which keeps the shuffle small
and needs no sort; the projections are narrowed before it wherever possible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nimbus.functions.columns import dt_text, parse_document, usable
from nimbus.functions.schemas import LINEAGE, SILVER_COLUMNS

_DOC = "_doc"

BRONZE_COLUMNS = [
    "request_id",
    "city_key",
    "http_status",
    "body",
    "visibility",
    "timezone",
    "main_temp",
    "main_feels_like",
    "main_temp_min",
    "main_temp_max",
    "main_pressure",
    "main_humidity",
    "main_sea_level",
    "main_grnd_level",
    "clouds_all",
    "sys_country",
    "sys_sunrise",
    "sys_sunset",
    "dt",
    "coord_lon",
    "coord_lat",
    "name",
    "weather_count",
    "weather_1_id",
    "weather_1_main",
    "weather_1_description",
    "weather_1_icon",
    "weather_2_id",
    "weather_2_main",
    "weather_2_description",
    "weather_2_icon",
    "cod",
    "id",
    "wind_speed",
    "wind_deg",
    "wind_gust",
    "base",
    "fetched_at",
    *LINEAGE,
]


def with_document(responses: DataFrame) -> DataFrame:
    """Add the decoded body as a struct column (NULL unless a complete JSON object)."""
    return responses.withColumn(_DOC, parse_document("body"))


def _doc(path: str) -> Column:
    return F.col(f"{_DOC}.{path}")


def _weather_element(index: int) -> list[Column]:
    element = F.get(F.col(f"{_DOC}.weather"), index)
    n = index + 1
    return [
        element["id"].alias(f"weather_{n}_id"),
        element["main"].alias(f"weather_{n}_main"),
        element["description"].alias(f"weather_{n}_description"),
        element["icon"].alias(f"weather_{n}_icon"),
    ]


def bronze_rows(responses: DataFrame) -> DataFrame:
    """The raw bronze table: one row per request_id with the body and its decoded fields.

    The request key, status, raw body, fetch time and load lineage are copied unchanged;
    the other columns hold the body's fields by path ('_' marks nesting), NULL when the
    body is not one complete JSON object. Nothing is dropped for bad content.
    """
    return decoded_rows(responses.distinct())


def decoded_rows(responses: DataFrame) -> DataFrame:
    """The bronze columns of each response; copies are not removed."""
    weather = _doc("weather")
    return with_document(responses).select(
        "request_id",
        "city_key",
        "http_status",
        "body",
        _doc("visibility").alias("visibility"),
        _doc("timezone").alias("timezone"),
        _doc("main.temp").alias("main_temp"),
        _doc("main.feels_like").alias("main_feels_like"),
        _doc("main.temp_min").alias("main_temp_min"),
        _doc("main.temp_max").alias("main_temp_max"),
        _doc("main.pressure").alias("main_pressure"),
        _doc("main.humidity").alias("main_humidity"),
        _doc("main.sea_level").alias("main_sea_level"),
        _doc("main.grnd_level").alias("main_grnd_level"),
        _doc("clouds.all").alias("clouds_all"),
        _doc("sys.country").alias("sys_country"),
        _doc("sys.sunrise").alias("sys_sunrise"),
        _doc("sys.sunset").alias("sys_sunset"),
        _doc("dt").alias("dt"),
        _doc("coord.lon").alias("coord_lon"),
        _doc("coord.lat").alias("coord_lat"),
        _doc("name").alias("name"),
        F.when(weather.isNotNull(), F.size(weather)).cast("int").alias("weather_count"),
        *_weather_element(0),
        *_weather_element(1),
        _doc("cod").alias("cod"),
        _doc("id").alias("id"),
        _doc("wind.speed").alias("wind_speed"),
        _doc("wind.deg").alias("wind_deg"),
        _doc("wind.gust").alias("wind_gust"),
        _doc("base").alias("base"),
        "fetched_at",
        *LINEAGE,
    )


def _silver_projection() -> list[Column]:
    return [
        F.col("request_id"),
        _doc("dt").alias("dt"),
        dt_text(_doc("dt")).alias("date"),
        _doc("id").alias("city_id"),
        _doc("name").alias("city_name"),
        _doc("timezone").alias("timezone"),
        _doc("sys.country").alias("country"),
        _doc("coord.lat").alias("lat"),
        _doc("coord.lon").alias("lon"),
        _doc("main.temp").alias("temp"),
        _doc("main.temp_min").alias("temp_min"),
        _doc("main.temp_max").alias("temp_max"),
        _doc("main.pressure").alias("pressure"),
        _doc("main.humidity").alias("humidity"),
        _doc("visibility").alias("visibility"),
        _doc("wind.speed").alias("wind_speed"),
        _doc("wind.deg").alias("wind_deg"),
        _doc("wind.gust").alias("wind_gust"),
        _doc("clouds.all").alias("clouds_all"),
        *[F.col(c) for c in LINEAGE],
    ]


def usable_documents(responses: DataFrame) -> DataFrame:
    """Responses that can become observations, with the decoded body in a struct column.

    Copies are not removed here; callers narrow the projection first and then DISTINCT.
    """
    documented = with_document(responses.where(F.col("http_status") == 200))
    # The usable test runs inside a generator rather than a filter: Catalyst would push a
    # filter on the decoded struct below the projection that decodes it and so parse every
    # body twice, while it never inlines a projection into a generator.
    keep = F.when(usable(F.col("http_status"), F.col(_DOC)), F.array(F.lit(True))).otherwise(
        F.array().cast("array<boolean>")
    )
    return documented.select("*", F.explode(keep).alias("_usable")).drop("_usable")


def document_field(path: str) -> Column:
    """A field of the decoded body by dotted path, for use in `silver_rows(extras=...)`."""
    return _doc(path)


def delivered_silver_rows(responses: DataFrame, extras: dict[str, Column] | None = None) -> DataFrame:
    """Silver observations of every usable delivery, redeliveries included."""
    extra_cols = [c.alias(n) for n, c in (extras or {}).items()]
    return usable_documents(responses).select(*_silver_projection(), *extra_cols)


def silver_rows(responses: DataFrame, extras: dict[str, Column] | None = None) -> DataFrame:
    """Flatten usable responses into typed silver observations, one per request_id.

    Each observation keeps its own load lineage; repeated observations of the same city
    and time stay (deduplication by observation is a separate step). `extras` adds
    columns computed from the decoded body (see `document_field`), after the silver ones.
    """
    return delivered_silver_rows(responses, extras).distinct()


def usable_facts(responses: DataFrame, *extra: str | Column) -> DataFrame:
    """One row per usable request_id with request fields plus selected document fields.

    `extra` may name document paths such as 'dt' or 'sys.sunrise' (aliased with '_'
    for nesting) or be ready-made columns.
    """
    cols: list[Column] = [F.col("request_id")]
    for e in extra:
        if isinstance(e, str):
            if e in ("city_key", "http_status", "fetched_at", "body", *LINEAGE):
                cols.append(F.col(e))
            else:
                cols.append(_doc(e).alias(e.replace(".", "_")))
        else:
            cols.append(e)
    return usable_documents(responses).select(*cols).distinct()


def quarantine_rows(responses: DataFrame, *carried: str) -> DataFrame:
    """Responses that cannot become observations, one per request_id, with the reason.

    The reason is the first that applies: 'timeout' (no status), 'http_error' (status
    other than 200), 'not_json' (no body, or not one complete JSON object) and
    'incomplete' (top-level id or dt missing, NULL or not an integer). `carried` names
    further columns of the response to keep.
    """
    read = F.when(F.col("http_status") == 200, F.col("body"))
    documented = responses.withColumn(_DOC, parse_document(read))
    reason = (
        F.when(F.col("http_status").isNull(), "timeout")
        .when(F.col("http_status") != 200, "http_error")
        .when(F.col(_DOC).isNull(), "not_json")
        .when(_doc("id").isNull() | _doc("dt").isNull(), "incomplete")
    )
    # A filter on the reason would decode every body again; a generator does not (see above).
    found = F.filter(F.array(reason), lambda r: r.isNotNull())
    return documented.select(
        "request_id", "city_key", "http_status", "load_run_id", F.explode(found).alias("reason"), *carried
    ).distinct()


__all__ = [
    "BRONZE_COLUMNS",
    "SILVER_COLUMNS",
    "bronze_rows",
    "decoded_rows",
    "document_field",
    "quarantine_rows",
    "silver_rows",
    "usable_documents",
    "usable_facts",
    "with_document",
]


# Reference SQL (DuckDB) ---------------------------------------------------------------
# The same rules written for DuckDB over a `weather_responses` view, used by the tests as
# an independent statement of the results. Field decoding: integers only from integer
# literals in range, floats from any number, text from strings or any other scalar's
# JSON text, NULL otherwise; a body that is not one complete JSON object decodes to NULL.


def sql_int(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(doc, '{path}') AS INTEGER) END"
    )


def sql_bigint(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN TRY_CAST(json_extract_string(doc, '{path}') AS BIGINT) END"
    )


def sql_float(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN CAST(json_extract_string(doc, '{path}') AS FLOAT) END"
    )


def sql_text(path: str) -> str:
    return (
        f"CASE WHEN json_type(doc, '{path}') = 'VARCHAR' THEN json_extract_string(doc, '{path}') "
        f"WHEN json_type(doc, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'BOOLEAN') "
        f"THEN CAST(json_extract(doc, '{path}') AS VARCHAR) END"
    )


DOCUMENTS_SQL_CTE = """
responses_once AS (SELECT DISTINCT * FROM weather_responses),
documents AS (
  SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                 THEN CAST(body AS JSON) END AS doc
  FROM responses_once
)"""

USABLE_SQL_CONDITION = (
    f"http_status = 200 AND doc IS NOT NULL AND ({sql_int('$.id')}) IS NOT NULL "
    f"AND ({sql_bigint('$.dt')}) IS NOT NULL"
)

SILVER_SQL_CTE = (
    DOCUMENTS_SQL_CTE
    + f""",
silver AS (
  SELECT request_id,
         {sql_bigint('$.dt')} AS dt,
         strftime(make_timestamp(({sql_bigint('$.dt')}) * 1000000), '%Y-%m-%d %H:%M:%S') AS date,
         {sql_int('$.id')} AS city_id,
         {sql_text('$.name')} AS city_name,
         {sql_int('$.timezone')} AS timezone,
         {sql_text('$.sys.country')} AS country,
         {sql_float('$.coord.lat')} AS lat,
         {sql_float('$.coord.lon')} AS lon,
         {sql_float('$.main.temp')} AS temp,
         {sql_float('$.main.temp_min')} AS temp_min,
         {sql_float('$.main.temp_max')} AS temp_max,
         {sql_int('$.main.pressure')} AS pressure,
         {sql_int('$.main.humidity')} AS humidity,
         {sql_int('$.visibility')} AS visibility,
         {sql_float('$.wind.speed')} AS wind_speed,
         {sql_int('$.wind.deg')} AS wind_deg,
         {sql_float('$.wind.gust')} AS wind_gust,
         {sql_float('$.clouds.all')} AS clouds_all,
         load_run_id, created_on, created_by
  FROM documents
  WHERE {USABLE_SQL_CONDITION}
)"""
)

SILVER_SQL = "WITH " + SILVER_SQL_CTE + "\nSELECT * FROM silver"

QUARANTINE_SQL = (
    "WITH "
    + DOCUMENTS_SQL_CTE
    + f"""
SELECT request_id, city_key, http_status, load_run_id,
       CASE WHEN http_status IS NULL THEN 'timeout'
            WHEN http_status <> 200 THEN 'http_error'
            WHEN doc IS NULL THEN 'not_json'
            ELSE 'incomplete' END AS reason
FROM documents
WHERE NOT ({USABLE_SQL_CONDITION}) OR http_status IS NULL OR doc IS NULL
"""
)


def _weather_sql(n: int) -> str:
    i = n - 1
    return (
        f"{sql_int(f'$.weather[{i}].id')} AS weather_{n}_id, "
        f"{sql_text(f'$.weather[{i}].main')} AS weather_{n}_main, "
        f"{sql_text(f'$.weather[{i}].description')} AS weather_{n}_description, "
        f"{sql_text(f'$.weather[{i}].icon')} AS weather_{n}_icon"
    )


BRONZE_SQL = (
    "WITH "
    + DOCUMENTS_SQL_CTE
    + f"""
SELECT request_id, city_key, http_status, body,
       {sql_int('$.visibility')} AS visibility,
       {sql_int('$.timezone')} AS timezone,
       {sql_float('$.main.temp')} AS main_temp,
       {sql_float('$.main.feels_like')} AS main_feels_like,
       {sql_float('$.main.temp_min')} AS main_temp_min,
       {sql_float('$.main.temp_max')} AS main_temp_max,
       {sql_int('$.main.pressure')} AS main_pressure,
       {sql_int('$.main.humidity')} AS main_humidity,
       {sql_int('$.main.sea_level')} AS main_sea_level,
       {sql_int('$.main.grnd_level')} AS main_grnd_level,
       {sql_float('$.clouds.all')} AS clouds_all,
       {sql_text('$.sys.country')} AS sys_country,
       {sql_bigint('$.sys.sunrise')} AS sys_sunrise,
       {sql_bigint('$.sys.sunset')} AS sys_sunset,
       {sql_bigint('$.dt')} AS dt,
       {sql_float('$.coord.lon')} AS coord_lon,
       {sql_float('$.coord.lat')} AS coord_lat,
       {sql_text('$.name')} AS name,
       CASE WHEN json_type(doc, '$.weather') = 'ARRAY'
            THEN CAST(json_array_length(doc, '$.weather') AS INTEGER) END AS weather_count,
       {_weather_sql(1)},
       {_weather_sql(2)},
       {sql_text('$.cod')} AS cod,
       {sql_int('$.id')} AS id,
       {sql_float('$.wind.speed')} AS wind_speed,
       {sql_int('$.wind.deg')} AS wind_deg,
       {sql_float('$.wind.gust')} AS wind_gust,
       {sql_text('$.base')} AS base,
       fetched_at, load_run_id, created_on, created_by
FROM documents
"""
)
