"""City key list to fetch keys, with malformed ids set aside.

An id is trimmed of surrounding ASCII white space; it is a valid key when one or more
ASCII digits remain whose value fits a 32-bit signed integer (leading zeros allowed).
The checks are string expressions, so an invalid id never reaches a cast that could
fail under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MAX = 2147483647
_WHITE_SPACE = " \t\r\n"


def _trimmed(col: Column) -> Column:
    return F.btrim(col, F.lit(_WHITE_SPACE))


def _significant_digits(digits: Column) -> Column:
    stripped = F.ltrim(digits, F.lit("0"))
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def key_status(id_col: Column) -> tuple[Column, Column]:
    """(key, reason): the INT key of a valid id, else NULL and the reason it is invalid.

    reason is 'blank' when nothing remains after trimming, 'too_large' when only digits
    remain but the value exceeds 2147483647, 'not_digits' otherwise.
    """
    text = _trimmed(id_col)
    all_digits = text.rlike(r"\A[0-9]+\z")
    significant = _significant_digits(text)
    fits = (F.length(significant) < 10) | (
        (F.length(significant) == 10) & (significant <= F.lit(str(INT_MAX)))
    )
    key = F.when(all_digits & fits, significant.try_cast("int"))
    reason = (
        F.when(text == "", "blank")
        .when(all_digits & fits, None)
        .when(all_digits, "too_large")
        .otherwise("not_digits")
    )
    return key, reason


def city_keys(cities: DataFrame, n: int | None = None) -> DataFrame:
    """Distinct valid integer keys of the city list; with `n`, the n smallest.

    The limit is a global top-n (per-partition top-n, then a merge), ordered so repeated
    runs fetch the same keys.
    """
    key, _ = key_status(F.col("id"))
    keys = cities.select(key.alias("city_id")).where(F.col("city_id").isNotNull()).distinct()
    if n is not None:
        if n < 0:
            raise ValueError("n must not be negative")
        keys = keys.orderBy("city_id").limit(n)
    return keys


def rejected_city_keys(cities: DataFrame) -> DataFrame:
    """Every city-list row whose id cannot be a fetch key, as listed, with the reason."""
    _, reason = key_status(F.col("id"))
    return cities.select("id", "name", reason.alias("reason")).where(F.col("reason").isNotNull())
