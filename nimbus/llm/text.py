"""Small helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Blank characters between words: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_CLASS = r"\x20\x09-\x0D"
BLOCK = 128  # elements of a long array that are handled together
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def words_of(text: Column) -> Column:
    """The words of a text, split at blanks; an empty array for NULL or blank text."""
    parts = F.split(F.coalesce(text, F.lit("")), f"[{BLANK_CLASS}]+")
    return F.array_remove(parts, "")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value) with `value` computed once per row, however often body refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def in_blocks(values: Column) -> Column:
    """An array as an array of blocks of BLOCK elements; an empty one gives one empty block."""
    last = F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(values, k * BLOCK + 1, BLOCK))


def spans_of(text: Column, pattern: str) -> Column:
    """Every match of a regular expression as (start, end, found), in code points, end
    exclusive. The text between matches gives the offsets. Each step of F.aggregate copies the
    list so far, so matches are gathered in blocks."""
    gaps = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    kind = "struct<at:int,spans:array<struct<start:int,end:int,found:string>>>"

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["found"].alias("found"))
        return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans")).cast(kind)

    pairs = F.filter(
        F.arrays_zip(gaps.alias("gap"), found.alias("found")), lambda p: p["found"].isNotNull()
    )
    blocks_kind = "struct<at:int,blocks:array<array<struct<start:int,end:int,found:string>>>>"

    def gather(acc: Column, block: Column) -> Column:
        start = F.struct(acc["at"].alias("at"), F.array().alias("spans")).cast(kind)
        return bind(
            F.aggregate(block, start, step),
            lambda done: F.struct(
                done["at"].alias("at"), F.concat(acc["blocks"], F.array(done["spans"])).alias("blocks")
            ).cast(blocks_kind),
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().alias("blocks")).cast(blocks_kind)
    matched = F.flatten(F.aggregate(bind(pairs, in_blocks), empty, gather)["blocks"])
    return F.when(text.rlike(pattern), matched).otherwise(F.array().cast(
        "array<struct<start:int,end:int,found:string>>"
    ))
