"""Derived web-archive records: metadata and plain text for each captured response.

A captured response becomes two records that refer to it by its identifier: a metadata record
with its HTTP headers and digests, and a conversion record with the page as plain text. The
target address and capture date carry over, so either record can be used without the capture.
"""

from __future__ import annotations

from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements whose content is not part of the text, and those that end a line.
HIDDEN = r"(?is)<!--.*?-->|<(script|style|noscript|template|head)\b[^>]*>.*?</\1\s*>"
BREAKS = r"(?i)</?(?:p|div|br|li|ul|ol|h[1-6]|tr|table|section|article|nav|header|footer|title|blockquote|pre|hr)\b[^>]*>"
TAGS = r"<[a-zA-Z/!?][^>]*>"


def _decode_references(texts: pa.Array) -> pa.Array:
    """Named and numeric character references as characters, no-break spaces as spaces."""
    return pa.array(
        [text and unescape(text).replace("\xa0", " ") for text in texts.to_pylist()], pa.string()
    )


def plain_text(html: Column) -> Column:
    """The visible text of a page, a line for each block, without blank lines."""
    text = F.regexp_replace(html, HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, r"\s+", " "), BREAKS, "\n")
    text = F.regexp_replace(text, TAGS, "")
    text = F.arrow_udf(_decode_references, StringType())(text)
    return F.btrim(F.regexp_replace(text, r" *\n[ \n]*", "\n"), F.lit(" \n"))


def _digest(content: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(content, 256))


def _identifier(source: Column, kind: str) -> Column:
    """A URN that a rerun derives again from the record it refers to."""
    name = F.sha2(F.concat(source, F.lit(f" {kind}")), 256)
    part = lambda start, length: F.substring(name, start, length)
    return F.concat(
        F.lit("<urn:uuid:"),
        F.concat_ws("-", part(1, 8), part(9, 4), F.concat(F.lit("8"), part(14, 3)), F.concat(F.lit("8"), part(18, 3)), part(21, 12)),
        F.lit(">"),
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for each captured response.

    `responses` has record_id, target_uri, date and payload, the HTTP response as text: status
    line, headers, an empty line, body. Each result row is one record: its identifier, type,
    refers_to (the response's record_id), target_uri, date, content_type, block_digest,
    source_digest (of the response's body), source_headers (a map, names in lower case; of
    repeated names the first counts), and content.

    A NULL payload counts as empty: no headers, empty text. Repeated responses give repeated
    records. Rows with a NULL record_id give records that refer to nothing. Other columns are
    ignored.
    """
    payload = F.coalesce("payload", F.lit(""))
    # The first empty line ends the headers, unless the payload begins with one.
    halves = F.when(payload.rlike(r"\A[^\r\n]"), F.split(payload, r"\r?\n\r?\n", 2)).otherwise(F.array(payload))
    parts = responses.select(
        F.coalesce("record_id", F.lit("")).alias("source"),
        F.col("record_id").alias("refers_to"),
        "target_uri",
        "date",
        halves.alias("parts"),
    ).select(
        "*",
        F.when(F.size("parts") == 2, F.col("parts")[0]).otherwise("").alias("head"),
        F.element_at("parts", -1).alias("body"),
    )
    fields = F.transform(
        F.filter(F.slice(F.split("head", r"\r?\n"), 2, 2**30), lambda line: line.contains(":")),
        lambda line: F.struct(
            F.lower(F.trim(F.substring_index(line, ":", 1))).alias("name"),
            F.trim(F.regexp_replace(line, r"\A[^:]*:", "")).alias("value"),
        ),
    )
    first = F.filter(
        fields, lambda f, i: F.array_position(F.transform(fields, lambda g: g["name"]), f["name"]) == i + 1
    )
    read = (
        parts.withColumn("source_headers", F.map_from_entries(first))
        .withColumn("source_digest", _digest(F.col("body")))
        .withColumn("plain", plain_text(F.col("body")))
    )
    listed = F.array_join(
        F.transform(F.map_entries("source_headers"), lambda e: F.concat(e["key"], F.lit(": "), e["value"])), "\r\n"
    )
    described = F.concat_ws(
        "\r\n",
        F.concat(F.lit("status: "), F.regexp_extract("head", r"\A\S+ (\d{3})", 1)),
        F.concat(F.lit("payload-digest: "), F.col("source_digest")),
        F.concat(F.lit("payload-length: "), F.octet_length("body")),
        F.when(F.size("source_headers") > 0, listed),
    )

    def record(kind: str, content_type: str, content: Column) -> Column:
        return F.struct(
            _identifier(F.col("source"), kind).alias("record_id"),
            F.lit(kind).alias("record_type"),
            F.lit(content_type).alias("content_type"),
            content.alias("content"),
        )

    derived = F.array(
        record("metadata", "application/warc-fields", described),
        record("conversion", "text/plain", F.col("plain")),
    )
    return read.withColumn("record", F.explode(derived)).select(
        "record.record_id",
        "record.record_type",
        "refers_to",
        "target_uri",
        "date",
        "record.content_type",
        _digest(F.col("record.content")).alias("block_digest"),
        "source_digest",
        "source_headers",
        "record.content",
    )
