"""Line deduplication: a line that other documents repeat stays only where it occurs first.

Lines travel as 128-bit hashes, never as text. They are ranged by hash with a secondary sort by
document and position, so one pass over each partition meets the first occurrence first. The
result per document is a compressed bitmap of the lines to drop, from which the caller
rebuilds the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.text import BLANKS, LOWER, UPPER, read_table

#: Shorter lines (brackets, "Yes.") repeat by nature and always stay.
MIN_LINE_CHARS = 10

#: A frequent line's occurrences are spread over this many groups by document.
SPREAD = 256

BITS = 64


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_drops(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Bitmaps of the lines to drop, one row per document that loses any.

    `dropped` maps the number of a 64-line block to its bits; blocks that keep every line are
    left out. Lines compare without blanks at both ends and without case of A-Z. A key that at
    least two documents hold stays in the smallest id only, there with all its lines. Rows that
    repeat an id count as one document; NULL ids and NULL texts hold no lines.
    """
    numbered = documents.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("id"), F.posexplode(_lines(F.col(text_column))).alias("line", "content")
    )
    key = F.translate(F.btrim("content", F.lit(BLANKS)), UPPER, LOWER)
    hashed = (
        numbered.select("id", "line", key.alias("key"))
        .where(F.length("key") >= MIN_LINE_CHARS)
        .select(
            "id",
            "line",
            F.xxhash64("key").alias("h1"),
            F.xxhash64(F.lit(1), "key").alias("h2"),
            F.pmod(F.xxhash64("id"), F.lit(SPREAD)).alias("part"),
        )
    )
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = Window.partitionBy("h1", "h2", "part").orderBy("id", "line")
    streamed = hashed.repartitionByRange(partitions, "h1", "h2", "part").withColumn(
        "first_id", F.first("id").over(spread)
    )
    # Within its group a later document's line is surely a repeat. The first document of each
    # group still has to meet the firsts of the other groups: one row for each.
    firsts = (
        streamed.where(F.col("id") == F.col("first_id"))
        .groupBy("h1", "h2", "part", "id")
        .agg(F.collect_list("line").alias("lines"))
        .withColumn("first_id", F.min("id").over(Window.partitionBy("h1", "h2")))
    )
    later = streamed.where(F.col("id") > F.col("first_id")).select("id", "line")
    repeats = later.unionByName(
        firsts.where(F.col("id") > F.col("first_id")).select("id", F.explode("lines").alias("line"))
    )
    bit = F.expr(f"shiftleft(1L, cast(line % {BITS} as int))")
    return (
        repeats.groupBy("id", F.expr(f"cast(line div {BITS} as int)").alias("block"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("id")
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))
        .withColumnRenamed("id", id_column)
    )


def _is_dropped(dropped: Column, line: Column) -> Column:
    bits = F.coalesce(F.try_element_at(dropped, F.floor(line / BITS).cast("int")), F.lit(0))
    return F.getbit(bits, F.pmod(line, F.lit(BITS)).cast("int")) == 1


def keep_lines(
    documents: DataFrame, drops: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """id, number of lines, number dropped, and the text of the remaining lines, joined."""
    marked = (
        documents.select(F.col(id_column).alias("id"), _lines(F.col(text_column)).alias("lines"))
        .join(drops.select(F.col(id_column).alias("id"), "dropped").hint("shuffle_hash"), "id", "left")
    )
    rest = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.filter("lines", lambda _, i: ~_is_dropped(F.col("dropped"), i))
    )
    counted = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return marked.select(
        F.col("id").alias(id_column),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(counted, F.lit(0)).cast("long").alias("n_dropped"),
        F.array_join(rest, "\n").alias("kept_text"),
    )


def line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each document loses to earlier documents, and a digest of what stays."""
    documents = read_table(spark, tables_dir, "documents")
    kept = keep_lines(documents, line_drops(documents))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
