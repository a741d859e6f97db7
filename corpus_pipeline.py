"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes all documents that the one before kept. Its result is written to the shared
folder and read again, so a stage that fails can start from the last table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.curriculum import plan_mix
from nimbus.llm.leaks import find_leaks
from nimbus.llm.near_copies import near_copies
from nimbus.llm.quality import measure_quality
from nimbus.llm.text import read_table
from nimbus.llm.token_files import read_tokens, tokenizer_file, write_tokens
from nimbus.session import work_dir


def keep_prose(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, each row by its own text."""
    judged = measure_quality(docs, with_document=True)
    # Spark would move a filter below the measures and compute them again for each of its terms.
    return judged.select(F.explode(F.when(F.col("kept"), F.array("document")))).select("col.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, keep the document with the smallest id, and one row of it."""
    first = near_copies(docs).where("doc_id = component_id").select("doc_id")
    kept = docs.join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.dropDuplicates(["doc_id", "text"])


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    leaks = find_leaks(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources reach their target weights.

    Each row is planned by itself, also where rows repeat an id, so the plan comes back by the
    row's place in its file.
    """
    rows = docs.withColumn("row_key", F.concat_ws(":", "_metadata.file_name", "_metadata.row_index"))
    plan = plan_mix(rows, carried=("row_key",)).where(F.size("positions") > 0).select("row_key", "positions")
    used = rows.join(plan, "row_key").withColumn("position", F.explode("positions"))
    return used.orderBy("position").select(docs.columns)


def write_corpus(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token files in the order of the stored rows, which is that of training, and
    return where each document lies in them."""
    part = F.regexp_extract("_metadata.file_name", r"\Apart-(\d+)", 1).try_cast("long")
    ordered = docs.withColumn("position", F.struct(part, "_metadata.file_name", "_metadata.row_index"))
    folder = work_dir(spark, "corpus")
    return read_tokens(write_tokens(ordered, folder, tokenizer_file(), order_column="position"))


STAGES = [
    ("quality rules", keep_prose),
    ("near copies", keep_one_copy),
    ("benchmark leaks", drop_leaks),
    ("source mix", mix_sources),
    ("token files", write_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the last stage's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        folder = work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
