"""Pack documents into training sequences of several lengths, with hardly any padding.

A document's full windows of WINDOW tokens are sequences by themselves. What is left of it is
routed to the smallest tier of sequences that holds it. The longest of these rests get a sequence
of their own tier each; the shorter ones fill the gaps behind them and are cut where a gap ends.

Lengths are at most WINDOW, so a histogram of them settles how many rests get a sequence and
where each length lies on one line of gaps and one of fillers. Laid side by side, both lines give
the cuts. Steps take the sequences of each tier in turn, so that all have the same work.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.numbering import number_rows
from nimbus.llm.text import read_table
from nimbus.llm.word_pieces import PieceEncoder
from nimbus.session import work_dir

TIERS = (512, 1024, 2048, 4096)
WINDOW = TIERS[-1]
END_ID = 2

#: Tokens of one training step.
STEP_TOKENS = 1 << 20

#: Gaps and fillers are laid side by side in stretches of so many tokens.
STRETCH = 1 << 16

SLICE_BYTES = 8_000_000


class Packed(NamedTuple):
    """Where each piece of a document lies, and the token ids by document row and window."""

    pieces: DataFrame
    tokens: DataFrame


class LengthPlan(NamedTuple):
    """What becomes of the pieces of one length: the first `hosts` of them get sequences, numbered
    from `sequence`; their gaps and the other pieces begin at `gap_at` and `filler_at`."""

    length: int
    tier: int
    hosts: int
    sequence: int
    gap_at: int
    filler_at: int


def plan_lengths(counts: dict[int, int]) -> tuple[list[LengthPlan], int, int]:
    """A plan per length, and the tokens of all gaps and of all fillers.

    From the longest length down, pieces get sequences while the tokens left suffice to fill them.
    """
    left, gaps, fillers, sequences, plans = sum(n * c for n, c in counts.items()), 0, 0, 0, []
    enough = True
    for length in sorted(counts, reverse=True):
        tier = next(t for t in TIERS if t >= length)
        hosts = min(counts[length], (left - gaps) // tier) if enough else 0
        enough = hosts == counts[length]
        plans.append(LengthPlan(length, tier, hosts, sequences, gaps, fillers))
        left -= hosts * length
        gaps += hosts * (tier - length)
        sequences += hosts
        fillers += (counts[length] - hosts) * length
    return plans, gaps, fillers


def _encode(tokenizer: str, end_id: int, kept):
    """`kept` is a broadcast dictionary: it outlives the tasks of a worker process, and so does the
    encoder in it, with the pieces it knows."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in kept.value:
            kept.value[tokenizer] = PieceEncoder(tokenizer)
        encoder = kept.value[tokenizer]
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64))
            cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
            for at, to in zip([0, *cuts], [*cuts, len(batch)], strict=True):
                if at == to:
                    continue
                names, found = batch.column(0).slice(at, to - at), encoder.encode(batch.column(1).slice(at, to - at))
                pieces, which = [], []
                for k, ids in enumerate(found):
                    ids = np.append(ids, end_id).astype("<u4")
                    for start in range(0, len(ids), WINDOW):
                        piece = ids[start : start + WINDOW].tobytes()
                        pieces.append((row + k, start, len(piece) // 4, len(ids), zlib.crc32(piece), piece))
                        which.append(k)
                row += len(found)
                columns = [pa.array(c) for c in zip(*pieces, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(which)), *columns], ["id", "row", "start", "length", "doc_tokens", "ids_crc32", "ids"]
                )

    return encode


def _on_line(pieces: DataFrame, at: Column, size: Column, name: str, *columns: str) -> DataFrame:
    """Each piece as a struct at its place on the line, once for each stretch that it touches."""
    placed = pieces.withColumns({"at": at, "size": size}).where("size > 0")
    stretch = F.explode(F.sequence(F.floor(F.col("at") / STRETCH), F.floor((F.col("at") + F.col("size") - 1) / STRETCH)))
    return placed.select(stretch.alias("stretch"), F.struct("at", *columns).alias(name)).withColumn(
        "place", F.greatest(F.col(f"{name}.at"), F.col("stretch") * STRETCH)
    )


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Packed:
    """Cut and place the tokens of all documents, each ended by `end_id`.

    Pieces have the id, row (tells repeated ids apart), start and length in the document, ids_crc32
    (of the ids as little-endian 32-bit integers), doc_tokens, sequence_id, offset, tier and step.
    Every token lies in exactly one piece, and pieces fill their sequence without a gap. A sequence is
    as long as its tier; only the last few hold what is left, in shrinking powers of two. A NULL or
    empty text has the end id only. An empty table gives no pieces.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "packed-ids")
    texts = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    schema = f"id {kind}, row long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"
    encode = _encode(tokenizer, end_id, spark.sparkContext.broadcast({}))
    texts.mapInArrow(encode, schema).write.option("compression", "zstd").parquet(folder)
    tokens = spark.read.parquet(folder)

    counts = dict(tokens.groupBy("length").count().collect())  # one row per length, up to WINDOW
    plans, gaps, fillers = plan_lengths(counts)
    sequences = sum(plan.hosts for plan in plans)
    steps = max(1, -(-sum(n * c for n, c in counts.items()) // STEP_TOKENS))
    known = spark.createDataFrame(plans, "length long, tier int, hosts long, sequence long, gap_at long, filler_at long")
    numbered = number_rows(tokens.drop("ids"), "length", ("id", "row", "start")).drop("place", "size")
    placed = numbered.join(F.broadcast(known), "length")
    sequence = (F.col("sequence") + F.col("position")).alias("sequence_id")
    hosts = placed.where("position < hosts").withColumn("sequence_id", sequence)
    # Pieces that no longer make a full sequence end in windows of shrinking powers of two.
    rest, tail = fillers - gaps, []
    while rest:
        size = 1 << min(rest.bit_length(), WINDOW.bit_length()) - 1
        tail.append((sequences + len(tail), 0, size, size, fillers - rest))
        rest -= size
    last = spark.createDataFrame(tail, "sequence_id long, length long, tier int, gap long, gap_at long")
    gap = F.col("tier") - F.col("length")
    open_hosts = hosts.select(
        "sequence_id", "length", "tier", gap.alias("gap"), (F.col("gap_at") + F.col("position") * gap).alias("gap_at")
    ).unionByName(last)
    left, right = (
        _on_line(open_hosts, F.col("gap_at"), F.col("gap"), "gap", "sequence_id", "length", "tier"),
        _on_line(
            placed.where("position >= hosts"),
            F.col("filler_at") + (F.col("position") - F.col("hosts")) * F.col("length"),
            F.col("length"),
            "filler",
            *["id", "row", "start", "doc_tokens", "length", "ids_crc32"],
        ),
    )
    line = Window.partitionBy("stretch").orderBy("place")
    until = F.coalesce(F.lead("place").over(line), F.least((F.col("stretch") + 1) * STRETCH, F.lit(fillers)))
    cut = (
        left.unionByName(right, allowMissingColumns=True)
        .select(
            "place",
            F.last("gap", ignorenulls=True).over(line).alias("gap"),
            F.last("filler", ignorenulls=True).over(line).alias("filler"),
            (until - F.col("place")).alias("length"),
        )
        .where("length > 0")
        .select(
            "filler.id",
            "filler.row",
            (F.col("filler.start") + F.col("place") - F.col("filler.at")).alias("start"),
            "length",
            "filler.doc_tokens",
            F.when(F.col("length") == F.col("filler.length"), F.col("filler.ids_crc32")).alias("ids_crc32"),
            F.col("gap.sequence_id").alias("sequence_id"),
            (F.col("gap.length") + F.col("place") - F.col("gap.at")).alias("offset"),
            F.col("gap.tier").alias("tier"),
        )
    )
    whole = hosts.withColumn("offset", F.lit(0).cast("long")).select(*cut.columns)
    longest = max((plan.length for plan in plans if plan.hosts < counts[plan.length]), default=0)
    packed = Packed(cut.where("ids_crc32 is null").drop("ids_crc32"), tokens.where(F.col("length") <= longest))
    checked = with_ids(packed).withColumn("ids_crc32", F.crc32("ids")).select(*cut.columns)
    firsts = {plan.tier: plan.sequence for plan in reversed(plans)}
    first = F.coalesce(*[F.when(F.col("tier") == tier, F.lit(at)) for tier, at in firsts.items()], F.lit(0))
    pieces = whole.unionByName(cut.where("ids_crc32 is not null")).unionByName(checked)
    stepped = pieces.withColumn("step", F.pmod(F.col("sequence_id") - first, F.lit(steps)).cast("int"))
    return Packed(stepped.withColumnRenamed("id", id_column), tokens)


def with_ids(packed: Packed) -> DataFrame:
    """The pieces with their token ids, as little-endian 32-bit integers."""
    window = F.floor(F.col("start") / WINDOW).alias("window")
    ids = packed.tokens.select(F.col("row").alias("of_row"), window, F.col("start").alias("from"), F.col("ids").alias("all_ids"))
    own = F.expr("substring(all_ids, cast(4 * (start - from) + 1 as int), cast(4 * length as int))")
    found = packed.pieces.withColumn("of_window", window)
    return (
        found.join(ids, F.expr("row = of_row and of_window = window"))
        .withColumn("ids", own)
        .drop("of_row", "window", "of_window", "from", "all_ids")
    )


def sequences(packed: Packed) -> DataFrame:
    """Whole sequences for training: sequence_id, tier, step and ids, as little-endian 32-bit integers."""
    part = F.struct("offset", "ids")
    parts = F.transform(F.array_sort(F.collect_list(part)), lambda p: F.hex(p["ids"]))
    return (
        with_ids(packed)
        .groupBy("sequence_id")
        .agg(F.first("tier").alias("tier"), F.first("step").alias("step"), F.unhex(F.array_join(parts, "")).alias("ids"))
    )


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of the corpus lies in the training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)
    return packed.pieces.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"
    )
