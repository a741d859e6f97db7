"""Mix sources to target weights along a curriculum that changes over training.

Each source has a weight schedule over training time 0 to 1. Its integral up to a time is the
share of the source's words needed by then; inverting that demand turns a document's place in
its source's queue into a training position. Sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nimbus.llm.text import BLANK_CLASS, read_table
from nimbus.session import checkpoint_dir

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (3.0, 1.0, 2.0)

#: How a source's weight drifts: at time t it is weight * (1 + tilt * (2t - 1)), so its mean
#: over training is the weight itself. Repeats in the order of the names too.
TILTS = (-0.5, 0.0, 0.5)

#: Words of the mix, as a multiple of all words.
EPOCHS = 1.5

#: No source is used more often than this.
MAX_REPEATS = 2

#: A source's queue is summed in this many parts, so that a large source has no single queue.
QUEUE_PARTS = 4096


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: float = EPOCHS, repeats: int = MAX_REPEATS
) -> DataFrame:
    """Target words per source, from one row per source (source, source_size).

    Targets follow the weights, but stop at `repeats` times the source's size; the excess goes
    to the others by weight. Sources are ordered by the ratio at which they fill up, so running
    sums over that order tell which ones do.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cyclic = lambda values: F.element_at(F.array(*map(F.lit, values)), F.pmod("rank", F.lit(len(values))) + 1)
    limit = repeats * F.col("source_size")
    ranked = (
        sizes.withColumn("rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", cyclic(weights))
        .withColumn("fills_at", limit / F.col("weight"))
    )
    whole = Window.partitionBy()
    before = Window.orderBy("fills_at", "rank").rowsBetween(Window.unboundedPreceding, -1)
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    left = epochs * F.sum("source_size").over(whole) - earlier(limit.cast("double"))
    level = left / (F.sum("weight").over(whole) - earlier(F.col("weight")))
    # The level rises while the sources set apart do fill up, and falls after that.
    return (
        ranked.withColumn("level", level)
        .withColumn("highest", F.max("level").over(whole))
        .select(
            "source",
            "source_size",
            "rank",
            F.least(limit.cast("double"), F.col("weight") * F.col("highest")).alias("target"),
        )
    )


def _position(share: Column, tilt: Column) -> Column:
    """The time at which a source has used this share of its words: the inverse of
    t + tilt * (t * t - t)."""
    b = 1 - tilt
    root = (F.sqrt(b * b + 4 * tilt * share) - b) / (2 * tilt)
    return F.when(tilt == 0, share).otherwise(root)


def plan_mix(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """Training positions per document: id, size in words, source_size, target, positions, and
    the carried columns, which can tell rows with the same id apart.

    `positions` holds the time of each use, so its length is how often the document is taken
    whole; it is empty for a document left out. The queue of a source follows a hash of the id
    (ties by id), so a rerun gives the same plan. A NULL source is a source of its own; a NULL
    text has size 0 and is never taken; repeated rows are planned one by one.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)  # sets the shared folder that checkpoint() writes to
    counted = F.size(F.split(F.btrim(text_column, F.lit(" \t\n\x0b\x0c\r")), f"[{BLANK_CLASS}]+"))
    filled = F.col(text_column).rlike(f"[^{BLANK_CLASS}]")
    shuffled = F.xxhash64(F.lit(seed), F.col(id_column))
    queue = documents.select(
        F.col(id_column).alias("id"),
        F.col(source_column).alias("source"),
        F.when(filled, counted).otherwise(0).cast("long").alias("size"),
        shuffled.alias("place"),
        F.pmod(F.shiftright(shuffled, 20), F.lit(QUEUE_PARTS)).cast("int").alias("part"),
        *carried,
    ).checkpoint()
    parts = queue.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    tilt = F.element_at(F.array(*map(F.lit, TILTS)), F.pmod("rank", F.lit(len(TILTS))) + 1)
    known = starts.alias("s").join(
        targets.withColumn("tilt", tilt).alias("t"), F.expr("s.source <=> t.source")
    ).select("s.source", "part", "part_start", "source_size", "target", "tilt")
    within = Window.partitionBy("source", "part").orderBy("place", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    placed = queue.withColumn("in_part", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.alias("q").join(
        known.alias("k"), F.expr("q.source <=> k.source and q.part = k.part")
    )
    # A document is taken when its middle word falls within the target.
    middle = F.col("part_start") + F.col("in_part") + F.col("size") / 2
    uses = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_REPEATS - 1)), lambda k: middle + k * F.col("source_size")
    )
    taken = F.filter(uses, lambda at: (at < F.col("target")) & (F.col("size") > 0))
    return joined.select(
        F.col("id").alias(id_column),
        "size",
        "source_size",
        "target",
        F.transform(taken, lambda at: _position(at / F.col("target"), F.col("tilt"))).alias("positions"),
        *carried,
    )


def training_order(plan: DataFrame) -> DataFrame:
    """One row per use of a document, sorted over all partitions by training position."""
    return plan.withColumn("position", F.explode("positions")).drop("positions").orderBy("position")


def mix_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, in order of first use."""
    plan = plan_mix(read_table(spark, tables_dir, "documents"))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.size("positions") * F.col("size")).cast("long").alias("taken"),
        F.get("positions", F.lit(0)).alias("position"),
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")
