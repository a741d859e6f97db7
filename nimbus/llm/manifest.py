"""Merkle manifest of a dataset: one root digest that vouches for every row.

Rows are leaves of a hash tree per source, whose roots are the leaves of a tree over all sources.
The built levels are stored as node rows that name their parent. A recursive query then climbs
from every row to the root at once: each step adds the row's siblings to its proof and folds
them into its digest, so a row that was changed since ends at another root.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.llm.numbering import number_rows
from nimbus.llm.text import LOWER, UPPER, read_table
from nimbus.session import work_dir

#: Nodes that share a parent.
FANOUT = 16

DIGEST_BYTES = 32

#: A step of the climb covers two levels to the power of this.
DOUBLINGS = 2

#: A node has one copy for so many leaves below it, so that no climb sends them all to one task.
COPY_LEAVES = 256

#: Columns of a document that its leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")

#: The recursion has no limit of rows, and Spark may broadcast nodes up to this size, as it moves all
#: climbing rows once more where it cannot.
CLIMB_SETTINGS = {
    "spark.sql.cteRecursionRowLimit": "-1",
    "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
}

#: The digests before and after a climbing row on each level of a step.
SIBLINGS = f"""zip_with(n.runs, concat(array(c.slot), n.slots), (run, slot) -> struct(
  substring(run, 1, slot * {DIGEST_BYTES}) AS before, substring(run, (slot + 1) * {DIGEST_BYTES} + 1) AS after))"""

#: One step climbs several levels, as Spark moves all climbing rows after each. Digests are hashed as
#: text but carried as bytes; a proof shrinks to its own digest at the root.
CLIMB_SQL = f"""
WITH RECURSIVE climb (id, leaf, copy, parent, slot, siblings, folded, subroot) AS (
  SELECT id, leaf, copy, parent, slot, IF(parent IS NULL, unhex(sha2('', 256)), X''), presented, subroot
  FROM {{leaves}}
  UNION ALL
  SELECT id, leaf, copy, parent, slot,
         IF(parent IS NULL, unhex(sha2(lower(hex(proof)), 256)), proof),
         aggregate(levels, folded,
                   (digest, l) -> unhex(sha2(lower(hex(concat(l.before, digest, l.after))), 256))),
         subroot
  FROM (SELECT *, aggregate(levels, siblings, (so_far, l) -> concat(so_far, l.before, l.after)) AS proof
        FROM (SELECT c.id, c.leaf, c.copy, n.next AS parent, n.next_slot AS slot, c.siblings, c.folded,
                     {SIBLINGS} AS levels, coalesce(c.subroot, n.subroot) AS subroot
              FROM climb c JOIN {{nodes}} n ON c.copy = n.copy AND c.parent = n.node))
)
SELECT id, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, :root AS root,
       lower(hex(siblings)) AS proof_sha256, lower(hex(folded)) AS folded_root,
       lower(hex(folded)) = :root AS verified
FROM climb WHERE parent IS NULL
"""


class Manifest(NamedTuple):
    """Leaves and inner nodes, both with their parent and their slot below it, and the root's digest."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as its length in bytes and its text; '-' stands for NULL."""
    texts = [value.cast("string") for value in values]
    return F.sha2(
        F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256
    )


def _node(tree: Column | str, level: int, position: Column) -> Column:
    return F.concat_ws("/", tree, F.lit(level), position)


def _build(leaves: DataFrame, depth: int) -> list[DataFrame]:
    """All levels of the trees, the leaves (tree, position, size, hash, first, last) included, with
    the parent's name. `size` counts the tree's nodes on a level; `first` and `last` are the places of
    the leaves below a node. Each level is stored before the next one is built."""
    spark, folder, built = leaves.sparkSession, work_dir(leaves.sparkSession, "nodes"), []
    above = F.floor(F.col("position") / FANOUT)
    level = leaves.withColumn("run", F.lit(None).cast("string"))
    for height in range(depth + 1):
        named = level.withColumns(
            {
                "node": _node("tree", height, F.col("position")),
                "parent": F.when(F.col("size") > 1, _node("tree", height + 1, above)),
                "slot": (F.col("position") % FANOUT).cast("int"),
            }
        )
        if height:
            named.write.parquet(f"{folder}/{height}")
            named = spark.read.parquet(f"{folder}/{height}")
        built.append(named)
        run = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("slot", "hash"))), lambda n: n["hash"]), "")
        level = (
            named.where("size > 1")
            .groupBy("tree", above.alias("position"))
            .agg(
                F.ceil(F.first("size") / FANOUT).alias("size"),
                run.alias("run"),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            )
            .withColumn("hash", F.sha2("run", 256))
        )
    return built


def _depth(leaves: DataFrame) -> int:
    size, depth = leaves.agg(F.max("size")).first()[0] or 1, 0
    while size > 1:
        size, depth = -(-size // FANOUT), depth + 1
    return depth


def _twice(steps: DataFrame) -> DataFrame:
    """Steps as long as two: each node's own, and the one from where that ends."""
    above = steps.select(F.col("node").alias("next"), *[F.col(c).alias(f"above_{c}") for c in steps.columns[1:]])
    return steps.join(above, "next", "left").select(
        "node",
        F.coalesce("subroot", "above_subroot").alias("subroot"),
        "first",
        "last",
        F.coalesce(F.concat("runs", "above_runs"), "runs").alias("runs"),
        F.coalesce(F.concat("slots", F.array("next_slot"), "above_slots"), "slots").alias("slots"),
        F.col("above_next").alias("next"),
        F.col("above_next_slot").alias("next_slot"),
    )


def build_manifest(rows: DataFrame) -> Manifest:
    """The trees over rows of (id, source, leaf, presented): `leaf` is the digest on record and
    `presented` the one to verify.

    Leaves ascend by id within their source, NULL first; rows that repeat an id are leaves of their
    own, in order of their digests. Sources ascend by their bytes, NULL first.
    """
    numbered = number_rows(rows, "source", ("id", "leaf", "presented"))
    leaves = numbered.withColumns(
        {
            "tree": (F.col("place") - F.col("position")).cast("string"),
            "hash": F.col("leaf"),
            "first": F.col("place"),
            "last": F.col("place"),
        }
    )
    own = ["tree", "position", "size", "hash", "first", "last"]
    levels = _build(leaves, _depth(leaves))
    roots = reduce(DataFrame.unionByName, [level.where("size = 1").select(*own) for level in levels])
    over_sources = number_rows(
        roots.select("tree", "hash", "first", "last", F.lit("top").alias("all")), "all", ("first",)
    )
    top_leaves = over_sources.withColumnRenamed("tree", "source_tree").withColumn("tree", F.lit("top"))
    top = _build(top_leaves, _depth(over_sources))
    links = top[0].select(
        F.col("source_tree").alias("tree"), F.col("parent").alias("up"), F.col("slot").alias("up_slot")
    )

    def linked(level: DataFrame) -> DataFrame:
        """A source's root hangs below the tree over the sources."""
        inner = level.where("size > 1").withColumn("subroot", F.lit(None).cast("string"))
        root = level.where("size = 1").join(links, "tree")
        root = root.withColumns({"parent": F.col("up"), "slot": F.col("up_slot"), "subroot": F.col("hash")})
        return inner.unionByName(root.select(*inner.columns))

    node = ["node", "parent", "slot", F.unhex("run").alias("run"), F.unhex("subroot").alias("subroot"), "first", "last"]
    inner = [linked(level).select(*node) for level in levels[1:]]
    inner += [level.withColumn("subroot", F.lit(None).cast("string")).select(*node) for level in top[1:]]
    copy = lambda place: F.floor(F.col(place) / COPY_LEAVES)
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "manifest")
    schema = "node string, parent string, slot int, run binary, subroot binary, first long, last long"
    reduce(DataFrame.unionByName, inner, spark.createDataFrame([], schema)).write.parquet(f"{folder}/inner")
    steps = spark.read.parquet(f"{folder}/inner").select(
        *["node", "subroot", "first", "last", F.array("run").alias("runs"), F.array().cast("array<int>").alias("slots")],
        *[F.col("parent").alias("next"), F.col("slot").alias("next_slot")],
    )
    for _ in range(DOUBLINGS):
        steps = _twice(steps)
    copies = F.explode(F.sequence(copy("first"), copy("last"))).alias("copy")
    steps.select("node", "subroot", "runs", "slots", "next", "next_slot", copies).write.parquet(f"{folder}/nodes")
    as_bytes = [F.unhex(c).alias(c) for c in ("leaf", "presented", "subroot")]
    leaf = ["id", *as_bytes, copy("place").alias("copy"), "parent", "slot"]
    root = top[-1].where("size = 1").select("hash").first()
    linked(levels[0]).select(*leaf).write.parquet(f"{folder}/leaves")
    return Manifest(spark.read.parquet(f"{folder}/leaves"), spark.read.parquet(f"{folder}/nodes"), root and root[0])


def verify(manifest: Manifest) -> DataFrame:
    """Climb from every leaf to the root: id, leaf, subroot (its source's root), root, proof_sha256
    (digest of all siblings on the way), folded_root and verified, one row per leaf.

    The result is stored, as the settings of the recursion hold for this query only.
    """
    spark, folder = manifest.leaves.sparkSession, work_dir(manifest.leaves.sparkSession, "verified")
    before = {name: spark.conf.get(name) for name in CLIMB_SETTINGS}
    try:
        for name, value in CLIMB_SETTINGS.items():
            spark.conf.set(name, value)
        climbed = spark.sql(CLIMB_SQL, {"root": manifest.root}, leaves=manifest.leaves, nodes=manifest.nodes)
        climbed.write.parquet(folder)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    return spark.read.parquet(folder)


def tamper_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verify the documents after every fifth one, by the checksum of its id, was put in lower case."""
    documents = read_table(spark, tables_dir, "documents").select(*COVERED)
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    tampered = F.when(chosen, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    digest = lambda text: leaf_digest(*map(F.col, COVERED[:-1]), text)
    rows = documents.select(
        F.col("doc_id").alias("id"),
        "source",
        digest(F.col("text")).alias("leaf"),
        digest(tampered).alias("presented"),
    )
    return verify(build_manifest(rows)).withColumnRenamed("id", "doc_id")
