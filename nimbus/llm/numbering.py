"""Numbers rows in order over all partitions, with no task that sees more than its own share."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nimbus.session import work_dir


def number_rows(rows: DataFrame, group: str, order: tuple[str, ...]) -> DataFrame:
    """Add the row's place in the order of group and `order` from 0, its position within the group,
    and the group's size.

    The rows are ranged over the partitions and stored, so numbers stay the same when a task runs
    again. Only the counts per partition and group are summed up. NULLs come first; a group may
    span many partitions. Rows that are equal in group and order are numbered as they are stored.
    """
    folder = work_dir(rows.sparkSession, "numbered")
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ranged.withColumns({"part": F.spark_partition_id(), "in_part": in_part}).write.parquet(folder)
    stored = rows.sparkSession.read.parquet(folder)

    runs = stored.groupBy("part", group).agg(F.min("in_part").alias("run_start"), F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        runs.groupBy("part")
        .agg(F.sum("n").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    )
    own = Window.partitionBy(group)
    placed = runs.join(parts, "part").select(
        "part",
        F.col(group).alias("of_group"),
        "part_start",
        F.min(F.col("part_start") + F.col("run_start")).over(own).alias("group_start"),
        F.sum("n").over(own).alias("size"),
    )
    place = F.col("part_start") + F.col("in_part")
    return (
        stored.join(placed.withColumnRenamed("part", "of_part"), F.expr(f"part = of_part and {group} <=> of_group"))
        .withColumns({"place": place, "position": place - F.col("group_start")})
        .select(*rows.columns, "place", "position", "size")
    )
