"""Catalog tables of the pipeline: namespaces, fixed DDL, appends, overwrites.

Tables are Parquet tables in Spark's catalog. Each namespace is created with a
LOCATION under the warehouse root, so its tables live in a folder shared by the whole
cluster. A name prefix keeps several warehouses apart in one session; with no prefix
the namespaces are the plain `default`, `dim` and `fact`.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.functions.schemas import (
    DAILY_FACT_DDL,
    DIM_CITY_DDL,
    DIM_DATE_DDL,
    DIM_TIME_DDL,
    HOURLY_FACT_DDL,
    RUN_LOG_DDL,
    RUN_LOG_SCHEMA,
)

RUN_LOG_TABLE = "weather_log_table_new"
BRONZE_TABLE = "weather_bronze"
SILVER_TABLE = "weather_silver"
QUARANTINE_TABLE = "weather_quarantine"
DIM_DATE_TABLE = "dim.dim_date"
DIM_TIME_TABLE = "dim.dim_time"
DIM_CITY_TABLE = "dim.dim_city"
HOURLY_FACT_TABLE = "fact.hourly_weather_data"
DAILY_FACT_TABLE = "fact.daily_weather_data"

# Fixed column definitions of the tables created from DDL, and their partitioning.
TABLE_DDL = {
    RUN_LOG_TABLE: (RUN_LOG_DDL, None),
    DIM_DATE_TABLE: (DIM_DATE_DDL, None),
    DIM_TIME_TABLE: (DIM_TIME_DDL, None),
    DIM_CITY_TABLE: (DIM_CITY_DDL, None),
    HOURLY_FACT_TABLE: (HOURLY_FACT_DDL, "date_key_id"),
    DAILY_FACT_TABLE: (DAILY_FACT_DDL, "date_key_id"),
}


class Warehouse:
    """A set of catalog namespaces rooted at one shared folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    # Names -------------------------------------------------------------------------

    def namespace(self, logical: str) -> str:
        if not self.prefix:
            return logical
        return f"{self.prefix}{'main' if logical == 'default' else logical}"

    def name(self, table: str) -> str:
        """Catalog name of a logical table name such as 'fact.daily_weather_data'."""
        logical_ns, _, base = table.rpartition(".")
        return f"`{self.namespace(logical_ns or 'default')}`.`{base}`"

    # Namespaces ----------------------------------------------------------------------

    def ensure_namespace(self, logical: str) -> None:
        ns = self.namespace(logical)
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{ns}` LOCATION '{self.root}/{ns}.db'")

    def reset_namespace(self, logical: str) -> None:
        """Drop a namespace with its tables and create it empty (an explicit call only)."""
        ns = self.namespace(logical)
        self.spark.sql(f"DROP SCHEMA IF EXISTS `{ns}` CASCADE")
        self.ensure_namespace(logical)

    # Tables --------------------------------------------------------------------------

    def exists(self, table: str) -> bool:
        logical_ns, _, base = table.rpartition(".")
        return self.spark.catalog.tableExists(f"{self.namespace(logical_ns or 'default')}.{base}")

    def create_from_ddl(self, table: str) -> None:
        """CREATE TABLE IF NOT EXISTS with the table's fixed column definitions."""
        ddl, partition = TABLE_DDL[table]
        self.ensure_namespace(table.rpartition(".")[0] or "default")
        part = f" PARTITIONED BY ({partition})" if partition else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({ddl}) USING parquet{part}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.table(table).columns

    def append(self, table: str, df: DataFrame, partition_by: str | list[str] | None = None) -> None:
        """Append rows by name; the first append creates the table from the rows' schema."""
        self.ensure_namespace(table.rpartition(".")[0] or "default")
        if self.exists(table):
            df.select(*self.columns(table)).write.insertInto(self.name(table))
        else:
            writer = df.write.format("parquet").mode("append")
            if partition_by:
                parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
                writer = writer.partitionBy(*parts)
            writer.saveAsTable(self.name(table))

    def replace_partitions(
        self, table: str, df: DataFrame, partition_by: str | list[str]
    ) -> None:
        """Write `df` so that exactly the partitions it has rows for are replaced.

        Creates the table partitioned by `partition_by` on first use. Writing the same
        rows again leaves the same table, which makes replayed writes idempotent.
        """
        if self.exists(table):
            self.overwrite(table, df, only_partitions=True)
        else:
            self.append(table, df, partition_by=partition_by)

    def drop_partitions(self, table: str, column: str, values: Iterable[str]) -> None:
        """Drop the partitions of these values with their rows; values without one are ignored."""
        held = {r[0] for r in self.table(table).select(column).distinct().collect()}
        quoted = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
        specs = [f"PARTITION (`{column}` = {quoted(value)})" for value in sorted(held & set(values))]
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {', '.join(specs)}")
            self.spark.catalog.refreshTable(self.name(table))

    def insert_by_position(self, table: str, df: DataFrame) -> None:
        """INSERT INTO by column position, as into a table created from fixed DDL."""
        df.write.insertInto(self.name(table))

    def overwrite(self, table: str, df: DataFrame, *, only_partitions: bool = False) -> None:
        """Replace the table's rows (or, with `only_partitions`, just the partitions that
        `df` has rows for) with `df`, by column name.

        `df` must not read the table itself; stage such a result first (see `stage`).
        """
        ordered = df.select(*self.columns(table))
        # Set on the session that runs the write: a streaming micro-batch runs in a cloned
        # session that would not see a change made on the warehouse's session.
        session = ordered.sparkSession
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = session.conf.get(key, "static")
        session.conf.set(key, "dynamic" if only_partitions else "static")
        try:
            ordered.write.insertInto(self.name(table), overwrite=True)
        finally:
            session.conf.set(key, previous)
        self.spark.catalog.refreshTable(self.name(table))

    def stage(self, table: str, df: DataFrame, tag: str) -> DataFrame:
        """Materialise `df` as a staging table next to `table` and return it read back."""
        staging = f"{table}__staged_{tag}"
        self.ensure_namespace(table.rpartition(".")[0] or "default")
        df.write.format("parquet").mode("overwrite").saveAsTable(self.name(staging))
        return self.table(staging)

    def drop_staging(self, table: str, tag: str) -> None:
        """Drop a staging table that this warehouse made for `table`."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(f'{table}__staged_{tag}')}")

    def add_column_if_missing(self, table: str, column: str, sql_type: str) -> bool:
        """ALTER TABLE ADD COLUMNS, only when the column is missing. Existing rows read NULL."""
        if column in self.columns(table):
            return False
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS (`{column}` {sql_type})")
        self.spark.catalog.refreshTable(self.name(table))
        return True

    # Run log -------------------------------------------------------------------------

    def log_event(
        self,
        run_id: str,
        load_type: str,
        table_name: str,
        start: _dt.datetime,
        status: str,
        author: str,
        *,
        end: _dt.datetime | None = None,
        comments: str | None = None,
        range_start: _dt.datetime | None = None,
        range_end: _dt.datetime | None = None,
        logged_at: _dt.datetime | None = None,
    ) -> None:
        """Append one typed event to the run log (values are never spliced into SQL)."""
        if not self.exists(RUN_LOG_TABLE):
            self.create_from_ddl(RUN_LOG_TABLE)
        now = logged_at or _dt.datetime.now(_dt.timezone.utc)
        row = (
            run_id,
            load_type,
            table_name,
            start,
            end,
            status,
            comments,
            range_start,
            range_end,
            start,
            author,
            now,
        )
        event = self.spark.createDataFrame([row], RUN_LOG_SCHEMA)
        event.write.insertInto(self.name(RUN_LOG_TABLE))

    def run_log(self) -> DataFrame:
        return self.table(RUN_LOG_TABLE)

    def load_rows(self, table: str, run_id: str) -> DataFrame:
        """Stored rows of one stamped load (the filter reaches the Parquet scan)."""
        return self.table(table).where(F.col("load_run_id") == run_id)
