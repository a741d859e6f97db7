"""Replace a table while it is read, so that a stop at any moment leaves all old or all new rows.

The table's name is a view over one of two stored copies. New rows go to the other copy, which gets
a version number once it is complete; then one change of the view switches all readers. The next
start finds a complete copy newer than the view's and only has to switch, or an unfinished one,
which the next write replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nimbus.operators import forecast as fc
from nimbus.plans.warehouse import Warehouse

COPIES = ("a", "b")


class VersionedTable:
    """A table of a warehouse that is only ever replaced as a whole."""

    def __init__(self, wh: Warehouse, table: str) -> None:
        self.wh, self.table = wh, table

    def _copy(self, letter: str) -> str:
        return f"{self.table}__{letter}"

    def _version(self, table: str) -> int:
        """Version of a copy, or of the copy that the view reads; 0 for one that is missing or unfinished."""
        if not self.wh.exists(table):
            return 0
        found = self.wh.spark.sql(f"SHOW TBLPROPERTIES {self.wh.name(table)}").where("key = 'version'").first()
        return int(found.value) if found else 0

    def _spare(self) -> str:
        """The copy that readers do not see."""
        current = self._version(self.table)
        return next(c for c in COPIES if not current or self._version(self._copy(c)) != current)

    def read(self) -> DataFrame:
        return self.wh.table(self.table)

    def _fill(self, copy: str, rows: DataFrame) -> None:
        rows.write.insertInto(self.wh.name(copy))

    def _switch(self, copy: str) -> None:
        name, source, version = self.wh.name(self.table), self.wh.name(copy), self._version(copy)
        self.wh.spark.sql(
            f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {source}"
        )

    def replace(self, rows: DataFrame) -> None:
        """Store `rows`, which may come from the table itself, and switch readers to them.

        The copy with the old rows stays until the next replacement, for readers still at it.
        """
        spare, spark = self._copy(self._spare()), self.wh.spark
        version = self._version(self.table) + 1
        self.wh.ensure_namespace(self.table.rpartition(".")[0] or "default")
        # The table exists before its first row, so that dropping it also removes unfinished files.
        spark.sql(f"DROP TABLE IF EXISTS {self.wh.name(spare)}")
        columns = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
        spark.sql(f"CREATE TABLE {self.wh.name(spare)} ({columns}) USING parquet")
        self._fill(spare, rows)
        spark.sql(f"ALTER TABLE {self.wh.name(spare)} SET TBLPROPERTIES ('version' = '{version}')")
        self._switch(spare)

    def recover(self) -> bool:
        """Finish a replacement that was stored but not switched to; whether there was one."""
        spare = self._copy(self._spare())
        pending = self._version(spare) > self._version(self.table)
        if pending:
            self._switch(spare)
        return pending


def write_forecast(fact: VersionedTable, hours: int = 5) -> DataFrame:
    """Put the forecast in the place of the hourly fact that it is made from. Started again after a
    stop, it ends with the same rows."""
    if not fact.recover():
        fact.replace(fc.forecast(fact.read(), hours))
    return fact.read()
