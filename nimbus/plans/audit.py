"""Audited loads: log a start, build and write the rows, log completion or failure.

The data's time range is collected with `DataFrame.observe` while the rows are written,
so a load runs its plan once: no separate min/max jobs and no second evaluation of the
transform. The returned DataFrame reads the stored rows back from the table.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from nimbus.operators.facts import Stamp, stamp_rows
from nimbus.plans.warehouse import Warehouse

#: Names the load that wrote a row, for rows that keep the lineage of their source.
WRITTEN_BY = "written_by_run"

Watch = Callable[[DataFrame, Column], DataFrame]


class _RangeWatch:
    """Attach a min/max observation to one point of a plan."""

    def __init__(self) -> None:
        self.observation: Observation | None = None

    def __call__(self, df: DataFrame, expr: Column) -> DataFrame:
        if self.observation is not None:
            raise RuntimeError("a load's range can be observed at one point only")
        self.observation = Observation(f"range_{uuid.uuid4().hex}")
        return df.observe(self.observation, F.min(expr).alias("start"), F.max(expr).alias("end"))


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc)


def audited_load(
    wh: Warehouse,
    load_type: str,
    table: str,
    build: Callable[[Watch], DataFrame],
    stamp: Stamp,
    range_expr: Column | None = None,
    *,
    stamp_lineage: bool = True,
    write: Callable[[DataFrame], None] | None = None,
    clock: Callable[[], _dt.datetime] = _now,
) -> DataFrame:
    """Run `build` as one audited load into `table` and return the stored rows.

    `build(watch)` returns the rows to store; it may call `watch(df, expr)` on a frame
    inside its plan to log the range of `expr` there (before a deduplication, say),
    otherwise the range of `range_expr` over the stored rows is logged. With
    `stamp_lineage` the rows get the stamp's run id, start time and author; without it
    they keep their own lineage. Events: EXTRACTING before the build, then COMPLETED with
    the range (NULL for an empty load) or FAILED with the error text, re-raising it.
    """
    log = dict(run_id=stamp.run_id, load_type=load_type, table_name=table, author=stamp.author)
    wh.log_event(start=stamp.start, status="EXTRACTING", logged_at=clock(), **log)
    try:
        watch = _RangeWatch()
        rows = build(watch)
        if stamp_lineage:
            rows = stamp_rows(rows, stamp)
        else:
            rows = rows.withColumn(WRITTEN_BY, F.lit(stamp.run_id))
            if wh.exists(table):
                wh.add_column_if_missing(table, WRITTEN_BY, "STRING")
        if watch.observation is None:
            if range_expr is None:
                raise ValueError("no range to log: pass range_expr or call watch()")
            rows = watch(rows, range_expr)
        (write or (lambda df: wh.append(table, df)))(rows)
        metrics = watch.observation.get
        range_start, range_end = metrics.get("start"), metrics.get("end")
    except Exception as error:
        wh.log_event(
            start=stamp.start,
            status="FAILED",
            end=clock(),
            comments=f"{type(error).__name__}: {error}",
            logged_at=clock(),
            **log,
        )
        raise
    wh.log_event(
        start=stamp.start,
        status="COMPLETED",
        end=clock(),
        range_start=range_start,
        range_end=range_end,
        logged_at=clock(),
        **log,
    )
    if stamp_lineage:
        return wh.load_rows(table, stamp.run_id)
    return wh.table(table).where(F.col(WRITTEN_BY) == stamp.run_id).drop(WRITTEN_BY)
