"""Pick one row per key by a total order: the skew-safe "latest row per key".

A window `row_number() over (partition by key order by ...) = 1` ships every row of a
key to one task before it can drop any. A grouped `max_by` over a struct ordering is an
aggregate instead: Spark combines map-side, so a hot key (one city holding a third of
the rows) is reduced inside every input partition before the shuffle, and each reducer
receives at most one partial winner per key per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PICK = "_picked"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per `keys`: the row with the greatest `order` tuple.

    `order` is compared lexicographically; callers make it total (ending in a unique
    column) so the pick is deterministic. Returns `keys` followed by `columns` (default:
    every other column of `df`), in the order given by `columns` when provided.
    """
    keys = list(keys)
    payload = [c for c in (columns or df.columns) if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order_cols)).alias(_PICK)
    )
    out = picked.select(*keys, *[F.col(f"{_PICK}.{c}").alias(c) for c in payload])
    if columns:
        out = out.select(*[c for c in columns if c in keys or c in payload])
    return out
