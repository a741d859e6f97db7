"""Compare a Spark DataFrame with a DuckDB statement over the same landing tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import numpy as np
import pandas as pd

TABLES = ("weather_responses", "cities", "load_log")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and s.map(lambda v: isinstance(v, dt.date)).any():
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-6) -> None:
    """Same columns (by name, in order) and the same multiset of rows; floats within rtol."""
    got, expected = _normalise(got), _normalise(expected)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    sortable = [c for c in cols if not got[c].map(lambda v: isinstance(v, (list, np.ndarray))).any()]
    g = got.sort_values(sortable, na_position="first").reset_index(drop=True)
    e = expected.sort_values(sortable, na_position="first").reset_index(drop=True)
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype(float), b.astype(float)
            same = (a.isna() & b.isna()) | np.isclose(a, b, rtol=rtol, atol=1e-9)
        else:
            a, b = a.astype(object), b.astype(object)
            same = (a.isna() & b.isna()) | (a == b)
        bad = ~same
        if bad.any():
            i = int(np.flatnonzero(bad.to_numpy())[0])
            raise AssertionError(
                f"column {c} differs in {int(bad.sum())} rows; first got "
                f"{g.loc[i].to_dict()} expected {e.loc[i].to_dict()}"
            )
