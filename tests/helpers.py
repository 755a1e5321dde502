"""Comparing Spark results with results computed another way."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con


def _norm(df: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    df = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = df[c].dt.strftime("%Y-%m-%d")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return df.sort_values(cols, na_position="first", key=lambda s: s.astype(str)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-6) -> None:
    """Equal as bags of rows; floats compared with a tolerance, NULL equal to NULL."""
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    a, b = _norm(got, cols), _norm(want, cols)
    assert len(a) == len(b), (len(a), len(b))
    for c in cols:
        x, y = a[c], b[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not pd.api.types.is_bool_dtype(x):
            xx, yy = x.astype(float), y.astype(float)
            ok = (xx.isna() & yy.isna()) | ((xx - yy).abs() <= abs_tol + rel * yy.abs())
        else:
            ok = (x.isna() & y.isna()) | (x.astype(str) == y.astype(str))
        bad = ~ok
        assert not bad.any(), f"column {c}: {int(bad.sum())} rows differ\n{a[bad].head()}\n{b[bad].head()}"
