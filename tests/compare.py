"""Helpers for comparing a Spark result with a DuckDB result of the same SQL."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

LANDED = ["candle_pages", "trade_log", "market_pages", "score_requests", "run_configs", "contract_series"]


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in LANDED:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = s.astype("datetime64[us]").astype(str)
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
        elif pd.api.types.is_bool_dtype(s):
            out[c] = s.astype(object).map(lambda v: None if v is None else str(bool(v)))
    return out


def assert_frames_match(spark_df: pd.DataFrame, duck_df: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9) -> None:
    """Equal as multisets of rows: same columns, same rows after sorting, floats close."""
    assert list(spark_df.columns) == list(duck_df.columns), (list(spark_df.columns), list(duck_df.columns))
    assert len(spark_df) == len(duck_df), f"row counts differ: spark {len(spark_df)} vs reference {len(duck_df)}"
    a, b = _norm(spark_df), _norm(duck_df)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]
    order = keys + floats
    a = a.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    b = b.sort_values(order, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if c in floats or pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(dtype="float64")
            yv = pd.to_numeric(y, errors="coerce").to_numpy(dtype="float64")
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, rtol=rtol, atol=atol) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, f"column {c}: {len(bad)} rows differ, first {a.iloc[bad[0]].to_dict()} vs {b.iloc[bad[0]].to_dict()}"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            bad = [i for i, (u, v) in enumerate(zip(xs, ys)) if str(u) != str(v)]
            assert not bad, f"column {c}: {len(bad)} rows differ, first {xs[bad[0]]!r} vs {ys[bad[0]]!r}"
