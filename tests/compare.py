"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(root: str, sql: str, tables: list[str]) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(df: pd.DataFrame, floats: set[str]) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if c in floats:
            out[c] = pd.to_numeric(s, errors="coerce").astype(float)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else str(int(v)))
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.map(lambda v: None if pd.isna(v) else pd.Timestamp(v).isoformat())
        else:
            def text(v):
                if v is None or (isinstance(v, float) and np.isnan(v)):
                    return None
                if hasattr(v, "isoformat"):
                    return pd.Timestamp(v).isoformat()
                if isinstance(v, (list, tuple, np.ndarray)):
                    return repr([text(x) for x in v])
                if isinstance(v, (int, np.integer)):
                    return str(int(v))
                return str(v)
            out[c] = s.map(text)
    return out


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Same column names, same multiset of rows (floats compared with tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    float_cols = {c for c in actual.columns
                  if pd.api.types.is_float_dtype(actual[c]) or pd.api.types.is_float_dtype(expected[c])}
    a, e = _normalise(actual, float_cols), _normalise(expected, float_cols)
    floats = [c for c in a.columns if c in float_cols]
    keys = [c for c in a.columns if c not in floats]
    a = a.sort_values(keys + floats, na_position="first", key=lambda s: s.astype(str) if s.dtype != float else s)
    e = e.sort_values(keys + floats, na_position="first", key=lambda s: s.astype(str) if s.dtype != float else s)
    a, e = a.reset_index(drop=True), e.reset_index(drop=True)
    for c in keys:
        diff = a[c].fillna("<NULL>") != e[c].fillna("<NULL>")
        assert not diff.any(), f"column {c} differs:\n{pd.concat([a[diff].head(), e[diff].head()], axis=1)}"
    for c in floats:
        ok = np.isclose(a[c].to_numpy(), e[c].to_numpy(), rtol=rtol, atol=1e-9, equal_nan=True)
        assert ok.all(), f"column {c} differs:\n{pd.concat([a[~ok].head(), e[~ok].head()], axis=1)}"
