"""Compare a Spark result with DuckDB running reference SQL over the same Parquet tables."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("occurrence", "target_column", "load_run", "metrics_log")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalize(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        values = out[col]
        if pd.api.types.is_datetime64_any_dtype(values):
            out[col] = values.astype("datetime64[us]").astype(object).where(values.notna(), None)
        elif values.dtype == object:
            out[col] = values.map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray))
                                  else tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        elif pd.api.types.is_float_dtype(values) or pd.api.types.is_integer_dtype(values):
            out[col] = values.astype("float64")
    return out


def _sort(frame: pd.DataFrame) -> pd.DataFrame:
    keyed = frame.copy()
    keys = []
    for col in frame.columns:
        key = f"__k_{col}"
        keyed[key] = frame[col].map(lambda v: (v is None or (isinstance(v, float) and np.isnan(v)),
                                               repr(v)))
        keys.append(key)
    return keyed.sort_values(keys).drop(columns=keys).reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, tables_dir: str, rtol: float = 1e-7,
                     columns: list[str] | None = None) -> None:
    """The multiset of rows of ``spark_df`` equals that of ``sql`` (floats within rtol)."""
    got = spark_df.toPandas()
    want = duck(tables_dir).execute(sql).df()
    if columns is not None:
        got, want = got[columns], want[columns]
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got, want = _sort(_normalize(got)), _sort(_normalize(want))
    for col in got.columns:
        a, b = got[col].tolist(), want[col].tolist()
        for i, (x, y) in enumerate(zip(a, b)):
            if x is None or (isinstance(x, float) and np.isnan(x)):
                assert y is None or (isinstance(y, float) and np.isnan(y)), (col, i, x, y)
            elif isinstance(x, float) and isinstance(y, float):
                assert np.isclose(x, y, rtol=rtol, atol=1e-9), (col, i, x, y)
            else:
                assert x == y, (col, i, x, y)
