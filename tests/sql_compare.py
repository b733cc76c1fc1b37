"""Runs reference SQL in DuckDB over a table folder and compares it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["members", "claims", "claim_lines", "scores", "matrix_lines", "match_overrides"]


def run_sql(table_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(table_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_null(v) -> bool:
    return v is None or (not isinstance(v, (tuple, list, np.ndarray)) and bool(pd.isna(v)))


def _norm_value(v):
    if isinstance(v, (list, np.ndarray)):
        return tuple(np.round(np.asarray(v, dtype=float), 9))
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return str(ts.date()) if ts.time() == dt.time(0) else str(ts)
    if isinstance(v, dt.date):
        return str(v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def _normalize(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(None if _is_null(v) else _norm_value(v) for v in r)
            for r in df.itertuples(index=False, name=None)]

    def key(r):
        return tuple((0, "") if v is None else (1, f"{v:.6g}" if isinstance(v, float) else str(v))
                     for v in r)

    return sorted(rows, key=key)


def assert_same(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(spark_df.columns) == list(sql_df.columns)
    assert len(spark_df) == len(sql_df), f"{len(spark_df)} rows against {len(sql_df)}"
    for i, (a, b) in enumerate(zip(_normalize(spark_df), _normalize(sql_df))):
        for col, x, y in zip(spark_df.columns, a, b):
            if x is None or y is None:
                assert x is None and y is None, f"row {i} {col}: {x} against {y}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=rel), \
                    f"row {i} {col}: {x} against {y}"
            else:
                assert x == y, f"row {i} {col}: {x} against {y}"
