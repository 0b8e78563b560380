"""Compare a Spark result with a DuckDB reference query as unordered bags."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("page_views", "mirror_views", "setting_changes", "profiles", "raw_messages", "text_lines", "stream_records")


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=True)
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() and abs(v) < 2**53 else round(v, 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.value // 1000
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return pd.Timestamp(v).value // 1000
    if hasattr(v, "hour"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(sorted((_norm_value(x) for x in v), key=repr))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(pdf: pd.DataFrame, columns) -> list:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(want.columns)
    assert list(got.columns) == cols, (list(got.columns), cols)
    g, w = rows(got, cols), rows(want, cols)
    if g != w:
        gs, ws = set(g), set(w)
        extra = [r for r in g if r not in ws][:5]
        missing = [r for r in w if r not in gs][:5]
        raise AssertionError(f"{len(g)} vs {len(w)} rows; extra={extra} missing={missing}")
    return len(g)
