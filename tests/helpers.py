"""Building broker records in tests and comparing frames with DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import json

import duckdb
import numpy as np
import pandas as pd

from contractflow.sources.topics import BROKER_SCHEMA, table_path

UTC = dt.timezone.utc
TABLES = ("order_topic", "customer_topic", "other_topics", "product_registry", "consumer_log")


def record(value, *, partition=0, offset=0, ts="2026-03-01T00:00:00", key=None, topic="orders.input"):
    """One broker record; ``value`` may be a dict (encoded as JSON), text, bytes or None."""
    if isinstance(value, dict):
        value = json.dumps(value).encode()
    elif isinstance(value, str):
        value = value.encode()
    stamp = dt.datetime.fromisoformat(ts).replace(tzinfo=UTC)
    return (key.encode() if isinstance(key, str) else key, value, topic, partition, offset, stamp, 0)


def records_df(spark, rows):
    return spark.createDataFrame(rows, BROKER_SCHEMA)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(tables_dir, t)}')")
    return con


def _norm(s: pd.Series) -> pd.Series:
    if pd.api.types.is_datetime64_any_dtype(s):
        if getattr(s.dt, "tz", None) is not None:
            s = s.dt.tz_convert("UTC").dt.tz_localize(None)
        return s.astype("datetime64[us]")
    if s.dtype == object:
        return s.map(lambda v: bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v)
    return s


def assert_same(actual: pd.DataFrame, expected: pd.DataFrame, keys, rel=1e-9):
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = actual.apply(_norm).sort_values(list(keys)).reset_index(drop=True)
    b = expected.apply(_norm).sort_values(list(keys)).reset_index(drop=True)
    assert len(a) == len(b), (len(a), len(b))
    for c in a.columns:
        x, y = a[c], b[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xs, ys = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            ok = np.isclose(xs, ys, rtol=rel, atol=1e-9, equal_nan=True)
            assert ok.all(), (c, a[~ok].head(), b[~ok].head())
        else:
            bad = ~((x == y) | (x.isna() & y.isna()))
            assert not bad.any(), (c, a[bad].head(), b[bad].head())
