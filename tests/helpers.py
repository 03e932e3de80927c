"""Shared helpers for the tests: DuckDB reference runs and order-free comparison."""

from __future__ import annotations

import collections
import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.sql(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{tables_dir}/{name}'")
    return con.sql(sql).df()


def _canon(v):
    if v is None:
        return "NULL"
    if isinstance(v, (float, np.floating)):
        v = float(v)
        if math.isnan(v):
            return "NULL"
        return str(int(v)) if v == int(v) and abs(v) < 2**53 else repr(v)
    if isinstance(v, (np.integer,)):
        return str(int(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(_canon(x) for x in v) + "]"
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        t = pd.Timestamp(v)
        if t.tzinfo is not None:
            t = t.tz_convert("UTC").tz_localize(None)
        return t.isoformat()
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    try:
        if pd.isna(v):
            return "NULL"
    except (TypeError, ValueError):
        pass
    return str(v)


def rows_multiset(pdf: pd.DataFrame) -> collections.Counter:
    return collections.Counter("|".join(_canon(v) for v in row) for row in pdf.itertuples(index=False, name=None))


def assert_same_rows(ours: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(ours.columns) == list(expected.columns)
    a, b = rows_multiset(ours), rows_multiset(expected)
    only_ours = list((a - b).elements())[:5]
    only_expected = list((b - a).elements())[:5]
    assert not only_ours and not only_expected, (only_ours, only_expected)
