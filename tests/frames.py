"""Compare DataFrames as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ["log_lines", "log_messages", "task_batches", "labelled_tasks"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    return con


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (np.ndarray, list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(value)
        if ts is pd.NaT:
            return None
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(value, (bool, np.bool_)):
        return bool(value)
    if isinstance(value, (int, np.integer)):
        return int(value)
    if isinstance(value, (float, np.floating)):
        if math.isnan(value):
            return None
        return round(float(value), digits)
    if value is pd.NA or value is pd.NaT:
        return None
    return value


def rows(pdf: pd.DataFrame, columns: list[str], digits: int = 5) -> Counter:
    data = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in rec) for rec in data.itertuples(index=False))


def spark_rows(df, digits: int = 5) -> tuple[list[str], Counter]:
    pdf = df.toPandas()
    return list(df.columns), rows(pdf, list(df.columns), digits)


def sql_rows(con, sql: str, columns: list[str], digits: int = 5) -> Counter:
    pdf = con.sql(sql).df()
    missing = [c for c in columns if c not in pdf.columns]
    assert not missing, f"SQL lacks columns {missing}"
    return rows(pdf, columns, digits)


def diff(expected: Counter, actual: Counter, limit: int = 5) -> str:
    extra = list((actual - expected).elements())[:limit]
    lost = list((expected - actual).elements())[:limit]
    return f"unexpected {extra}\nmissing {lost}"
