"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["symbols", "extract_batches", "extract_cells", "raw_quotes",
          "arrival_events", "raw_objects", "raw_landings", "raw_file_versions", "backfill_runs"]


def duck(tables_dir: str, sql: str, parameters: dict | None = None) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql, parameters).fetchdf()


def _norm(v):
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else str(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, ordered: bool = False) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = rows_of(got)
    b = rows_of(expected)
    assert len(a) == len(b), f"{len(a)} rows against {len(b)}"
    if not ordered:
        a = sorted(a, key=_key)
        b = sorted(b, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert all(_close(p, q) for p, q in zip(x, y)), f"row {i}: {x} != {y}"


def duck_many(tables_dir: str, sql: str, parameters: list[dict]) -> pd.DataFrame:
    """The rows of ``sql`` for each set of named parameters, together."""
    return pd.concat([duck(tables_dir, sql, own) for own in parameters], ignore_index=True)
