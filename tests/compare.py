"""Comparing a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import pandas as pd

from wellflow.tables import STATE_TABLES, WELL_TABLES, table_path


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in (*WELL_TABLES, *STATE_TABLES):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con.execute(sql).fetchdf()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{digits}g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00"
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns, digits: int = 9) -> Counter:
    df = df[list(columns)].astype(object).where(pd.notna(df[list(columns)]), None)
    return Counter(tuple(_norm(v, digits) for v in row) for row in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, duck_df: pd.DataFrame, digits: int = 9) -> None:
    cols = list(spark_df.columns)
    assert [c.lower() for c in cols] == [c.lower() for c in duck_df.columns], (cols, list(duck_df.columns))
    duck_df = duck_df.set_axis(cols, axis=1)
    got = rows_of(spark_df.toPandas(), cols, digits)
    want = rows_of(duck_df, cols, digits)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
