"""Comparing a Spark result with a DuckDB statement over the same Parquet tables.

Statements about the star and its reports start from the stored ledger, the view
``lancamentos``, whose rows ``test_golden_ledger`` checks by hand-worked values.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import tempfile
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

from razao import jobs

TABLES = ["e640lct", "e640rat", "e640lot", "e046hpd", "e044ccu", "e045pla", "e070fil", "e070emp", "e600mcc"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


_ledgers: dict[str, str] = {}


def stored_ledger(spark, folder: str) -> str:
    """Where the ledger built from a folder's tables is stored, once for each test run."""
    if folder not in _ledgers:
        path = f"{tempfile.mkdtemp(prefix='run-')}/lancamentos"
        jobs.silver_ledger(spark, folder).write.parquet(path)
        _ledgers[folder] = path
    return _ledgers[folder]


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 4) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def compare(spark_df, sql: str, folder: str, max_show: int = 5) -> None:
    """Assert the Spark DataFrame and the DuckDB result hold the same columns and rows (as multisets)."""
    got_pd = spark_df.toPandas()
    con = duck(folder)
    if "FROM lancamentos)" in sql:
        con.execute(f"CREATE VIEW lancamentos AS SELECT * FROM read_parquet('{stored_ledger(spark_df.sparkSession, folder)}/*.parquet')")
    exp_pd = con.execute(sql).df()
    assert list(got_pd.columns) == list(exp_pd.columns), f"columns {list(got_pd.columns)} != {list(exp_pd.columns)}"
    got, exp = rows(got_pd), rows(exp_pd)
    if got != exp:
        extra = list((got - exp).items())[:max_show]
        missing = list((exp - got).items())[:max_show]
        raise AssertionError(
            f"{sum(got.values())} rows vs {sum(exp.values())} expected\nunexpected: {extra}\nmissing: {missing}"
        )
