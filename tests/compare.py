"""Compare a Spark result with a DuckDB statement over the same tables.

Used by the tests: both sides are read into pandas, rows are compared as
multisets (order ignored), and doubles must agree to 1e-9.
"""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for p in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(p))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, round(v, 9))
    if isinstance(v, pd.Timestamp):
        return (1, v.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.datetime):
        return (1, v.replace(tzinfo=None).isoformat())
    if isinstance(v, datetime.date):
        return (1, datetime.datetime(v.year, v.month, v.day).isoformat())
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return (1, round(v, 9))
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, int):
        return (1, float(v))
    return (1, str(v))


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in pdf.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def diff(spark_df: DataFrame, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    a = spark_df.toPandas()
    b = duckdb_result(sql, data_dir)
    if list(a.columns) != list(b.columns):
        return f"columns differ: {list(a.columns)} vs {list(b.columns)}"
    ra, rb = rows_of(a), rows_of(b)
    if ra == rb:
        return None
    from collections import Counter
    ca, cb = Counter(ra), Counter(rb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"{len(ra)} vs {len(rb)} rows; spark only {only_a}; duckdb only {only_b}"
