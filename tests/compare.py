"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("farmer_submissions", "retailer_submissions", "farmer_codebook", "retailer_codebook")


def duckdb_result(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, (pd.Timestamp,)):
        return v.date().isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_df: pd.DataFrame, duck_df: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between two results; empty when they hold the same rows."""
    problems = []
    if list(spark_df.columns) != list(duck_df.columns):
        problems.append(f"columns differ: {list(spark_df.columns)} vs {list(duck_df.columns)}")
        return problems
    a, b = rows(spark_df, list(spark_df.columns)), rows(duck_df, list(duck_df.columns))
    if len(a) != len(b):
        problems.append(f"row counts differ: {len(a)} vs {len(b)}")
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    for r in only_a:
        problems.append(f"only in spark: {r}")
    for r in only_b:
        problems.append(f"only in duckdb: {r}")
    return problems
