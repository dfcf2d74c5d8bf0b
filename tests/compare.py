"""Compare a Spark DataFrame with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("tourism_cells", "indicator_cells", "country_codes", "source_files", "revision_feed")


def duckdb_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    rel = con.sql(sql)
    d_cols = list(rel.columns)
    s_cols = spark_df.columns
    if [c.lower() for c in d_cols] != [c.lower() for c in s_cols]:
        return False, f"columns differ: spark {s_cols} vs duckdb {d_cols}"
    d_rows = rows_of(rel.fetchall())
    s_rows = rows_of([tuple(r) for r in spark_df.collect()])
    if len(d_rows) != len(s_rows):
        return False, f"row counts differ: spark {len(s_rows)} vs duckdb {len(d_rows)}"
    for a, b in zip(s_rows, d_rows):
        if a != b:
            return False, f"first difference: spark {a} vs duckdb {b}"
    return True, f"{len(s_rows)} rows equal"
