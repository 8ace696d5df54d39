"""Comparing query results as multisets of rows."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("mail_files", "inbound_mails", "raw_files", "stored_models", "documents", "labels")


def duck(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_cell(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _cell(x)) for k, x in v.items()))
    return v


def _scalar_missing(v) -> bool:
    if isinstance(v, (list, tuple, dict, str, bytes)) or hasattr(v, "tolist") and not isinstance(v, pd.Timestamp):
        return False
    return bool(pd.isna(v))


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(None if _scalar_missing(v) else _cell(v) for v in rec))
    return sorted(out, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    columns = list(expected.columns)
    assert spark_df.columns == columns
    got = rows(spark_df.toPandas(), columns)
    want = rows(expected, columns)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g == w
