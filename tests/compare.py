"""Order-insensitive comparison of query results, with a tolerance for float noise."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime, dt.date)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        # DuckDB structs arrive as dicts in field order, Spark structs as Rows (tuples)
        return tuple(_norm(x) for x in v.values())
    return v


def _missing(x) -> bool:
    if isinstance(x, (list, tuple, dict, np.ndarray)):
        return False
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if _missing(x) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, duck_df: pd.DataFrame) -> None:
    columns = list(spark_df.columns)
    got = rows(spark_df.toPandas(), columns)
    want = rows(duck_df, columns)
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-4), (g, w)
            else:
                assert a == b, (g, w)
