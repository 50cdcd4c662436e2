"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import datetime

import duckdb
import numpy as np
import pandas as pd

TABLES = ("churn_labels", "member_profiles", "payment_events", "listening_logs", "model_scores", "past_results")


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, datetime.datetime)):
        if (v.hour, v.minute, v.second, v.microsecond) == (0, 0, 0, 0):
            return v.date().isoformat()
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return str(a) == str(b)


def assert_same(spark_df, sql: str, data_dir: str, keys: list[str], rel: float = 1e-6, abs_: float = 1e-6) -> int:
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def key_of(r, idx):
        return tuple("\x00" if r[i] is None else str(r[i]) for i in idx)

    idx = [cols.index(k) for k in keys]
    g = sorted(rows(got, cols), key=lambda r: key_of(r, idx))
    w = sorted(rows(want, cols), key=lambda r: key_of(r, idx))
    bad = []
    for a, b in zip(g, w):
        for i, c in enumerate(cols):
            if not _close(a[i], b[i], rel, abs_):
                bad.append((c, a[idx[0]] if idx else None, a[i], b[i]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
    return len(g)
