"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["accounts", "features", "feature_usage", "onboarding_lists",
          "served_recommendations", "experiment_outcomes"]


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, repr(round(x, 5)) if isinstance(x, float) else repr(x)) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(_norm(x.asDict(recursive=True) if hasattr(x, "asDict") else x) for x in r))
    return out


def compare(df, sql: str, folder: str, tol: float = 1e-6, max_report: int = 5):
    """Return a list of mismatch messages (empty when equal as multisets)."""
    con = duck_connection(folder)
    expected_df = con.execute(sql).fetchdf()
    cols = list(df.columns)
    problems = []
    if [c.lower() for c in expected_df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: spark {cols} vs sql {list(expected_df.columns)}")
        return problems
    exp = [tuple(_norm(v) for v in row) for row in expected_df.itertuples(index=False, name=None)]
    got = spark_rows(df)
    if len(exp) != len(got):
        problems.append(f"row count: spark {len(got)} vs sql {len(exp)}")
    exp_sorted = sorted(exp, key=_key)
    got_sorted = sorted(got, key=_key)
    for a, b in zip(got_sorted, exp_sorted):
        if not _close(a, b, tol):
            problems.append(f"spark {a} != sql {b}")
            if len(problems) >= max_report:
                break
    return problems
