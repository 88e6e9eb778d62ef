"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("sell_in_lines", "demand_plan", "price_candidates")


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.hour == 0 and v.minute == 0 and v.second == 0 and v.microsecond == 0:
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, float) else f"{v:.6e}")
                 for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, key: list[str] | None = None,
            rel: float = 1e-6, abs_tol: float = 1e-6) -> list[str]:
    """Return a list of mismatch descriptions; empty means the results agree."""
    problems = []
    scols = list(spark_pdf.columns)
    missing = [c for c in scols if c not in duck_pdf.columns]
    if missing:
        problems.append(f"columns missing from SQL result: {missing}")
        scols = [c for c in scols if c in duck_pdf.columns]
    if len(spark_pdf) != len(duck_pdf):
        problems.append(f"row count: spark {len(spark_pdf)} vs sql {len(duck_pdf)}")
    order = (key or []) + [c for c in scols if c not in (key or [])]
    a = sorted(rows_of(spark_pdf, order), key=_sort_key)
    b = sorted(rows_of(duck_pdf, order), key=_sort_key)
    bad = 0
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel, abs_tol) for x, y in zip(ra, rb)):
            bad += 1
            if bad <= 5:
                diffs = [(c, x, y) for c, x, y in zip(order, ra, rb) if not _close(x, y, rel, abs_tol)]
                problems.append(f"row differs: {diffs} | spark={ra}")
    if bad:
        problems.append(f"{bad} differing rows")
    return problems
