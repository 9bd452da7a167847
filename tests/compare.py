"""Order-free comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("instruments", "series_catalog", "feed_payloads", "raw_quotes", "model_runs", "model_versions",
          "forecast_runs")


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan") if math.isnan(v) else (2, round(v, 6)))
        else:
            out.append((3, str(v)))
    return tuple(out)


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if not isinstance(a, (int, float)) or not isinstance(b, (int, float)):
            return False
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two row multisets (empty when they agree)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} duckdb {len(b)}")
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_tol) for p, q in zip(x, y)):
            problems.append(f"spark {x} != duckdb {y}")
            if len(problems) > 5:
                break
    return problems


def compare(df, con: duckdb.DuckDBPyConnection, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    spark_cols = df.columns
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if [c.lower() for c in spark_cols] != [c.lower() for c in duck_cols]:
        return [f"columns differ: spark {spark_cols} duckdb {duck_cols}"]
    return diff_rows([tuple(r) for r in df.collect()], duck_rows, rel, abs_tol)
