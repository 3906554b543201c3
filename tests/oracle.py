"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from tidemark.sources.tables import SCHEMAS


def duckdb_result(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "", round(v, 4)))
        elif v is None:
            out.append((0, "", 0))
        elif isinstance(v, (int, bool)):
            out.append((1, "", float(v)))
        else:
            out.append((2, str(v), 0))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def compare(spark_df, root: str, sql: str, max_report: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal as multisets)."""
    cols = spark_df.columns
    s_rows = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    d_cols, d_raw = duckdb_result(root, sql)
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return [f"columns missing in SQL result: {missing}"]
    idx = [d_cols.index(c) for c in cols]
    d_rows = [tuple(_norm(r[i]) for i in idx) for r in d_raw]
    problems = []
    if len(s_rows) != len(d_rows):
        problems.append(f"row count spark={len(s_rows)} sql={len(d_rows)}")
    s_sorted, d_sorted = sorted(s_rows, key=_key), sorted(d_rows, key=_key)
    for a, b in zip(s_sorted, d_sorted):
        if len(problems) >= max_report:
            break
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   sql {b}")
    return problems
