"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def _key(row):
    return tuple((v is None, str(type(v).__name__) if v is not None else "", v if v is not None else 0)
                 for v in (round(x, 6) if isinstance(x, float) else x for x in row))


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) and type(a) is type(b) or a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    out = []
    for r in res.fetchall():
        rec = dict(zip(names, r))
        out.append(tuple(_norm(rec[c]) for c in columns))
    return out


def diff(spark_rows, sql_rows, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows (empty when they agree)."""
    a = sorted(spark_rows, key=_key)
    b = sorted(sql_rows, key=_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs sql {len(b)}")
    for x, y in zip(a, b):
        if len(problems) >= limit:
            break
        if not all(_close(p, q) for p, q in zip(x, y)):
            problems.append(f"spark {x} != sql {y}")
    return problems


def check(df, data_dir: str, sql: str, ordered: bool = False) -> list[str]:
    columns = df.columns
    con = duck(data_dir)
    s_rows = rows_of_spark(df, columns)
    q_rows = rows_of_sql(con, sql, columns)
    if ordered:
        probs = [f"row {i}: spark {x} != sql {y}" for i, (x, y) in enumerate(zip(s_rows, q_rows))
                 if not all(_close(p, q) for p, q in zip(x, y))][:5]
        if len(s_rows) != len(q_rows):
            probs.insert(0, f"row counts differ: spark {len(s_rows)} vs sql {len(q_rows)}")
        return probs
    return diff(s_rows, q_rows)
