"""Compare Spark results with DuckDB statements of the same results."""

from __future__ import annotations

import math

import duckdb


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in ("credit_accounts", "account_scores", "applications", "account_upload"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _key(row: tuple) -> tuple:
    return tuple((x is None, str(x)) for x in row)


def mismatches(spark_rows: list[tuple], duck: list[tuple], ordered: bool, tol: float = 1e-9) -> list[str]:
    if len(spark_rows) != len(duck):
        return [f"row count {len(spark_rows)} vs {len(duck)}"]
    a, b = (spark_rows, duck) if ordered else (sorted(spark_rows, key=_key), sorted(duck, key=_key))
    out = []
    for x, y in zip(a, b):
        if not _close(x, y, tol):
            out.append(f"{x} != {y}")
    return out
