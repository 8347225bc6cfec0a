"""Comparing a Spark answer with a DuckDB answer, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def duckdb_answer(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in ("payments", "customers", "report_regions"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'")
    rel = con.sql(sql)
    return list(rel.columns), [tuple(r) for r in rel.fetchall()]


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, 0.0 if math.isnan(v) else round(v, 2), ""))
        elif v is None:
            out.append((0, 0.0, ""))
        else:
            out.append((2, 0.0, str(v)))
    return out


def same_value(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], ordered: bool = False) -> None:
    left = [tuple(norm(v) for v in r) for r in spark_rows]
    right = [tuple(norm(v) for v in r) for r in sql_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: widths differ"
        assert all(same_value(x, y) for x, y in zip(a, b)), f"row {i} differs:\n spark {a}\n sql   {b}"
