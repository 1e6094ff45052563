"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["probe_results", "measurements", "measurement_data", "excluded_vps", "nameservers"]


def duckdb_rows(data_dir: str, sql: str, extra_facts=None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` over the tables of ``data_dir``; ``extra_facts`` (a pandas frame in export
    form) is appended to measurement_data."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        source = f"SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        if name == "measurement_data" and extra_facts is not None:
            con.register("extra_facts", extra_facts)
            source += " UNION ALL SELECT * FROM extra_facts"
        con.execute(f"CREATE VIEW {name} AS {source}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, (int, decimal.Decimal)) and not isinstance(value, bool):
        return float(value)
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, (dt.datetime, dt.date)):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return _norm(value.asDict(recursive=True))
    return value


def _key(row):
    return tuple((v is None, repr(type(v)) if v is not None else "", v if v is not None else 0) for v in row)


def normalised(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, tol) for x, y in zip(a, b))
    return a == b


def diff(spark_rows, duck_rows, limit=5) -> str | None:
    """None when equal as multisets (floats within 1e-9), else a short description."""
    a, b = normalised(spark_rows), normalised(duck_rows)
    if len(a) == len(b) and all(close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(map(str, a)), set(map(str, b))
    only_a = [r for r in a if str(r) not in sb][:limit]
    only_b = [r for r in b if str(r) not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
