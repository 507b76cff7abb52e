"""Order-insensitive comparison of a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["taxi_zones", "trip_landing", "ride_deliveries", "tracker_messages", "job_failures", "seed_trips"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v)
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), 6)
    except ImportError:
        pass
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def rows_equal(spark_rows, duck_rows, columns) -> tuple[bool, str]:
    a = sorted((tuple(_norm(r[c]) for c in columns) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_key)
    if len(a) != len(b):
        return False, f"row count {len(a)} != {len(b)}"
    for i, (x, y) in enumerate(zip(a, b)):
        for cx, cy, name in zip(x, y, columns):
            if isinstance(cx, float) and isinstance(cy, float):
                if not math.isclose(cx, cy, rel_tol=1e-9, abs_tol=1e-6):
                    return False, f"row {i} col {name}: {cx!r} != {cy!r}\n{x}\n{y}"
            elif cx != cy:
                return False, f"row {i} col {name}: {cx!r} != {cy!r}\n{x}\n{y}"
    return True, ""
