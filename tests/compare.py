"""Comparing Spark results with DuckDB SQL results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

TABLES = ("places", "weekly_patterns", "image_boxes", "link_catalogs", "pattern_archives")


def duck(folder: Path) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6) + 0.0
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if hasattr(value, "tolist"):
        return norm(value.tolist())
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    return value


def sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=sort_key)


def duck_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()), key=sort_key)


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "") -> None:
    if actual == expected:
        return
    from collections import Counter
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    raise AssertionError(
        f"{label}: {len(actual)} rows vs {len(expected)} expected; "
        f"missing {missing}; unexpected {extra}")
