"""Row-set comparison of a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

from fleetpulse.sources.tables import TABLES


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, int):
        return v
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, MapValue):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


class MapValue(dict):
    """A dict that came from a MAP column (compared as a key-sorted set of entries)."""


def spark_rows(df):
    out = []
    for row in df.collect():
        out.append(tuple(_norm(_row_value(x)) for x in row))
    return out


def _row_value(x):
    from pyspark.sql import Row

    if isinstance(x, Row):
        return tuple(_row_value(y) for y in x)
    if isinstance(x, list):
        return [_row_value(y) for y in x]
    if isinstance(x, dict):
        return MapValue({k: _row_value(y) for k, y in x.items()})
    return x


def duckdb_rows(root: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    is_map = [str(d[1]).upper().startswith("MAP") for d in con.description]
    out = []
    for r in rows:
        out.append(tuple(_norm(MapValue(x) if m and isinstance(x, dict) else x) for x, m in zip(r, is_map)))
    return cols, out


def sort_key(row):
    return repr(row)


def assert_same_rows(got, want, name=""):
    g = sorted(got, key=sort_key)
    w = sorted(want, key=sort_key)
    if g != w:
        extra = [r for r in g if r not in w][:5]
        missing = [r for r in w if r not in g][:5]
        raise AssertionError(
            f"{name}: {len(g)} rows vs {len(w)} expected\n extra: {extra}\n missing: {missing}"
        )
