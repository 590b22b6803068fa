"""Running the DuckDB statements of each report and comparing results."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("impressions", "pageviews", "messages", "banner_events")


def duck(root) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    return v


def rows(values) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in values]


def same_rows(got: list[tuple], want: list[tuple]) -> None:
    """Equal as multisets."""
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, f"missing {list(missing)[:3]}, extra {list(extra)[:3]}"


def within_sketch_error(got: list[tuple], want: list[tuple]) -> None:
    """Same keys; the last column within 3% or 2 of the exact value."""
    g = {r[:-1]: r[-1] for r in got}
    w = {r[:-1]: r[-1] for r in want}
    assert g.keys() == w.keys()
    bad = {k: (g[k], w[k]) for k in w if abs(g[k] - w[k]) > max(2, 0.03 * w[k])}
    assert not bad, list(bad.items())[:5]


def ordered_by(got: list[tuple], key) -> None:
    """Rows appear in ``key`` order."""
    keys = [key(r) for r in got]
    assert keys == sorted(keys)
