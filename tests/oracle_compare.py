"""Row-set comparison of a Spark report with an independent DuckDB statement."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

from covermart.sources.schemas import ALL_TABLES


def normalize(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, Decimal):
        return ("num", format(value.normalize(), "f") if value != 0 else "0")
    if isinstance(value, float):
        if math.isnan(value):
            return ("float", "nan")
        return ("float", float(f"{value:.9g}"))
    if isinstance(value, int):
        return ("num", str(value))
    if isinstance(value, dict):
        if set(value) == {"key", "value"} and isinstance(value["key"], list):
            value = dict(zip(value["key"], value["value"]))
        return ("map", tuple(sorted((normalize(k), normalize(v)) for k, v in value.items())))
    if isinstance(value, list):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "asDict"):
        return ("map", tuple(sorted((k, normalize(v)) for k, v in value.asDict().items())))
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return value


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in ALL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def compare(df, root: str, sql: str, ordered_by: list[str] | None = None) -> list[str]:
    """Problems found comparing ``df`` with ``sql`` over the tables at ``root``."""
    problems = []
    cols, expected = duck_rows(root, sql)
    if list(df.columns) != cols:
        problems.append(f"columns differ: {df.columns} vs {cols}")
        return problems
    got = df.collect()
    got_n = Counter(tuple(normalize(v) for v in r) for r in got)
    exp_n = Counter(tuple(normalize(v) for v in r) for r in expected)
    if got_n != exp_n:
        extra = list((got_n - exp_n).elements())[:3]
        missing = list((exp_n - got_n).elements())[:3]
        problems.append(f"rows differ ({len(got)} vs {len(expected)}): extra {extra} missing {missing}")
    if ordered_by and not problems:
        idx = [cols.index(c) for c in ordered_by]
        # Ascending with NULLs first, as Spark sorts; Python compares strings by
        # code point, which is the order of their UTF-8 bytes.
        keys = [tuple((0,) if r[i] is None else (1, r[i]) for i in idx) for r in got]
        if any(a > b for a, b in zip(keys, keys[1:])):
            problems.append(f"not ordered by {ordered_by}")
    return problems
