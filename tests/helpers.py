"""Small marts built from Python rows for hand-worked cases."""

from __future__ import annotations

from decimal import Decimal

from covermart.sources.mart import Mart
from covermart.sources.schemas import SCHEMAS, ALL_TABLES

DAY = 86_400_000


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def make_mart(spark, **tables) -> Mart:
    """A mart whose tables hold the given rows (dicts; missing columns NULL)."""
    frames = {}
    for name in ALL_TABLES:
        schema = SCHEMAS[name]
        rows = [tuple(row.get(f) for f in schema.fieldNames()) for row in tables.get(name, [])]
        frames[name] = spark.createDataFrame(rows, schema)
    return Mart.from_frames(frames)
