"""Duplicate handling: identical copies and conflicting copies of one key."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType


# Up to this many keys or values (some 100 MB) are broadcast to the scans that look for them.
BROADCAST_VALUES = 1_000_000


def unused_name(columns: Iterable[str], stem: str) -> str:
    """``stem``, or ``stem_2`` and so on, whichever none of ``columns`` has."""
    taken = {c.lower() for c in columns}
    name, n = stem, 1
    while name.lower() in taken:
        n += 1
        name = f"{stem}_{n}"
    return name


def row_digest(schema: StructType) -> Column:
    """A 64-bit hash of a whole row that tells NULLs apart by their column.

    For comparing a row with one other of the same key; it does not stand for a
    row among all others.
    """
    parts: list[Column] = []
    for field in schema:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(value, {"ignoreNullFields": "false"})
        parts += [value.isNull(), value]
    return F.xxhash64(*parts)


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys (NULL too) that more than one row of ``df`` has. Only keys are shuffled."""
    return df.groupBy(key).count().filter(F.col("count") > 1).select(key)


def split_conflicts(df: DataFrame, key: str, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Split rows by ``key`` into (one row per key whose rows are all identical,
    keys whose rows differ).

    With ``repeated`` (the :func:`repeated_keys` of ``df``), only the rows of these
    keys are compared; all others are passed on as they are scanned. If ``repeated``
    is broadcast, they are not even shuffled.

    One aggregation by key computes the least and greatest whole row; the
    rows of a key are all identical exactly when these are equal (NULLs
    compare equal). Partial aggregation keeps a hot key from landing whole
    on one task.
    """
    if repeated is not None:
        named = repeated.select(F.col(key).alias("_repeated"))
        match = df[key].eqNullSafe(F.col("_repeated"))
        clean, conflicting = split_conflicts(df.join(named, match, "left_semi"), key)
        return df.join(named, match, "left_anti").unionByName(clean), conflicting
    cols = [c for c in df.columns]
    row = F.struct(*[F.col(c).alias(c) for c in cols])
    per_key = df.groupBy(key).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    same = F.col("_lo").eqNullSafe(F.col("_hi"))
    clean = per_key.filter(same).select(*[F.col(f"_lo.{c}").alias(c) for c in cols])
    conflicting = per_key.filter(~same).select(key)
    return clean, conflicting


def rows_of_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """All rows of ``df`` whose ``key`` is in ``keys``."""
    return df.join(keys, key, "left_semi")
