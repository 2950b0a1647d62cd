"""Latest row per key.

Per-key "latest" is an aggregate of ``max(struct(order..., payload...))``,
which Spark computes with a map-side partial aggregate: a hot key is reduced
inside each task before the shuffle, so no task ever holds all of one key's
rows. Struct ordering compares fields left to right with NULL lowest, which
is exactly "greatest first key, then greatest second key, NULL lowest".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   payload: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` tuple, with ``payload``."""
    fields = list(dict.fromkeys([*order, *payload]))
    best = F.max(F.struct(*[F.col(c).alias(c) for c in fields])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def latest_element(arr: Column, order: Sequence[str], where=None) -> Column:
    """The element of an array of structs with the greatest ``order`` tuple.

    Works inside a row (no shuffle): ``where`` optionally filters elements
    first. NULL when no element qualifies.
    """
    kept = F.filter(arr, where) if where is not None else arr
    keyed = F.transform(kept, lambda e: F.struct(*[e[c].alias(f"_k{i}") for i, c in enumerate(order)],
                                                 e.alias("_e")))
    return F.array_max(keyed)["_e"]
