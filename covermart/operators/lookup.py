"""Restricting a portfolio-wide report to some keys, and matching reversals."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Keys = str | Iterable[str] | DataFrame | None


def restrict(df: DataFrame, column: str, keys: Keys) -> DataFrame:
    """Rows of ``df`` whose ``column`` is one of ``keys``: one locator, a list
    of locators (an ``isin`` filter pushed into the scan), or a DataFrame with
    that column (a semi-join). ``None`` keeps every row."""
    if keys is None:
        return df
    if isinstance(keys, DataFrame):
        return df.join(keys.select(F.col(column)).distinct(), column, "left_semi")
    if isinstance(keys, str):
        return df.filter(F.col(column) == F.lit(keys))
    return df.filter(F.col(column).isin(list(keys)))


def match_reversals(df: DataFrame, key: str, pointer: str, eligible: Column,
                    carry: Iterable[str] = ()) -> DataFrame:
    """Left-join each row to the rows that reverse it (``pointer`` = its ``key``).

    ``eligible`` is tested on the left row inside the join condition: an
    ineligible row is kept with NULL reversal columns, never removed. The
    join stays keyed on ``key``. Adds ``_rev_id`` and ``reversal_<c>`` for
    each column in ``carry``.
    """
    rev = df.filter(F.col(pointer).isNotNull()).select(
        F.col(pointer).alias("_rev_of"), F.col(key).alias("_rev_id"),
        *[F.col(c).alias(f"reversal_{c}") for c in carry])
    return df.join(rev, (F.col(key) == F.col("_rev_of")) & eligible, "left").drop("_rev_of")
