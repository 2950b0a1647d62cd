"""Numbering the rows of each key in order of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermart.defaults import DAY_MS
from covermart.functions.temporal import floor_div


def number_in_time(df: DataFrame, key: str, at: str, ties: list[str], name: str,
                   span_ms: int = 30 * DAY_MS) -> DataFrame:
    """Add ``name``: the row's number within its ``key``, from 1, by ``at`` and then ``ties``.

    Rows are sorted within spans of time, and the number of rows in a key's earlier
    spans is added. So a key with very many rows is sorted by many tasks.
    """
    spans = df.withColumn("_span", floor_div(at, span_ms))
    earlier = Window.partitionBy(key).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = (spans.groupBy(key, "_span").agg(F.count(F.lit(1)).alias("_rows"))
              .select(key, "_span", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    within = F.row_number().over(Window.partitionBy(key, "_span").orderBy(at, *ties))
    return (spans.withColumn("_within", within).join(before, [key, "_span"])
            .withColumn(name, F.col("_before") + F.col("_within")).drop("_span", "_within", "_before"))
