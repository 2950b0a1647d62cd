"""Numbered versions ``v<n>`` of a table in one folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def versions(spark: SparkSession, folder: str) -> dict[int, bool]:
    """Version numbers under ``folder``, and whether each was written to its end."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    parent = path(folder)
    fs = parent.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(parent):
        return {}
    names = [status.getPath().getName() for status in fs.listStatus(parent)]
    return {int(n[1:]): fs.exists(path(f"{folder}/{n}/_SUCCESS"))
            for n in names if n[:1] == "v" and n[1:].isdigit()}


def newest(spark: SparkSession, folder: str) -> int | None:
    """The newest version that was written to its end."""
    return max((n for n, done in versions(spark, folder).items() if done), default=None)
