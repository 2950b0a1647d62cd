"""Data checks: dangling references, overlapping current versions and the
reference targets shared with the load job."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covermart.operators.intervals import overlapping_pairs
from covermart.sources.mart import Mart
from covermart.sources.schemas import LEVEL_TABLES, SCHEMAS, TABLES


def reference_columns(df: DataFrame, table: str) -> list[str]:
    """Top-level ``*_locator`` columns of ``table`` that name something: the
    declared ones other than its own key, and added ones named after a table."""
    declared = SCHEMAS[table].fieldNames()
    return [c for c in df.columns if c.endswith("_locator") and c != declared[0]
            and (c in declared or c[: -len("_locator")] in TABLES)]


def reference_target(table: str, column: str) -> Column:
    """Name of the key set a reference column points into (per row for the
    level-dependent columns of custom fields)."""
    if column == "characteristics_locator":
        target = None
        for level, version_table in LEVEL_TABLES.items():
            cond = F.col("level") == level
            target = (F.when(cond, F.lit(version_table)) if target is None
                      else target.when(cond, F.lit(version_table)))
        return target
    if column == "parent_locator":
        return F.concat(F.lit("group:"), F.col("level"))
    if column == "reversed_locator":
        return F.lit("claim_payable")
    name = column[: -len("_locator")]
    return F.lit(name)


def reference_keys(m: Mart) -> DataFrame:
    """``(target, key)``: every key a reference can name, one row each."""
    parts = [m.table(t).select(F.lit(t).alias("target"), F.col("locator").alias("key"))
             for t in TABLES if SCHEMAS[t].fieldNames()[0] == "locator"]
    parts.append(m.perils().select(F.lit("peril").alias("target"), F.col("peril_locator").alias("key")))
    parts.append(m.policy.select(F.lit("policyholder").alias("target"),
                                 F.col("policyholder_locator").alias("key")))
    parts.append(m.characteristics_field.filter(F.col("is_group")).select(
        F.concat(F.lit("group:"), F.col("level")).alias("target"), F.col("field_value").alias("key")))
    keys = reduce(DataFrame.unionByName, parts)
    return keys.filter(F.col("key").isNotNull()).distinct()


def reference_values(m: Mart) -> DataFrame:
    """``(table_name, column_name, target, key, _n)``: every non-NULL reference
    value of the mart with its number of rows.

    Each table is scanned once: its reference columns become an array of
    ``(column, target, value)`` per row, exploded. Counting per distinct value
    is a partial aggregate, so a locator repeated on a large share of rows
    (one hot policy) is one row per task before the shuffle.
    """
    parts = []
    for t in TABLES:
        df = m.table(t)
        cols = reference_columns(df, t)
        if not cols:
            continue
        refs = F.array(*[F.struct(F.lit(c).alias("column_name"), reference_target(t, c).alias("target"),
                                  F.col(c).alias("key")) for c in cols])
        parts.append(df.select(F.lit(t).alias("table_name"), F.explode(refs).alias("_r"))
                     .select("table_name", "_r.column_name", "_r.target", "_r.key")
                     .filter(F.col("key").isNotNull()))
    return (reduce(DataFrame.unionByName, parts)
            .groupBy("table_name", "column_name", "target", "key").agg(F.count(F.lit(1)).alias("_n")))


def dangling_values(m: Mart) -> DataFrame:
    """Reference values that name no row of their target, with their row counts."""
    return reference_values(m).join(reference_keys(m), ["target", "key"], "left_anti")


def reference_column_list(m: Mart) -> list[tuple[str, str]]:
    """``(table, column)`` of every reference column, from the tables' schemas."""
    return [(t, c) for t in TABLES for c in reference_columns(m.table(t), t)]


def dangling_references(m: Mart) -> DataFrame:
    """For every reference column of the mart: non-NULL values, and how many
    name no existing row (repeated rows count each time).

    All reference values are counted per distinct value, matched against all
    key sets in one join, and summed per column.
    """
    keys = reference_keys(m).withColumn("_found", F.lit(True))
    counted = (reference_values(m).join(keys, ["target", "key"], "left")
               .groupBy("table_name", "column_name")
               .agg(F.sum("_n").alias("_checked"),
                    F.sum(F.when(F.col("_found").isNull(), F.col("_n"))).alias("_dangling")))
    spark = m.policy.sparkSession
    listed = spark.createDataFrame(reference_column_list(m), "table_name string, column_name string")
    zero = F.lit(0).cast("bigint")
    return (listed.join(counted, ["table_name", "column_name"], "left")
            .select("table_name", "column_name",
                    F.coalesce(F.col("_checked"), zero).cast("bigint").alias("checked"),
                    F.coalesce(F.col("_dangling"), zero).cast("bigint").alias("dangling")))


def overlapping_current_versions(m: Mart) -> DataFrame:
    """Pairs of current versions of one peril whose half-open periods overlap."""
    current = m.peril_characteristics.filter(F.col("replaced_timestamp").isNull())
    return (overlapping_pairs(current, "peril_locator", "locator", "start_timestamp", "end_timestamp")
            .select("peril_locator", F.col("id_a").alias("locator_a"), F.col("id_b").alias("locator_b"),
                    "overlap_ms"))
