"""Custom-field reports: nested JSON per version, flat maps, a field profile,
the drivers group summary and a numeric-type check."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from covermart.operators.fields import fields_json, flatten_fields, pivot_group
from covermart.sources.mart import Mart
from covermart.sources.schemas import LEVEL_TABLES

# Fields of the drivers group, one output column each.
DRIVER_FIELDS = ("driver_firstname", "driver_lastname", "driver_designation")

# Field names that must hold whole numbers.
NUMERIC_FIELDS = ("year", "year_built", "square_feet", "coverage_amount", "deductible", "limit")


def _non_group(m: Mart) -> DataFrame:
    return m.characteristics_field.filter(~F.col("is_group"))


def fields_json_by_version(m: Mart) -> DataFrame:
    """Every version's non-group fields as one JSON array, as reports attach them."""
    return fields_json(_non_group(m))


def fields_flatten(m: Mart) -> DataFrame:
    """Every version's fields as a map of flat names (``group[k].field``) to values."""
    return flatten_fields(_non_group(m), row_count=m.characteristics_field.count())


def field_catalog(m: Mart) -> DataFrame:
    """Profile of each field name per level and group."""
    return (m.fields("level", "characteristics_locator", "parent_name", "field_name", "field_value")
            .groupBy("level", "parent_name", "field_name")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_distinct("characteristics_locator").alias("owner_count"),
                 F.count(F.when(F.col("field_value").isNull(), F.lit(1))).alias("null_count"),
                 F.count_distinct("field_value").alias("distinct_values"),
                 F.max(F.length("field_value")).cast("int").alias("max_length")))


def driver_group_summary(m: Mart, group: str = "drivers",
                         names: tuple[str, ...] = DRIVER_FIELDS) -> DataFrame:
    """One row per instance of a policy-level field group per version, one
    column per named field (greatest value on repeats). Replaced versions
    are included."""
    rows = m.characteristics_field.filter((F.col("level") == "policy") & (F.col("parent_name") == group))
    wide = pivot_group(rows.withColumnRenamed("characteristics_locator", "policy_characteristics_locator"),
                       ["policy_characteristics_locator", "parent_locator"], names)
    pc = m.policy_characteristics.select(F.col("locator").alias("policy_characteristics_locator"),
                                         "policy_locator", "start_timestamp", "end_timestamp")
    return (wide.join(pc, "policy_characteristics_locator")
            .orderBy("policy_characteristics_locator", "parent_locator")
            .select("policy_locator", "start_timestamp", "end_timestamp",
                    "policy_characteristics_locator", "parent_locator", *names))


def field_type_violations(m: Mart, names: tuple[str, ...] = NUMERIC_FIELDS) -> DataFrame:
    """Numeric fields whose value, trimmed of white space, is not a whole number."""
    trimmed = F.regexp_replace(F.col("field_value"), r"^\s+|\s+$", "")
    reason = (F.when(F.col("field_value").isNull(), "null")
              .when(trimmed == "", "empty")
              .when(~trimmed.rlike("^[0-9]+$"), "not_integer"))
    return (m.fields("level", "characteristics_locator", "field_name", "field_value")
            .filter(F.col("field_name").isin(*names))
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select("id", "level", "characteristics_locator", "field_name", "field_value", "reason"))


# Versions of each level, and the column that names what they are versions of.
ENTITY_COLUMNS = {"policy": "policy_locator", "exposure": "exposure_locator", "peril": "peril_locator"}


def custom_field_changes(m: Mart) -> DataFrame:
    """Which custom fields changed from one version to the next, with both values.

    The current versions of a policy, exposure or peril follow each other by start
    (then locator). A field is known by its group and name; its value is its non-NULL
    values joined by ``,`` in id order, or NULL if it has none or is missing.

    Each version's values are sent to two comparisons: as the new values of its own
    and as the old ones of the version after it. One aggregation brings both sides
    together, so versions are never joined with each other.
    """
    versions = reduce(DataFrame.unionByName, (
        m.table(LEVEL_TABLES[level]).filter(F.col("replaced_timestamp").isNull())
        .select(F.lit(level).alias("level"), F.col(column).alias("entity_locator"), "locator", "start_timestamp")
        for level, column in ENTITY_COLUMNS.items()))
    order = Window.partitionBy("level", "entity_locator").orderBy("start_timestamp", "locator")

    def comparison(locator, changed_at, is_new: bool):
        return F.struct(locator.alias("characteristics_locator"), changed_at.alias("changed_at"), F.lit(is_new).alias("is_new"))

    later, later_at = F.lead("locator").over(order), F.lead("start_timestamp").over(order)
    sides = (versions.select("level", "entity_locator", F.col("locator").alias("owner"), F.array(
                F.when(F.lag("locator").over(order).isNotNull(), comparison(F.col("locator"), F.col("start_timestamp"), True)),
                F.when(later.isNotNull(), comparison(later, later_at, False))).alias("sides"))
             .withColumn("sides", F.filter("sides", lambda side: side.isNotNull())).filter(F.size("sides") > 0))
    field = ["parent_name", "parent_locator", "field_name"]
    # A set: copies of a row count once.
    values = F.transform(F.array_sort(F.collect_set(F.when(F.col("field_value").isNotNull(), F.struct("id", "field_value")))), lambda v: v["field_value"])
    owned = (_non_group(m).groupBy("level", F.col("characteristics_locator").alias("owner"), *field)
             .agg(F.when(F.count("field_value") > 0, F.array_join(values, ",")).alias("value")))
    compared = (owned.join(sides, ["level", "owner"]).select("level", "entity_locator", *field, "value", F.explode("sides").alias("side"))
                .groupBy("level", "entity_locator", "side.characteristics_locator", "side.changed_at", *field)
                .agg(F.max(F.when(~F.col("side.is_new"), F.col("value"))).alias("old_value"),
                     F.max(F.when(F.col("side.is_new"), F.col("value"))).alias("new_value")))
    return compared.filter(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "level", "entity_locator", "characteristics_locator", "changed_at", *field, "old_value", "new_value")
