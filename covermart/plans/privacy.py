"""Copies of the mart without personal data.

Pseudonyms are keyed hashes (HMAC-SHA256, cut to 128 bits), computed by column
expressions. Equal values of a column get equal pseudonyms, so joins and counts give
the same results as before; without the secret nobody can test a guess.

Keys derived from the secret are literals of the query plans. Where others can read
plans or event logs, keep them out with ``spark.sql.redaction.string.regex``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.sources.mart import Mart
from covermart.sources.schemas import ALL_TABLES

#: Columns replaced by pseudonyms, and the name each one's pseudonyms are made under.
#: Columns of one name share theirs.
PSEUDONYMS = {
    ("policyholder", "locator"): "policyholder",
    ("policy", "policyholder_locator"): "policyholder",
    ("policyholder", "first_name"): "first_name",
    ("policyholder", "last_name"): "last_name",
    ("policyholder", "email"): "email",
    ("policyholder", "phone"): "phone",
}
#: Columns that are emptied.
REMOVED = (("policyholder", "birth_date"), ("policyholder", "address"), ("claim_payable", "comment"))
#: Custom fields whose values are replaced or removed.
FIELD_PSEUDONYMS = ("driver_firstname", "driver_lastname", "vin")
FIELDS_REMOVED = ("notes",)
FIELDS = "characteristics_field"

_BLOCK = 64  # bytes in a block of SHA-256


def pseudonym(value: Column, secret: str, name: str) -> Column:
    """HMAC-SHA256 of a string under a key for ``name``, as 32 hex digits; NULL stays NULL."""
    key = hashlib.sha256(f"{name}\0{secret}".encode()).digest().ljust(_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))
    return F.substring(F.sha2(F.concat(outer, digest), 256), 1, 32)


def without_personal_data(df: DataFrame, table: str, secret: str) -> DataFrame:
    """``df``, the mart table of that name, with personal data replaced or removed."""
    changed = {column: pseudonym(F.col(column), secret, name) for (t, column), name in PSEUDONYMS.items() if t == table}
    changed |= {column: F.lit(None).cast("string") for t, column in REMOVED if t == table}
    if table == FIELDS:
        value, field = F.col("field_value"), F.col("field_name")
        changed["field_value"] = (F.when(field.isin(*FIELD_PSEUDONYMS), pseudonym(value, secret, "field_value"))
                                  .when(field.isin(*FIELDS_REMOVED), F.lit(None)).otherwise(value))
    return df.withColumns(changed) if changed else df


def _personal_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Non-NULL and distinct values of each personal column and field, as
    ``table_name, column_name, field_name, n, distinct``. Only digests are shuffled."""
    columns = [*PSEUDONYMS, *REMOVED]
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        values = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("field_name"), F.col(c).alias("value"))
                           for t, c in columns if t == table))
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.inline(values)))
    parts.append(tables[FIELDS].filter(F.col("field_name").isin(*FIELD_PSEUDONYMS, *FIELDS_REMOVED))
                 .select(F.lit(FIELDS).alias("table_name"), F.lit("field_value").alias("column_name"), "field_name", F.col("field_value").alias("value")))
    keys = ["table_name", "column_name", "field_name"]
    return (reduce(DataFrame.unionByName, parts).filter(F.col("value").isNotNull())
            .groupBy(*keys, F.unhex(F.sha2("value", 256)).alias("digest")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*keys).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("distinct")))


def mart_pseudonymise(m: Mart, out_dir: str, secret: str) -> DataFrame:
    """Write all mart tables without personal data to ``out_dir/<table>``.

    The same secret gives the same copies. Returns, for each column or field that is
    replaced or removed, its number of values and its distinct values in the source
    and in the copy: as many for pseudonyms, none for what is removed.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    spark: SparkSession = m.policy.sparkSession

    def copy(table: str) -> None:
        without_personal_data(m.table(table), table, secret).write.mode("overwrite").parquet(f"{out_dir}/{table}")

    with ThreadPoolExecutor(4) as pool:  # small tables don't wait for large ones
        list(pool.map(copy, ALL_TABLES))
    copied = {t: spark.read.parquet(f"{out_dir}/{t}") for t in ALL_TABLES}
    before = _personal_values(m.tables(ALL_TABLES)).withColumnRenamed("distinct", "distinct_before")
    after = _personal_values(copied).drop("n").withColumnRenamed("distinct", "distinct_after")
    rows = [(t, c, None) for t, c in (*PSEUDONYMS, *REMOVED)] + [(FIELDS, "field_value", f) for f in (*FIELD_PSEUDONYMS, *FIELDS_REMOVED)]
    listed = spark.createDataFrame(rows, "table_name string, column_name string, field_name string")

    def found(left: DataFrame, right: DataFrame) -> DataFrame:
        right = right.select(*(F.col(c).alias(f"_{c}") if c.endswith("_name") else F.col(c) for c in right.columns))
        same = reduce(Column.__and__, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in listed.columns))
        return left.join(right, same, "left").drop(*(f"_{c}" for c in listed.columns))

    def count(column: str) -> Column:
        return F.coalesce(column, F.lit(0)).cast("bigint")

    return found(found(listed, before), after).select(
        *listed.columns, count("n").alias("value_count"), count("distinct_before").alias("distinct_before"),
        count("distinct_after").alias("distinct_after"))
