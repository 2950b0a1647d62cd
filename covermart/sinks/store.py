"""Stored copies of tables that later extracts are merged into.

A store keeps several tables in one folder. Rows lie in parts, one folder for each
month of a table's time column and merge. The parts that make up all tables at one
time are listed in one small table, ``_state/v<n>``; its newest complete version is
what readers see, so a merge switches every table at once, and one that breaks off
leaves all of them as they were.

A merge compares keys and row hashes with what is stored, and fetches whole rows
only for keys that are new or changed. New rows become new parts. Months with changed rows are written again without the old rows; all other
months stay where they are.

Parts that no version refers to any more, or that a broken merge left, stay until
whoever owns the folder removes them. One merge at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.storagelevel import StorageLevel

from covermart.functions.temporal import format_month
from covermart.operators.dedupe import BROADCAST_VALUES, row_digest, unused_name
from covermart.sinks.versions import newest, versions
from covermart.sources.mart import Mart

#: A month that merges have left in more parts is written as one again.
MOST_PARTS = 12
STATE = "table_name string, month string, path string, row_count bigint, schema string"
RESULT = "table_name string, rows_before bigint, inserted bigint, updated bigint, unchanged bigint, rows_after bigint"


@dataclass(frozen=True)
class Stored:
    """How a table is stored: its key, and a time column in epoch milliseconds that
    never changes for a key (None: the table is one piece)."""

    key: str
    time: str | None = None


#: The mart tables that grow with every extract.
GROWING = {
    "policy_characteristics": Stored("locator", "created_timestamp"),
    "exposure_characteristics": Stored("locator", "created_timestamp"),
    "peril_characteristics": Stored("locator", "created_timestamp"),
    "characteristics_field": Stored("id"),
    "financial_transaction": Stored("id", "posted_timestamp"),
}


@dataclass(frozen=True)
class Part:
    month: str
    path: str | None  # below the store's folder; None: no rows, the schema alone
    rows: int
    schema: str


def _month(time: str | None) -> Column:
    """``all`` without a time column, else ``m2024-05``, or ``m`` if the time is NULL."""
    return F.lit("all") if time is None else F.concat(F.lit("m"), F.coalesce(format_month(time), F.lit("")))


def _state(spark: SparkSession, folder: str) -> dict[str, list[Part]]:
    version = newest(spark, f"{folder}/_state")
    parts: dict[str, list[Part]] = {}
    if version is not None:
        for r in spark.read.schema(STATE).parquet(f"{folder}/_state/v{version}").collect():
            parts.setdefault(r.table_name, []).append(Part(r.month, r.path, r.row_count, r.schema))
    return parts


def _read(spark: SparkSession, folder: str, parts: list[Part], schema: StructType) -> DataFrame:
    paths = [f"{folder}/{p.path}" for p in parts if p.path]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def read_store(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every stored table as the last complete merge left it."""
    return {name: _read(spark, folder, parts, StructType.fromJson(json.loads(parts[-1].schema))) for name, parts in _state(spark, folder).items()}


def _merge_table(extract: DataFrame, how: Stored, folder: str, place: str, parts: list[Part]) -> tuple[list[Part], dict[str, int]]:
    """Write what ``extract`` changes under ``folder/place``; the table's parts then,
    and how many rows were inserted and updated."""
    spark, columns = extract.sparkSession, extract.columns
    schema = StructType([StructField(f.name, f.dataType) for f in extract.schema])
    digest, kind, was_in, month, copies = (unused_name(columns, stem) for stem in ("digest", "kind", "was_in", "month", "copies"))
    rows = extract.filter(F.col(how.key).isNotNull()).withColumn(digest, row_digest(schema))
    # Keys and hashes are compared first; only rows that differ are fetched whole.
    time = F.lit(None).cast("long") if how.time is None else F.col(how.time)
    keys = rows.groupBy(how.key).agg(F.max(digest).alias(digest), F.count(F.lit(1)).alias(copies), F.min(time).alias("since"), F.max(time).alias("until"))
    first = not any(p.path for p in parts)
    if first:  # every key is new: only those with several rows need a choice
        picked = keys.filter(F.col(copies) > 1).select(how.key, digest, "since", "until")
    else:
        known = _read(spark, folder, parts, schema).select(F.col(how.key), row_digest(schema).alias("known"), _month(how.time).alias(was_in))
        picked = (keys.join(known, how.key, "left").filter(F.col("known").isNull() | (F.col("known") != F.col(digest)))
                  .select(how.key, digest, F.when(F.col("known").isNull(), "inserted").otherwise("updated").alias(kind),
                          F.coalesce(was_in, F.lit("none")).alias(was_in), "since", "until"))
    picked = picked.persist(StorageLevel.MEMORY_AND_DISK)
    labels = [kind, was_in, month]
    try:
        n, since, until = picked.agg(F.count(F.lit(1)), F.min("since"), F.max("until")).first()
        wanted = picked.drop("since", "until")
        wanted = F.broadcast(wanted) if n <= BROADCAST_VALUES else wanted
        # Rows of other times than the picked ones are left out as they are scanned.
        near = rows if how.time is None else rows.filter(F.col(how.time).isNull() | F.col(how.time).between(since, until))
        new = near.join(wanted, [how.key, digest]).dropDuplicates([how.key, digest])
        if first:
            new = (rows.join(wanted.select(how.key), how.key, "left_anti").unionByName(new)
                   .withColumn(kind, F.lit("inserted")).withColumn(was_in, F.lit("none")))
        # Rebalanced, a month is one file unless it is large.
        (new.withColumn(month, _month(how.time)).select(*columns, *labels).hint("rebalance", *labels)
         .write.partitionBy(*labels).parquet(f"{folder}/{place}/new"))
    finally:
        picked.unpersist()
    written = spark.read.schema(StructType([*schema, *(StructField(c, StringType()) for c in labels)])).parquet(f"{folder}/{place}/new")
    counts = written.groupBy(*labels).count().collect()

    text = schema.json()
    gone: dict[str, int] = {}
    for r in counts:
        if r[kind] == "updated":
            gone[r[was_in]] = gone.get(r[was_in], 0) + r["count"]
    pieces = [p.month for p in parts if p.path]
    again = {m for m in pieces if m in gone or (counts and pieces.count(m) > MOST_PARTS)}
    after = [p for p in parts if p.path and p.month not in again]
    if again:
        touched = [p for p in parts if p.month in again]
        updated = written.filter(F.col(kind) == "updated").select(how.key)
        (_read(spark, folder, touched, schema).join(updated, how.key, "left_anti").withColumn(month, _month(how.time))
         .hint("rebalance", month).write.partitionBy(month).parquet(f"{folder}/{place}/kept"))
        for m in sorted(again):
            left = sum(p.rows for p in touched if p.month == m) - gone.get(m, 0)
            if left:
                after.append(Part(m, f"{place}/kept/{month}={m}", left, text))
    after += [Part(r[month], f"{place}/new/{kind}={r[kind]}/{was_in}={r[was_in]}/{month}={r[month]}", r["count"], text) for r in counts]
    return after or [Part("all", None, 0, text)], {k: sum(r["count"] for r in counts if r[kind] == k) for k in ("inserted", "updated")}


def merge_extract(extract: Mart | Mapping[str, DataFrame], folder: str, tables: Mapping[str, Stored] = GROWING) -> DataFrame:
    """Merge an extract into the store at ``folder``, which is made if missing.

    Rows are matched by key: unknown keys are inserted, and a known row is replaced
    if any column differs (NULL equals NULL). Stored rows that the extract lacks
    stay; rows without a key are left out, since no later extract could match them.
    Copies of a row count once (if copies of a key differ, always the same one is
    taken). Returns a row for each table with its rows before and after and how many
    were inserted, updated and unchanged. Merging the same extract again changes
    nothing and writes no new version.
    """
    frames = {name: extract.table(name) if isinstance(extract, Mart) else extract[name] for name in tables}
    spark = next(iter(frames.values())).sparkSession
    before = _state(spark, folder)
    after, result = dict(before), []
    run = uuid.uuid4().hex

    def merge(name: str) -> tuple[list[Part], dict[str, int]]:
        return _merge_table(frames[name], tables[name], folder, f"{name}/{run}", before.get(name, []))

    with ThreadPoolExecutor(len(tables)) as pool:  # small tables don't wait for large ones
        merged = dict(zip(tables, pool.map(merge, tables)))
    for name, (parts, n) in merged.items():
        after[name], rows = parts, sum(p.rows for p in before.get(name, []))
        result.append((name, rows, n["inserted"], n["updated"], rows - n["updated"], rows + n["inserted"]))
    if any(r[2] or r[3] for r in result) or after.keys() != before.keys():
        state = [(name, p.month, p.path, p.rows, p.schema) for name, parts in after.items() for p in parts]
        version = max(versions(spark, f"{folder}/_state"), default=0) + 1
        spark.createDataFrame(state, STATE).coalesce(1).write.parquet(f"{folder}/_state/v{version}")
    return spark.createDataFrame(result, RESULT)
