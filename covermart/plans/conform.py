"""Conforming jobs: the deduplicated ledger and the whole-mart load with
quarantine. Both write tables and can be rerun over the same input to give
the same tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from covermart.operators.dedupe import BROADCAST_VALUES, repeated_keys, rows_of_keys, split_conflicts, unused_name
from covermart.plans.quality import dangling_values, reference_columns, reference_target
from covermart.sources.mart import Mart
from covermart.sources.schemas import SCHEMAS, TABLES


def ledger_dedupe(m: Mart, repeated: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(one row per id whose copies are all identical, every row of ids whose copies differ).

    ``repeated`` holds the ids delivered more than once, if they are known already."""
    ledger = m.financial_transaction.select(*SCHEMAS["financial_transaction"].fieldNames())
    repeated = repeated_keys(ledger, "id") if repeated is None else repeated
    clean, conflicting = split_conflicts(ledger, "id", repeated)
    # Conflicts are among the repeated ids: other rows are dropped before any shuffle.
    several = rows_of_keys(ledger, repeated, "id")
    return clean, rows_of_keys(several, conflicting, "id")


def write_ledger_dedupe(m: Mart, out_dir: str) -> DataFrame:
    """Write ``conformed`` and ``quarantine`` ledger tables under ``out_dir``
    and return the conformed table as written.

    Few ids are delivered more than once. They are found first, so that the other
    lines go from the scan to the table without a shuffle."""
    spark = m.financial_transaction.sparkSession
    repeated = repeated_keys(m.financial_transaction, "id").persist(StorageLevel.MEMORY_AND_DISK)
    small = repeated.count() <= BROADCAST_VALUES
    clean, quarantine = ledger_dedupe(m, F.broadcast(repeated) if small else repeated)
    clean.write.mode("overwrite").parquet(f"{out_dir}/conformed")
    quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    repeated.unpersist()
    return spark.read.parquet(f"{out_dir}/conformed")


def _checked(m: Mart, table: str, missing: DataFrame, small: bool) -> tuple[DataFrame, str]:
    """Rows of ``table`` with an added column, and that column's name: NULL when the
    row is kept, else the failed checks (missing key, dangling reference columns).

    ``missing`` holds the reference values that name nothing. If they are
    ``small``, rows are flagged as they are scanned; otherwise by plain joins.
    """
    df = raw = m.table(table)
    reason = unused_name(raw.columns, "reason")
    key = SCHEMAS[table].fieldNames()[0]
    reasons = [F.when(raw[key].isNull(), F.lit("missing_key"))]
    declared = SCHEMAS[table].fieldNames()  # added columns pass through unchecked
    for i, c in enumerate(c for c in reference_columns(raw, table) if c in declared):
        names = [unused_name(df.columns, f"{stem}_{i}") for stem in ("target", "value", "dangling")]
        bad = (missing.filter((F.col("table_name") == table) & (F.col("column_name") == c))
               .select(F.col("target").alias(names[0]), F.col("key").alias(names[1]), F.lit(True).alias(names[2])))
        bad = F.broadcast(bad) if small else bad
        df = df.join(bad, (reference_target(table, c) == F.col(names[0])) & (F.col(c) == F.col(names[1])), "left")
        reasons.append(F.when(F.col(names[2]), F.lit(f"dangling:{c}")))
    found = F.concat_ws(",", *reasons)
    return df.select(*(f"`{c}`" for c in raw.columns), F.when(found != "", found).alias(reason)), reason


def mart_load(m: Mart, out_dir: str) -> DataFrame:
    """Conform the twelve mart tables into ``out_dir``.

    Per table: exact repeated rows are dropped; rows with a NULL key or a
    reference naming no row of its target go to ``_quarantine/<table>`` with
    a reason (in column ``reason``, or ``reason_2`` if the table has one of that
    name); the rest are written to ``<table>``. Returns per table the rows
    read, repeated, quarantined and kept.
    """
    spark: SparkSession = m.policy.sparkSession
    # One pass over all reference columns finds the values that name
    # nothing; only these values stay persisted (Spark recomputes lost blocks
    # from the scans) for every table's checks.
    missing = dangling_values(m).persist(StorageLevel.MEMORY_AND_DISK)
    small = missing.count() <= BROADCAST_VALUES

    def load(table: str) -> tuple[str, int, int, int, int]:
        # Each row is written once, kept or quarantined. Copies are removed after
        # the split, so the second scan shuffles failing rows alone. Rows are
        # counted in what was read and written: a task that ran twice counts once.
        checked, reason = _checked(m, table, missing, small)
        kept, quarantined = f"{out_dir}/{table}", f"{out_dir}/_quarantine/{table}"
        checked.filter(F.col(reason).isNull()).drop(reason).dropDuplicates().write.mode("overwrite").parquet(kept)
        checked.filter(F.col(reason).isNotNull()).dropDuplicates().write.mode("overwrite").parquet(quarantined)
        n_read, n_kept, n_quar = (df.count() for df in (m.table(table), spark.read.parquet(kept), spark.read.parquet(quarantined)))
        return table, n_read, n_read - n_kept - n_quar, n_quar, n_kept

    with ThreadPoolExecutor(len(TABLES)) as pool:  # small tables don't wait for large ones
        stats = list(pool.map(load, TABLES))
    missing.unpersist()
    return spark.createDataFrame(stats, "table_name string, rows_read bigint, rows_repeated bigint, "
                                        "rows_quarantined bigint, rows_kept bigint")
