"""The mart: named tables read lazily and conformed to declared schemas.

A :class:`Mart` can be read from Parquet files, a catalog database or a JDBC
source, or wrap DataFrames that already exist. Reading is lazy; each table is
scanned only when a report uses it, and only the columns the report needs
reach the scan (Catalyst prunes the projection into the Parquet reader).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.sources.schemas import SCHEMAS, TABLES


def conform(df: DataFrame, name: str) -> DataFrame:
    """Cast ``df`` to the declared schema of table ``name``.

    Declared columns come first, in declared order, cast where the stored type
    differs; a declared column the source lacks is NULL. Extra source columns
    pass through after them.
    """
    schema = SCHEMAS[name]
    present = {f.name: f.dataType for f in df.schema.fields}
    cols: list[Column] = []
    for field in schema.fields:
        if field.name not in present:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif present[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    declared = set(schema.fieldNames())
    cols.extend(F.col(f"`{c}`") for c in df.columns if c not in declared)
    return df.select(*cols)


class Mart:
    """Lazily loaded, schema-conformed mart tables.

    ``deduplicated=True`` declares that the inputs are already conformed
    (for example written by :func:`covermart.plans.load.mart_load`), so the
    reports skip their own removal of delivered-twice ledger and field rows,
    which otherwise costs one shuffle of those rows by ``id``.
    """

    def __init__(self, loader: Callable[[str], DataFrame], deduplicated: bool = False):
        self._loader = loader
        self._tables: dict[str, DataFrame] = {}
        self.deduplicated = deduplicated

    # ---- construction -------------------------------------------------
    @classmethod
    def from_parquet(cls, spark: SparkSession, root: str, layout: str = "{root}/{name}.parquet",
                     **kwargs) -> "Mart":
        """Read each table from ``layout`` (default: one Parquet file or folder per table)."""
        root = root.rstrip("/")
        return cls(lambda name: spark.read.parquet(layout.format(root=root, name=name)), **kwargs)

    @classmethod
    def from_conformed(cls, spark: SparkSession, out_dir: str) -> "Mart":
        """Read the tables written by :func:`covermart.plans.conform.mart_load`
        (one folder per table, copies already removed), so reports skip their
        own de-duplication."""
        return cls.from_parquet(spark, out_dir, layout="{root}/{name}", deduplicated=True)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str, **kwargs) -> "Mart":
        """Read each table from a catalog database (Hive metastore, Unity, Glue, ...)."""
        return cls(lambda name: spark.table(f"{database}.{name}"), **kwargs)

    @classmethod
    def from_jdbc(cls, spark: SparkSession, url: str, properties: Mapping[str, str],
                  partitioning: Mapping[str, Mapping] | None = None, **kwargs) -> "Mart":
        """Read each table over JDBC.

        ``properties`` carries ``user``, ``password``, ``driver`` and so on.
        ``partitioning`` maps a table to either ``{"column", "lowerBound",
        "upperBound", "numPartitions"}`` for a numeric column, or
        ``{"predicates": [...]}`` for string keys, so that large tables are
        read by many tasks in parallel instead of one connection.
        """
        partitioning = partitioning or {}

        def load(name: str) -> DataFrame:
            spec = dict(partitioning.get(name, {}))
            props = dict(properties)
            if "predicates" in spec:
                return spark.read.jdbc(url, name, predicates=list(spec["predicates"]),
                                       properties=props)
            if spec:
                return spark.read.jdbc(url, name, column=spec["column"],
                                       lowerBound=spec["lowerBound"], upperBound=spec["upperBound"],
                                       numPartitions=spec["numPartitions"], properties=props)
            return spark.read.jdbc(url, name, properties=props)

        return cls(load, **kwargs)

    @classmethod
    def from_frames(cls, frames: Mapping[str, DataFrame], **kwargs) -> "Mart":
        """Wrap existing DataFrames (missing tables raise when used)."""
        return cls(lambda name: frames[name], **kwargs)

    # ---- tables -------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown mart table {name!r}")
        if name not in self._tables:
            self._tables[name] = conform(self._loader(name), name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)

    def tables(self, names: Iterable[str] = TABLES) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    # ---- derived views ------------------------------------------------
    def ledger(self, *cols: str, within: DataFrame | None = None, key: str = "invoice_locator") -> DataFrame:
        """Ledger lines with ``id`` and ``cols``, one row per ``id``.

        Rows equal in ``id`` are identical copies of one delivered line, so
        the distinct projected rows are exactly one per id. ``distinct`` plans
        as a hash aggregate on the projected columns (``dropDuplicates`` on
        ``id`` alone would keep ``first()`` of every string column, which
        Spark can only do with a sort-based aggregate); projecting first
        keeps the shuffle narrow.

        ``within`` (a DataFrame with column ``key``) restricts the lines by a
        semi-join before de-duplication. Where it filters its own table, Spark
        tests the ledger against a Bloom filter of its keys in the scan, so most
        other lines are never shuffled. The surviving lines are then spread by
        ``id``: a large invoice is split in the semi-join and never gathers in
        one task of the de-duplication.
        """
        wanted = ["id"] + [c for c in cols if c != "id"]
        df = self.table("financial_transaction").select(*wanted)
        if within is not None:
            if key not in wanted:
                raise ValueError(f"{key} must be one of the ledger columns")
            df = df.join(within.select(key), key, "left_semi")
            if not self.deduplicated:
                df = df.repartition("id")
        return df if self.deduplicated else df.distinct()

    def fields(self, *cols: str, include_groups: bool = False) -> DataFrame:
        """Custom-field rows (group markers left out unless asked), one per ``id``
        (rows equal in ``id`` are identical copies)."""
        df = self.table("characteristics_field")
        if not include_groups:
            df = df.filter(~F.col("is_group"))
        if cols:
            df = df.select("id", *[c for c in cols if c != "id"])
        return df if self.deduplicated else df.distinct()

    def perils(self) -> DataFrame:
        """One row per peril: the elements of ``exposure.perils`` with their exposure."""
        return (self.table("exposure")
                .select(F.col("locator").alias("exposure_locator"), "policy_locator",
                        F.col("name").alias("exposure_name"), F.explode("perils").alias("p"))
                .select("exposure_locator", "policy_locator", "exposure_name",
                        F.col("p.locator").alias("peril_locator"),
                        F.col("p.name").alias("peril_name")))

    def grace_periods(self) -> DataFrame:
        """One row per element of ``policy.grace_periods``."""
        return (self.table("policy")
                .select(F.col("locator").alias("policy_locator"), "product_name",
                        F.explode("grace_periods").alias("g"))
                .select("policy_locator", "product_name", "g.*"))

    def payments(self) -> DataFrame:
        """One row per element of ``invoice.payments``."""
        return (self.table("invoice")
                .select(F.col("locator").alias("invoice_locator"), "policy_locator", "status",
                        F.explode("payments").alias("pay"))
                .select("invoice_locator", "policy_locator", "status", "pay.*"))

    def claim_versions(self) -> DataFrame:
        """One row per element of ``claim.versions``."""
        return (self.table("claim")
                .select(F.col("locator").alias("claim_locator"), F.explode("versions").alias("v"))
                .select("claim_locator", "v.*"))
