"""Current-claim table maintained by upsert on claim locator.

Each claim's current revision (greatest created time, then greatest id) is
taken from its revisions array inside the row. Merging keeps, per claim,
whichever of the stored and the incoming revision is newer by the same
order, so merging is idempotent and order-independent, and an older
revision never overwrites a newer one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.operators.latest import latest_element
from covermart.sinks.versions import newest, versions

STATE_COLUMNS = ("claim_locator", "policy_locator", "product_name", "discarded", "version_id",
                 "claim_status", "status_timestamp", "incident_timestamp", "notification_timestamp")
STATE_SCHEMA = ("claim_locator string, policy_locator string, product_name string, discarded boolean, "
                "version_id bigint, claim_status string, status_timestamp bigint, "
                "incident_timestamp bigint, notification_timestamp bigint")


def claim_revisions(claims: DataFrame) -> DataFrame:
    """One row per claim with at least one revision: its current revision."""
    cur = latest_element(F.col("versions"), ["created_timestamp", "id"])
    return (claims.select(F.col("locator").alias("claim_locator"), "policy_locator", "product_name",
                          "discarded", cur.alias("_v"))
            .filter(F.col("_v").isNotNull())
            .select("claim_locator", "policy_locator", "product_name", "discarded",
                    F.col("_v.id").alias("version_id"), F.col("_v.claim_status").alias("claim_status"),
                    F.col("_v.created_timestamp").alias("status_timestamp"),
                    F.col("_v.incident_timestamp").alias("incident_timestamp"),
                    F.col("_v.notification_timestamp").alias("notification_timestamp")))


def merge_claims(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` claim rows into ``current`` by claim locator, newest revision winning."""
    both = current.select(*STATE_COLUMNS).unionByName(incoming.select(*STATE_COLUMNS))
    payload = [c for c in STATE_COLUMNS if c not in ("claim_locator", "status_timestamp", "version_id")]
    best = F.max(F.struct("status_timestamp", "version_id", *payload)).alias("_b")
    return both.groupBy("claim_locator").agg(best).select(
        "claim_locator", *[F.col(f"_b.{c}").alias(c) for c in STATE_COLUMNS if c != "claim_locator"]
    ).select(*STATE_COLUMNS)


def read_claim_state(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest complete version of the table (no rows before the first upsert)."""
    version = newest(spark, table_path)
    if version is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(f"{table_path}/v{version}")


def upsert_claim_state(claims: DataFrame, table_path: str) -> DataFrame:
    """Merge the current revisions of ``claims`` into the table at ``table_path``
    (created if missing) and return the table as written.

    Each merge writes a new version ``v<n>`` beside the older ones, and readers
    switch to it once Spark has marked it complete: a run that stops half-way
    leaves the table as it was. Older versions stay for readers that still use
    them, until whoever owns the folder removes them. One writer at a time.
    """
    spark = claims.sparkSession
    merged = merge_claims(read_claim_state(spark, table_path), claim_revisions(claims))
    version = max(versions(spark, table_path), default=0) + 1
    merged.write.parquet(f"{table_path}/v{version}")
    return read_claim_state(spark, table_path)


def upsert_claim_stream(claims: DataFrame, table_path: str, checkpoint_path: str):
    """Streaming form: merge each micro-batch of claim rows into the table."""
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_claim_state(batch, table_path)

    return (claims.writeStream.foreachBatch(merge_batch)
            .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start())
