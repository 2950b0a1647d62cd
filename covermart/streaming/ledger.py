"""Streaming ledger jobs: deduplicated ingest and running daily totals.

Ledger lines arrive roughly in posting order, with late lines up to 60 days
behind newer ones and occasional delivered-twice copies. Both jobs use an
event-time watermark on ``posted_timestamp`` that is at least as long as the
lateness, so no line is dropped for being late while deduplication and
aggregation state stays bounded. Progress is checkpointed; a restart with
the same checkpoint resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from covermart import defaults as D
from covermart.functions.temporal import format_ymd, offset_ms
from covermart.sinks.versions import versions
from covermart.sources.schemas import SCHEMAS

LEDGER_COLUMNS = SCHEMAS["financial_transaction"].fieldNames()
# Lines arrive up to 60 days late; the watermark allows a day more.
DEFAULT_DELAY = "61 days"
TOTALS_SCHEMA = "day string, type string, amount decimal(28,2), line_count bigint, batch_id bigint"


def read_ledger_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ledger under ``path`` as a stream, read with the declared schema.

    ``path`` is a folder that receives ledger files, or a single file (then
    its folder is watched for that file name).
    """
    reader = spark.readStream.schema(SCHEMAS["financial_transaction"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _with_event_time(lines: DataFrame, delay: str) -> DataFrame:
    return (lines.withColumn("_event_time", F.timestamp_millis("posted_timestamp"))
            .withWatermark("_event_time", delay))


def ingest_ledger(lines: DataFrame, table_path: str, checkpoint_path: str,
                  delay: str = DEFAULT_DELAY, available_now: bool = True) -> StreamingQuery:
    """Append each ledger id once to the Parquet table at ``table_path``.

    ``dropDuplicatesWithinWatermark`` keeps the first copy of an id and
    forgets the id once the watermark passes; the file sink's commit log
    makes every micro-batch land exactly once across restarts.
    """
    deduped = _with_event_time(lines, delay).dropDuplicatesWithinWatermark(["id"])
    writer = (deduped.select(*LEDGER_COLUMNS).writeStream.format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint_path)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table_path: str) -> DataFrame:
    """The ingested ledger table (only files committed by the stream)."""
    return spark.read.schema(SCHEMAS["financial_transaction"]).parquet(table_path)


def daily_totals(lines: DataFrame, delay: str = DEFAULT_DELAY, offset: str = D.REPORT_OFFSET) -> DataFrame:
    """Streaming sums and counts per (local day, type), copies of an id counted once.

    Days are event-time windows of one day aligned to local midnight at
    ``offset``; a window's state is dropped once the watermark passes its end.
    """
    start_shift = f"{(-offset_ms(offset)) // 1000 % 86400} seconds"
    deduped = _with_event_time(lines, delay).dropDuplicatesWithinWatermark(["id"])
    return (deduped.groupBy(F.window("_event_time", "1 day", startTime=start_shift).alias("_w"), "type")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("line_count"))
            .withColumn("_day_start", F.unix_millis(F.col("_w.start"))))


def run_daily_totals(lines: DataFrame, updates_path: str, checkpoint_path: str,
                     delay: str = DEFAULT_DELAY, offset: str = D.REPORT_OFFSET,
                     available_now: bool = True, merge_every: int = 100) -> StreamingQuery:
    """Keep running daily totals: each micro-batch's changed groups are written
    (update mode) to ``updates_path/batch_id=<n>``. Rewriting a replayed
    batch id replaces its folder, so restarts never count a line twice.

    After every ``merge_every`` batches all current totals are written as one table,
    ``_merged/v<n>``, and readers need only the batches since. Older ones stay until
    the folder's owner removes them."""
    totals = daily_totals(lines, delay, offset)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.select(format_ymd("_day_start", offset, "-").alias("day"), "type",
                      F.col("amount").cast(DecimalType(28, 2)).alias("amount"), "line_count")
         .write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}"))
        if (batch_id + 1) % merge_every == 0:
            merged = _merged_totals(batch.sparkSession, updates_path, before=batch_id)
            merged.write.mode("overwrite").parquet(f"{updates_path}/_merged/v{batch_id}")

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _merged_totals(spark: SparkSession, updates_path: str, before: int | None = None) -> DataFrame:
    """Each group as its last batch left it, from the newest merged table (one older
    than batch ``before``) and the batches since."""
    merged = [n for n, done in versions(spark, f"{updates_path}/_merged").items() if done and (before is None or n < before)]
    updates = spark.read.schema(TOTALS_SCHEMA).parquet(updates_path)
    if merged:
        table = spark.read.parquet(f"{updates_path}/_merged/v{max(merged)}")
        updates = updates.filter(F.col("batch_id") > max(merged)).unionByName(table)
    return (updates.groupBy("day", "type").agg(F.max(F.struct("batch_id", "amount", "line_count")).alias("last"))
            .select("day", "type", "last.*"))


def current_daily_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """The current total of every (day, type)."""
    return _merged_totals(spark, updates_path).drop("batch_id")
