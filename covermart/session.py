"""Session settings the reports are designed for, and the shared work folder.

Report functions never change session settings; callers (jobs, tests,
notebooks) apply these once when they build the session.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Settings for large runs. Static broadcast is off: a plan-time estimate of a
# filtered Parquet scan is not a size bound. Adaptive execution re-plans each
# join from the measured size of its shuffled inputs and broadcasts a side
# only when that measured size is under the threshold; it also splits skewed
# join partitions (a hot policy's ledger lines) and coalesces small shuffle
# partitions. Shuffle partitions should be sized to the data.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "256MB",
    # A large scan joined to a filtered table first drops rows by a Bloom filter
    # of that table's keys. The filter is 8 MB at most whatever it is built from,
    # so the size of the filtered table need not hold it back.
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "100TB",
    "spark.sql.parquet.filterPushdown": "true",
    # Streaming de-duplication keeps about 60 days of ledger ids as state:
    # RocksDB holds it off the JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", app_name: str = "covermart",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Build (or get) a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh folder of its own; a
    cluster session must name a shared folder, because executors can be lost
    and a machine-local folder would not survive that.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir") or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return str(configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="covermart-")
    sc.setCheckpointDir(folder)  # the setting itself is fixed once a session runs
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder for a job's written tables: under ``covermart.output.dir`` if
    set, else under the shared checkpoint folder. ``source`` (the input
    location) keys the folder, so jobs over different inputs never share
    tables or stream checkpoints."""
    base = spark.conf.get("covermart.output.dir", None) or checkpoint_dir(spark) + "/covermart"
    folder = f"{base.rstrip('/')}/{name}"
    if source is not None:
        folder += "/" + hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return folder
