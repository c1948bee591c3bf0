"""Spark session settings for the warehouse jobs.

Adaptive execution is on so that Spark coalesces small shuffle partitions,
splits skewed join partitions (a fleet account dominates the usage feed)
and switches to broadcast joins when a side turns out small at run time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF: dict[str, str] = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Streaming state (the usage ids already landed) lives in RocksDB, off-heap and on local disk,
    # so it can grow with the feed without filling executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoints written by a job are removed by Spark once nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def get_session(
    master: str | None = None,
    app_name: str = "churnwise",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the warehouse settings.

    ``master`` is only set when given, so a cluster submission keeps its own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    A cluster names it in ``spark.checkpoint.dir``; that setting is used as
    it is. A local session without it gets a new temporary folder; on a cluster
    that folder would exist on one machine only, so the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="churnwise-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the session's shared checkpoint folder, for tables a job writes."""
    import uuid

    root = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{root}/churnwise-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Write ``df`` once to the session's shared checkpoint folder and read it from there.

    Used where a large intermediate feeds several branches of a plan: it is
    computed once, and a lost executor recovers it from the checkpoint
    instead of recomputing its whole lineage.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
