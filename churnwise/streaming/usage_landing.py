"""Incremental landing of the usage feed as files arrive.

Two Structured Streaming queries read the same source folder:

* rows with a ``usage_id`` go through ``dropDuplicates(["usage_id"])``, a
  stateful operator whose state is sharded by key across executors, so a
  re-sent row is dropped however late it arrives (there is no watermark and
  nothing is dropped for lateness);
* rows without a ``usage_id`` are appended once per occurrence.

Both write with the exactly-once file sink and keep progress in their own
checkpoint folders, so stopping and restarting at any point neither loses
nor repeats rows. :func:`read_landed_usage` reads the landed table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnwise.sources.schemas import feed_schema


def usage_stream(
    spark: SparkSession,
    source_dir: str,
    fmt: str = "parquet",
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The usage feed files under ``source_dir`` as a stream with the declared schema."""
    reader = spark.readStream.schema(feed_schema("network_usage")).format(fmt)
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.option("header", True).option("mode", "FAILFAST").option("escape", '"')
    return reader.load(source_dir)


def start_usage_landing(
    stream: DataFrame, sink_root: str, checkpoint_root: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the keyed (deduplicated) and unkeyed landing queries; returns both handles."""
    keyed = stream.where(F.col("usage_id").isNotNull()).dropDuplicates(["usage_id"])
    unkeyed = stream.where(F.col("usage_id").isNull())
    queries = []
    for name, df in (("keyed", keyed), ("unkeyed", unkeyed)):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{name}")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        queries.append(writer.start(f"{sink_root.rstrip('/')}/{name}"))
    return queries


def read_landed_usage(spark: SparkSession, sink_root: str) -> DataFrame:
    """The landed usage table: one row per distinct usage_id plus every row without one."""
    schema = feed_schema("network_usage")
    parts = [spark.read.schema(schema).parquet(f"{sink_root.rstrip('/')}/{name}") for name in ("keyed", "unkeyed")]
    return parts[0].unionByName(parts[1])


def land_usage(
    spark: SparkSession,
    source_dir: str,
    sink_root: str,
    checkpoint_root: str,
    fmt: str = "parquet",
    path_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Process every file available now, wait for both queries, and return the landed table."""
    stream = usage_stream(spark, source_dir, fmt, path_glob, max_files_per_trigger)
    for q in start_usage_landing(stream, sink_root, checkpoint_root, available_now=True):
        q.awaitTermination()
    return read_landed_usage(spark, sink_root)
