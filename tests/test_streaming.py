"""Streaming jobs: files arriving in any order, re-sent rows, and a stop and restart midway."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F
from churnwise.sources.schemas import feed_schema
from churnwise.streaming.usage_landing import read_landed_usage, start_usage_landing, usage_stream
from tests.helpers import assert_same_rows, spark_rows


def _split_into_files(spark, df, folder: str, parts: int) -> None:
    """Write ``df`` as ``parts`` separate arrival folders (one file each), in shuffled order."""
    tagged = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for p in reversed(range(parts)):
        tagged.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/arrival_{p:02d}")


def test_usage_landing_survives_restart_and_drops_resent_rows(spark, odd_dir):
    usage = spark.read.schema(feed_schema("network_usage")).parquet(f"{odd_dir}/network_usage.parquet")
    work = tempfile.mkdtemp(prefix="usage-stream-test-")
    staged = f"{work}/staged"
    src = f"{work}/incoming"
    _split_into_files(spark, usage, staged, 6)

    def arrive(p: int) -> None:
        spark.read.parquet(f"{staged}/arrival_{p:02d}").coalesce(1).write.parquet(f"{src}/arrival_{p:02d}")

    # First half of the files arrive, in reverse order; the stream runs and is stopped.
    for p in (5, 4, 3):
        arrive(p)
    stream = usage_stream(spark, f"{src}/*", max_files_per_trigger=1)
    for q in start_usage_landing(stream, f"{work}/bronze", f"{work}/ckpt", available_now=False):
        q.processAllAvailable()
        q.stop()
    # The rest arrive, plus a re-sent copy of rows already landed; the stream restarts.
    for p in (1, 0, 2):
        arrive(p)
    spark.read.parquet(f"{staged}/arrival_05").limit(300).coalesce(1).write.parquet(f"{src}/resent")
    stream = usage_stream(spark, f"{src}/*", max_files_per_trigger=2)
    for q in start_usage_landing(stream, f"{work}/bronze", f"{work}/ckpt", available_now=True):
        q.awaitTermination()

    landed = read_landed_usage(spark, f"{work}/bronze")
    expected = usage.where("usage_id is not null").dropDuplicates(["usage_id"]).unionByName(
        usage.where("usage_id is null")
    )
    assert_same_rows(spark_rows(landed), spark_rows(expected), "landed usage")


def test_streams_read_a_feed_as_one_file_and_as_a_folder(spark, odd_dir):
    from churnwise import jobs

    usage = spark.read.parquet(f"{odd_dir}/network_usage.parquet")
    folder = tempfile.mkdtemp(prefix="feeds-test-")
    usage.repartition(3).write.parquet(f"{folder}/network_usage.parquet")
    counts = [jobs.stream_land_usage(spark, d).count() for d in (odd_dir, folder)]
    assert counts[0] == counts[1] > 0
