"""Loading the feeds and building silver once per job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators.staging import build_silver_tables
from churnwise.sources.feeds import read_feeds


def load_raw(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The seven raw feeds in ``feed_dir``, read against their declared schemas."""
    return read_feeds(spark, feed_dir, fmt)


def load_silver(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """The seven silver tables built from the feeds in ``feed_dir``, keyed by feed name."""
    return build_silver_tables(load_raw(spark, feed_dir, fmt))
