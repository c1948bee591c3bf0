"""Reading the seven raw feeds.

Feeds arrive as headered CSV files (``raw_<table>.csv``) or as Parquet
tables (``<table>.parquet``). Both are read against the declared schema, so a
missing file or a changed column fails the read and names the feed.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from churnwise.sources.inference import typed
from churnwise.sources.schemas import FEEDS, feed_schema


class FeedError(RuntimeError):
    """A feed is missing or does not match its declared schema."""

    def __init__(self, table: str, reason: str):
        super().__init__(f"feed {table!r}: {reason}")
        self.table = table


def csv_path(feed_dir: str, table: str) -> str:
    return f"{feed_dir.rstrip('/')}/raw_{table}.csv"


def parquet_path(feed_dir: str, table: str) -> str:
    return f"{feed_dir.rstrip('/')}/{table}.parquet"


def _same_columns(found: StructType, declared: StructType) -> bool:
    return [(f.name, f.dataType) for f in found.fields] == [
        (f.name, f.dataType) for f in declared.fields
    ]


def read_feed(spark: SparkSession, feed_dir: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one feed against its declared schema.

    ``fmt="csv"`` reads ``raw_<table>.csv`` with a header, empty fields as NULL
    and ``FAILFAST``, so a value that does not parse fails the load instead
    of turning into NULL. ``fmt="parquet"`` reads ``<table>.parquet`` and
    checks that its columns and types equal the declaration.
    """
    schema = feed_schema(table)
    if fmt == "csv":
        path = csv_path(feed_dir, table)
        try:
            df = (
                spark.read.schema(schema)
                .option("header", True)
                .option("mode", "FAILFAST")
                .option("emptyValue", None)
                .option("nullValue", "")
                .option("enforceSchema", False)
                .option("multiLine", True)
                .option("escape", '"')
                .option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False)
                .csv(path)
            )
        except Exception as exc:
            raise FeedError(table, f"cannot read {path}: {exc}") from exc
        return df
    if fmt == "parquet":
        path = parquet_path(feed_dir, table)
        try:
            df = spark.read.parquet(path)
        except Exception as exc:
            raise FeedError(table, f"cannot read {path}: {exc}") from exc
        if not _same_columns(df.schema, schema):
            raise FeedError(table, f"columns {df.schema.simpleString()} differ from {schema.simpleString()}")
        return df
    raise ValueError(f"unknown feed format {fmt!r}")


def read_feed_inferred(spark: SparkSession, feed_dir: str, table: str, keep_text: Collection[str] = ()) -> DataFrame:
    """Read one headered text feed with the types that all its values fit, instead of declared ones.

    Columns in ``keep_text`` stay text, such as keys that happen to look like numbers.
    """
    path = csv_path(feed_dir, table)
    try:
        texts = (
            spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("nullValue", "")
            .option("emptyValue", None).csv(path)
        )
    except AnalysisException as exc:
        raise FeedError(table, f"cannot read {path}: {exc}") from exc
    return typed(texts, keep_text)


def inferred_columns(feeds: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, data_type, row_count, value_count) for every column of ``feeds``; NULLs are no values."""
    out = None
    for table, df in feeds.items():
        columns = [
            F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), F.count(f"`{f.name}`").alias("value_count"))
            for f in df.schema.fields
        ]
        counted = df.agg(F.count("*").alias("row_count"), F.array(*columns).alias("columns"))
        part = counted.select(F.lit(table).alias("table_name"), "row_count", F.inline("columns")).select(
            "table_name", "column_name", "data_type", "row_count", "value_count"
        )
        out = part if out is None else out.unionByName(part)
    return out


def read_feeds(spark: SparkSession, feed_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All seven feeds, keyed by name."""
    return {t: read_feed(spark, feed_dir, t, fmt) for t in FEEDS}
