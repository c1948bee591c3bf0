"""Repairing the seven feeds so that the whole warehouse builds on them.

Each feed goes through the same steps: exact copies are dropped, months and
coded texts are put into their one valid form, rows that can't be repaired are
rejected with the reason, and rows that repeat a subscriber's month (or a
subscriber's churn) are merged. Plans come first, then subscribers, because a
row is rejected when it points to a plan or subscriber that is not clean.

The clean feeds are written as ``<feed>.parquet``, so a build reads them like
any other delivery; rejected rows are kept in ``quarantine.parquet``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import month_start
from churnwise.functions.joins import skew_safe_left_join
from churnwise.operators.quality import ACCEPTED_VALUES
from churnwise.sources.feeds import parquet_path
from churnwise.sources.schemas import FEEDS, feed_schema

MONTHS = {"billing": "billing_month", "network_usage": "usage_month"}
CODES = {table: (column, values) for table, column, values in ACCEPTED_VALUES}
ORDER = ["plans", "customers", *[t for t in FEEDS if t not in ("plans", "customers")]]
COUNTS = "table_name string, rows_read long, copies long, rejected long, merged long, rows_clean long"


def normalised(table: str, rows: DataFrame) -> DataFrame:
    """Months as their first day; coded texts without surrounding spaces and in lower case."""
    if table in MONTHS:
        rows = rows.withColumn(MONTHS[table], month_start(MONTHS[table]))
    if table in CODES:
        column = CODES[table][0]
        rows = rows.withColumn(column, F.lower(F.trim(column)))
    return rows


def with_reason(table: str, rows: DataFrame, parents: DataFrame | None) -> DataFrame:
    """``rows`` with ``reason``: why a row can't be repaired, or NULL.

    ``parents`` holds the clean plans of subscribers, or the clean subscribers of activity rows.
    """
    reasons: list[tuple[Column, str]] = []
    if table in MONTHS:
        reasons.append((F.col(MONTHS[table]).isNull(), f"no {MONTHS[table]}"))
    if table in CODES:
        column, values = CODES[table]
        reasons.append((~F.col(column).isin(values), f"unknown {column}"))
    if parents is not None:
        key = parents.columns[0]
        rows = skew_safe_left_join(rows, parents.select(key, F.lit(True).alias("_known")), key)
        reasons += [(F.col(key).isNull(), f"no {key}"), (F.col("_known").isNull(), f"unknown {key}")]
    found = [F.when(broken, F.lit(reason)) for broken, reason in reasons]
    return rows.withColumn("reason", F.coalesce(*found, F.lit(None).cast("string"))).drop("_known")


def merged(table: str, rows: DataFrame) -> DataFrame:
    """One usage row and one invoice per subscriber and month, one churn event per subscriber; other feeds as they are.

    Usage is added up, its rates are averaged; of invoices the one with the first id stays, of churn events the earliest.
    """
    whole = F.struct(*[f.name for f in feed_schema(table).fields])
    if table == "network_usage":
        sums, means = ["data_used_gb", "voice_minutes_used", "sms_sent"], ["avg_download_mbps", "dropped_call_rate"]
        return rows.groupBy("customer_id", "usage_month").agg(
            F.min("usage_id").alias("usage_id"), *[F.sum(c).alias(c) for c in sums], *[F.avg(c).alias(c) for c in means]
        )
    if table == "billing":
        return rows.groupBy("customer_id", "billing_month").agg(F.min(whole).alias("row")).select("row.*")
    if table == "churn_events":
        order = F.struct(F.col("churn_month").isNull(), "churn_month", whole)
        return rows.groupBy("customer_id").agg(F.min_by(whole, order).alias("row")).select("row.*")
    return rows


def repair_feeds(raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write the clean feeds and the quarantine to ``out_dir``, a new folder; returns the counts per feed.

    ``rows_read = copies + rejected + merged + rows_clean`` holds for every feed.
    """
    spark = raw["plans"].sparkSession
    clean: dict[str, DataFrame] = {}
    counts, rejected = [], []
    for table in ORDER:
        parents = {"plans": None, "customers": clean.get("plans")}.get(table, clean.get("customers"))
        examined = f"{out_dir}/examined/{table}"
        with_reason(table, normalised(table, raw[table].distinct()), parents).write.parquet(examined)
        rows = spark.read.parquet(examined)
        types = [F.col(f.name).cast(f.dataType).alias(f.name) for f in feed_schema(table).fields]
        merged(table, rows.where("reason IS NULL")).select(*types).write.parquet(parquet_path(out_dir, table))
        clean[table] = spark.read.parquet(parquet_path(out_dir, table))
        given, kept = raw[table].count(), clean[table].count()
        unique, refused = rows.agg(F.count("*"), F.count("reason")).first()
        counts.append((table, given, given - unique, refused, unique - refused - kept, kept))
        values = F.to_json(F.struct(*raw[table].columns)).alias("row")
        rejected.append(rows.where("reason IS NOT NULL").select(F.lit(table).alias("table_name"), "reason", values))
    reduce(DataFrame.unionByName, rejected).write.parquet(f"{out_dir}/quarantine.parquet")
    return spark.createDataFrame(counts, COUNTS)
