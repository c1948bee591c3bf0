"""Approximate aggregates for planning: usage percentiles and distinct active subscribers.

Both are mergeable sketches that Spark partially aggregates on every
executor (``percentile_approx`` keeps a bounded quantile summary per group,
``approx_count_distinct`` a HyperLogLog++ register set), so a group as large
as a fleet account never has to be gathered or sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.joins import skew_safe_left_join

# Quantile summary accuracy: rank error at most n / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_usage_quantiles(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """p50, p90 and p99 of data use per (usage month, current plan), with the exact count of values."""
    c = customers.select("customer_id", "plan_id")
    rows = skew_safe_left_join(usage.select("customer_id", "usage_month", "data_used_gb"), c, "customer_id")
    gb = F.col("data_used_gb").cast("double")
    q = F.percentile_approx(gb, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = (
        rows.where(F.col("data_used_gb").isNotNull())
        .groupBy(F.col("usage_month").alias("month_key"), "plan_id")
        .agg(F.count(gb).alias("n"), q.alias("_q"))
    )
    return agg.select(
        "month_key",
        "plan_id",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_distinct_subscribers(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Estimated distinct subscribers with usage per (usage month, region)."""
    c = customers.select("customer_id", "region")
    # Distinct (subscriber, month) pairs first: partial aggregation collapses a
    # fleet account's many lines before the join, so the join is not skewed.
    pairs = (
        usage.where(F.col("customer_id").isNotNull())
        .select("customer_id", F.col("usage_month").alias("month_key"))
        .distinct()
    )
    return pairs.join(c, "customer_id", "left").groupBy("month_key", "region").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).alias("subscribers")
    )
