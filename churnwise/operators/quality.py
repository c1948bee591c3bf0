"""Data checks: each returns the offending rows or values; an empty result passes.

The per-column checks return one small DataFrame per checked column and the
suite functions stack them with ``unionByName``. Every check is a filter or
a grouped count, so it partially aggregates before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.sources.schemas import MAX_TEXT_LENGTH, feed_key


def _union(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` on two or more rows, with their row counts ``n``."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, col: str, row_key: str) -> DataFrame:
    """Rows where ``col`` is NULL, identified by ``row_key`` (NULL when that is the checked column)."""
    return df.where(F.col(col).isNull()).select(F.col(row_key).cast("string").alias("row_key"))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, compared exactly, with their counts."""
    return (
        df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
        .groupBy(F.col(col).cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_relationship(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Non-NULL foreign keys with no equal parent value, with the child rows holding each.

    The child is aggregated to distinct values first, so the anti-join shuffles
    one row per value instead of every child row.
    """
    values = (
        child.where(F.col(col).isNotNull())
        .groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    parents = parent.select(F.col(field).alias("value")).where(F.col("value").isNotNull()).distinct()
    return values.join(parents, "value", "left_anti").select(F.col("value").cast("string"), "n")


def check_grain(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key combinations on two or more rows (NULL keys group together), with counts ``n``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose ``col`` lies outside ``[lo, hi]``; the bounds and NULL pass."""
    c = F.col(col)
    return df.where((c < lo) | (c > hi))


# Columns tested unique: each feed's key and the subscriber of a churn event.
UNIQUE_COLUMNS = [
    ("customers", "customer_id"),
    ("plans", "plan_id"),
    ("billing", "invoice_id"),
    ("network_usage", "usage_id"),
    ("support_tickets", "ticket_id"),
    ("retention_actions", "action_id"),
    ("churn_events", "churn_id"),
    ("churn_events", "customer_id"),
]

# Columns that must not be NULL.
NOT_NULL_COLUMNS = UNIQUE_COLUMNS + [("customers", "plan_id")]

# Accepted values per checked column.
ACCEPTED_VALUES = [
    ("plans", "plan_type", ["prepaid", "postpaid"]),
    ("billing", "payment_status", ["paid", "late", "unpaid"]),
    ("churn_events", "churn_type", ["voluntary", "involuntary"]),
]

# Foreign keys: (child table, column, parent table, parent column).
RELATIONSHIPS = [
    ("customers", "plan_id", "plans", "plan_id"),
    ("churn_events", "last_plan_id", "plans", "plan_id"),
    ("billing", "customer_id", "customers", "customer_id"),
    ("network_usage", "customer_id", "customers", "customer_id"),
    ("support_tickets", "customer_id", "customers", "customer_id"),
    ("retention_actions", "customer_id", "customers", "customer_id"),
    ("churn_events", "customer_id", "customers", "customer_id"),
]


def _labelled(df: DataFrame, table: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), *df.columns)


def unique_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Repeated values of every column tested unique."""
    return _union(_labelled(check_unique(silver[t], c), t, c) for t, c in UNIQUE_COLUMNS)


def not_null_report(silver: dict[str, DataFrame]) -> DataFrame:
    """NULLs in every required column, one row per offending row."""
    return _union(
        _labelled(check_not_null(silver[t], c, feed_key(t)), t, c) for t, c in NOT_NULL_COLUMNS
    )


def accepted_values_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Values outside each tested column's accepted list."""
    return _union(
        _labelled(check_accepted_values(silver[t], c, v), t, c) for t, c, v in ACCEPTED_VALUES
    )


def relationship_report(silver: dict[str, DataFrame]) -> DataFrame:
    """Orphan foreign keys for subscribers' plans and every activity feed's subscribers."""
    return _union(
        _labelled(check_relationship(silver[t], c, silver[p], f), t, c) for t, c, p, f in RELATIONSHIPS
    )


def grain_report(billing: DataFrame, usage: DataFrame, spine: DataFrame) -> DataFrame:
    """Subscriber-months repeated in the invoices, the usage rows and the spine."""
    parts = [
        ("stg_billing", billing, "billing_month"),
        ("stg_network_usage", usage, "usage_month"),
        ("fct_customer_month", spine, "month_key"),
    ]
    return _union(
        check_grain(df.select("customer_id", F.col(m).alias("month_key")), ["customer_id", "month_key"]).select(
            F.lit(name).alias("table_name"), "customer_id", "month_key", "n"
        )
        for name, df, m in parts
    )


def churn_rate_range_report(kpi: DataFrame, lo: float = 0.001, hi: float = 0.08) -> DataFrame:
    """Months whose company churn rate is outside ``[lo, hi]``."""
    return check_range(kpi, "churn_rate", lo, hi).select("month_key", "churn_rate")


def validate_feed_contract(table: str, raw: DataFrame) -> DataFrame:
    """Rows of one feed breaking the key and text-length contract.

    Rules: ``null_key`` (NULL key), ``repeated_key`` (a key value on two or
    more rows; every such row is reported) and ``too_long`` (more characters
    than the column's limit; NULL passes). Returns
    ``(table_name, row_key, rule, column_name, value)``.
    """
    key = feed_key(table)
    k = F.col(key)
    null_key = raw.where(k.isNull()).select(
        F.lit(None).cast("string").alias("row_key"),
        F.lit("null_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.lit(None).cast("string").alias("value"),
    )
    repeated_values = check_unique(raw, key).select(F.col("value").alias(key))
    repeated = raw.select(key).join(repeated_values, key, "left_semi").select(
        k.alias("row_key"),
        F.lit("repeated_key").alias("rule"),
        F.lit(key).alias("column_name"),
        k.alias("value"),
    )
    limited = [c for c in raw.columns if c in MAX_TEXT_LENGTH]
    parts = [null_key, repeated]
    if limited:
        # One pass over the feed: an array of (column, value) breaches, exploded.
        breaches = F.filter(
            F.array(
                *[
                    F.when(
                        F.char_length(F.col(c)) > MAX_TEXT_LENGTH[c],
                        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
                    )
                    for c in limited
                ]
            ),
            lambda x: x.isNotNull(),
        )
        too_long = (
            raw.select(k.cast("string").alias("row_key"), F.explode(breaches).alias("_b"))
            .select("row_key", F.lit("too_long").alias("rule"), "_b.column_name", "_b.value")
        )
        parts.append(too_long)
    return _union(parts).select(F.lit(table).alias("table_name"), "row_key", "rule", "column_name", "value")


def clean_feed_rows(table: str, raw: DataFrame) -> DataFrame:
    """Rows of a feed that break no contract rule, unchanged."""
    key = feed_key(table)
    k = F.col(key)
    repeated_values = check_unique(raw, key).select(F.col("value").alias(key))
    ok = raw.where(k.isNotNull())
    for c in [c for c in raw.columns if c in MAX_TEXT_LENGTH]:
        ok = ok.where(F.col(c).isNull() | (F.char_length(F.col(c)) <= MAX_TEXT_LENGTH[c]))
    return ok.join(repeated_values, key, "left_anti").select(*raw.columns)
