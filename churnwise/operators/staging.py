"""Silver layer: one typed projection per feed.

Each function keeps every input row and column: nothing is filtered,
trimmed, case-folded or deduplicated, so dirty values stay visible to the
data checks. Flags are 0/1 integers so that they can be summed later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import flag, month_start


def stg_customers(raw: DataFrame) -> DataFrame:
    """Subscribers typed: integer age, boolean autopay and opt-in, three dates."""
    return raw.select(
        F.col("customer_id").cast("string"),
        F.col("age").cast("int"),
        F.col("gender").cast("string"),
        F.col("region").cast("string"),
        F.col("city").cast("string"),
        F.col("plan_id").cast("string"),
        F.col("device_brand").cast("string"),
        F.col("device_tier").cast("string"),
        F.col("acquisition_channel").cast("string"),
        F.col("autopay_enrolled").cast("boolean"),
        F.col("email_opt_in").cast("boolean"),
        F.col("signup_date").cast("date"),
        F.col("contract_start_date").cast("date"),
        F.col("contract_end_date").cast("date"),
    )


def stg_plans(raw: DataFrame) -> DataFrame:
    """Plan catalog typed, plus ``php_per_gb`` = fee / data allowance (NULL for a zero allowance)."""
    fee = F.col("monthly_fee_php").cast("decimal(10,2)")
    gb = F.col("data_allowance_gb").cast("decimal(8,2)")
    return raw.select(
        F.col("plan_id").cast("string"),
        F.col("plan_name").cast("string"),
        F.col("plan_type").cast("string"),
        fee.alias("monthly_fee_php"),
        gb.alias("data_allowance_gb"),
        F.col("voice_minutes").cast("int"),
        F.col("sms_allowance").cast("int"),
        F.col("contract_months").cast("int"),
        F.col("launch_date").cast("date"),
        F.try_divide(fee.cast("double"), gb.cast("double")).alias("php_per_gb"),
    )


def stg_billing(raw: DataFrame) -> DataFrame:
    """Invoices typed, plus ``is_payment_issue`` (late or unpaid) and ``is_unpaid``; matching is exact."""
    status = F.col("payment_status")
    return raw.select(
        F.col("invoice_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("billing_month").cast("date"),
        F.col("plan_fee_php").cast("decimal(10,2)"),
        F.col("overage_php").cast("decimal(10,2)"),
        F.col("total_amount_php").cast("decimal(10,2)"),
        status.cast("string").alias("payment_status"),
        F.col("paid_date").cast("date"),
        flag(status.isin("late", "unpaid")).alias("is_payment_issue"),
        flag(status == "unpaid").alias("is_unpaid"),
    )


def stg_network_usage(raw: DataFrame) -> DataFrame:
    """Usage typed at the declared decimal precision; ``usage_month`` kept as given."""
    return raw.select(
        F.col("usage_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("usage_month").cast("date"),
        F.col("data_used_gb").cast("decimal(10,2)"),
        F.col("voice_minutes_used").cast("int"),
        F.col("sms_sent").cast("int"),
        F.col("avg_download_mbps").cast("decimal(6,1)"),
        F.col("dropped_call_rate").cast("decimal(6,4)"),
    )


def stg_support_tickets(raw: DataFrame) -> DataFrame:
    """Tickets typed, plus ``opened_month`` and ``resolution_days`` (NULL while open)."""
    opened = F.col("opened_date").cast("date")
    resolved = F.col("resolved_date").cast("date")
    return raw.select(
        F.col("ticket_id").cast("string"),
        F.col("customer_id").cast("string"),
        opened.alias("opened_date"),
        month_start(opened).alias("opened_month"),
        F.col("channel").cast("string"),
        F.col("category").cast("string"),
        F.col("priority").cast("string"),
        resolved.alias("resolved_date"),
        F.col("csat_score").cast("int"),
        F.datediff(resolved, opened).cast("int").alias("resolution_days"),
    )


def stg_retention_actions(raw: DataFrame) -> DataFrame:
    """Campaign touches typed, plus ``action_month``; ``accepted`` keeps its NULLs."""
    action_date = F.col("action_date").cast("date")
    return raw.select(
        F.col("action_id").cast("string"),
        F.col("customer_id").cast("string"),
        action_date.alias("action_date"),
        month_start(action_date).alias("action_month"),
        F.col("campaign_name").cast("string"),
        F.col("action_type").cast("string"),
        F.col("offer_value_php").cast("decimal(10,2)"),
        F.col("accepted").cast("boolean"),
    )


def stg_churn_events(raw: DataFrame) -> DataFrame:
    """Churn events typed; the recorded ``churn_month`` is kept, not derived from ``churn_date``."""
    return raw.select(
        F.col("churn_id").cast("string"),
        F.col("customer_id").cast("string"),
        F.col("churn_date").cast("date"),
        F.col("churn_month").cast("date"),
        F.col("churn_type").cast("string"),
        F.col("churn_reason").cast("string"),
        F.col("last_plan_id").cast("string"),
        F.col("tenure_months_at_churn").cast("int"),
    )


STAGING = {
    "customers": stg_customers,
    "plans": stg_plans,
    "billing": stg_billing,
    "network_usage": stg_network_usage,
    "support_tickets": stg_support_tickets,
    "retention_actions": stg_retention_actions,
    "churn_events": stg_churn_events,
}


def build_silver_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven silver tables from the raw feeds, keyed by feed name."""
    return {name: fn(raw[name]) for name, fn in STAGING.items()}
