"""Declared schemas of the seven raw feeds and their text-length limits.

The column names, order and types are the warehouse contract for each feed.
Keys are text; money and gigabytes are exact decimals. ``csat_score`` is
declared as ``decimal(3,1)`` because the feed writes whole scores as ``3.0``;
silver casts it to an integer.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Feed name -> Spark DDL in file order; the first column is the key.
FEED_DDL: dict[str, str] = {
    "customers": (
        "customer_id string, age int, gender string, region string, city string, "
        "plan_id string, device_brand string, device_tier string, acquisition_channel string, "
        "autopay_enrolled boolean, email_opt_in boolean, signup_date date, "
        "contract_start_date date, contract_end_date date"
    ),
    "plans": (
        "plan_id string, plan_name string, plan_type string, monthly_fee_php decimal(10,2), "
        "data_allowance_gb decimal(8,2), voice_minutes int, sms_allowance int, "
        "contract_months int, launch_date date"
    ),
    "billing": (
        "invoice_id string, customer_id string, billing_month date, plan_fee_php decimal(10,2), "
        "overage_php decimal(10,2), total_amount_php decimal(10,2), payment_status string, "
        "paid_date date"
    ),
    "network_usage": (
        "usage_id string, customer_id string, usage_month date, data_used_gb decimal(10,2), "
        "voice_minutes_used int, sms_sent int, avg_download_mbps decimal(6,1), "
        "dropped_call_rate decimal(6,4)"
    ),
    "support_tickets": (
        "ticket_id string, customer_id string, opened_date date, channel string, "
        "category string, priority string, resolved_date date, csat_score decimal(3,1)"
    ),
    "retention_actions": (
        "action_id string, customer_id string, action_date date, campaign_name string, "
        "action_type string, offer_value_php decimal(10,2), accepted boolean"
    ),
    "churn_events": (
        "churn_id string, customer_id string, churn_date date, churn_month date, "
        "churn_type string, churn_reason string, last_plan_id string, tenure_months_at_churn int"
    ),
}

FEEDS: tuple[str, ...] = (
    "customers",
    "plans",
    "billing",
    "network_usage",
    "support_tickets",
    "retention_actions",
    "churn_events",
)

# Maximum text length per column, in characters (the warehouse DDL's varchar sizes).
MAX_TEXT_LENGTH: dict[str, int] = {
    "gender": 1,
    "plan_id": 8,
    "last_plan_id": 8,
    "priority": 8,
    "device_tier": 10,
    "plan_type": 10,
    "payment_status": 10,
    "customer_id": 12,
    "invoice_id": 12,
    "ticket_id": 12,
    "action_id": 12,
    "churn_id": 12,
    "channel": 12,
    "churn_type": 12,
    "usage_id": 20,
    "device_brand": 20,
    "acquisition_channel": 20,
    "action_type": 20,
    "category": 24,
    "campaign_name": 24,
    "churn_reason": 30,
    "region": 40,
    "city": 40,
    "plan_name": 40,
}


def feed_schema(table: str) -> StructType:
    """The declared ``StructType`` of a feed."""
    return StructType.fromDDL(FEED_DDL[table])


def feed_columns(table: str) -> list[str]:
    """Declared column names of a feed, in order."""
    return [f.name for f in feed_schema(table).fields]


def feed_key(table: str) -> str:
    """The key column of a feed (its first column)."""
    return feed_columns(table)[0]
