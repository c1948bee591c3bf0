"""The customer-month spine: one row per usage row with rolling features and the churn label.

Usage drives the rows. Each usage row is joined to its subscriber and plan,
to the invoice and churn event of the same customer and month (repeated
invoices or events multiply rows) and to monthly ticket and retention
rollups. Window features run over each customer's rows ordered by month,
counting rows, not months.

Most customers are windowed with ``Window.partitionBy(customer)`` where the last
join left them. A fleet account can own a large share of all rows, and that
window would put all of them in one task. The rows of such accounts are
numbered with :func:`churnwise.functions.sequence.with_position`, and the
previous and next rows are read inside bounded blocks of positions
(:func:`churnwise.functions.sequence.with_neighbours`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import exact_mean, flag, group_key, month_diff
from churnwise.functions.joins import broadcast_all_if_small, broadcast_if_small, hot_keys, skew_safe_left_join
from churnwise.functions.sequence import POS, date_order_key, salt_bucket, shifted_name, with_neighbours, with_position
from churnwise.session import materialize

GROUP = "_gk"
LARGE = "_large"

BASE_COLUMNS = [
    "customer_id",
    "month_key",
    "region",
    "plan_id",
    "plan_type",
    "monthly_fee_php",
    "tenure_months",
    "contract_ending_flag",
    "data_used_gb",
    "voice_minutes_used",
    "sms_sent",
    "avg_download_mbps",
    "dropped_call_rate",
    "total_amount_php",
    "overage_php",
    "is_payment_issue",
    "is_unpaid",
    "tickets_opened",
    "high_priority_tickets",
    "avg_csat",
    "retention_actions",
    "retention_accepted",
    "churned_this_month",
    "churn_type",
    "churn_reason",
]

SPINE_COLUMNS = [
    "customer_id",
    "month_key",
    "region",
    "plan_id",
    "plan_type",
    "monthly_fee_php",
    "tenure_months",
    "contract_ending_flag",
    "data_used_gb",
    "voice_minutes_used",
    "sms_sent",
    "avg_download_mbps",
    "dropped_call_rate",
    "data_used_gb_prev3_avg",
    "data_usage_change_pct",
    "total_amount_php",
    "overage_php",
    "is_payment_issue",
    "is_unpaid",
    "payment_issues_last3",
    "tickets_opened",
    "high_priority_tickets",
    "tickets_last3",
    "avg_csat",
    "retention_actions",
    "retention_accepted",
    "churned_this_month",
    "churn_type",
    "churn_reason",
    "churned_next_month",
]

# Hidden columns kept on the positioned spine for the risk rules.
FIRST_GB = "_first_data_used_gb"
ROW_IDS = ["_usage_id", "_invoice_id", "_churn_id"]


def ticket_rollup(tickets: DataFrame) -> DataFrame:
    """Tickets per customer and opened month: count, exact-'high' count and mean CSAT."""
    return tickets.groupBy("customer_id", "opened_month").agg(
        F.count(F.lit(1)).alias("tickets_opened"),
        F.count_if(F.col("priority") == "high").alias("high_priority_tickets"),
        exact_mean("csat_score").alias("avg_csat"),
    )


def retention_rollup(actions: DataFrame) -> DataFrame:
    """Retention touches and accepted offers per customer and action month."""
    return actions.groupBy("customer_id", "action_month").agg(
        F.count(F.lit(1)).alias("retention_actions"),
        F.count_if(F.col("accepted")).alias("retention_accepted"),
    )


def tenure_columns(month: str = "month_key") -> list:
    """``tenure_months`` and ``contract_ending_flag`` from ``signup_date`` and ``contract_end_date``."""
    m = F.col(month)
    return [
        month_diff(F.col("signup_date"), m).cast("int").alias("tenure_months"),
        flag(
            F.col("contract_end_date").isNotNull()
            & month_diff(m, F.col("contract_end_date")).between(-1, 1)
        ).alias("contract_ending_flag"),
    ]


def tenure_and_contract(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Per usage row: calendar months since signup and whether the contract ends within a month."""
    cust = customers.select("customer_id", "signup_date", "contract_end_date")
    u = usage.select("usage_id", "customer_id", F.col("usage_month").alias("month_key"))
    return skew_safe_left_join(u, cust, "customer_id").select(
        "usage_id", "customer_id", "month_key", *tenure_columns()
    )


def _subscriber_plan(customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Subscriber attributes the spine needs, with their current plan's type and fee."""
    p = broadcast_if_small(plans.select("plan_id", "plan_type", "monthly_fee_php"))
    c = customers.select("customer_id", "region", "plan_id", "signup_date", "contract_end_date")
    return c.join(p, "plan_id", "left")


def customer_month_base(silver: dict[str, DataFrame]) -> DataFrame:
    """Unwindowed customer-month rows, one per usage row times matching invoices and churn events.

    ``silver`` maps feed names to silver tables. NULL keys never match. Ticket
    and retention counts default to 0; billing columns and ``avg_csat`` stay
    NULL without a match.
    """
    usual, large = _base_parts(silver)
    return usual.unionByName(large).drop(*ROW_IDS)


def _base_parts(silver: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The base rows of most customers, and those of customers with a large share of all rows or without an id.

    Both keep the usage, invoice and churn ids as ``_usage_id``, ``_invoice_id``
    and ``_churn_id``. The first part is joined by customer last, so windows
    over a customer need no further shuffle.
    """
    usage = silver["network_usage"].select(
        F.col("usage_id").alias("_usage_id"),
        "customer_id",
        F.col("usage_month").alias("month_key"),
        "data_used_gb",
        "voice_minutes_used",
        "sms_sent",
        "avg_download_mbps",
        "dropped_call_rate",
    )
    subscribers = _subscriber_plan(silver["customers"], silver["plans"])
    invoices = silver["billing"].select(
        F.col("invoice_id").alias("_invoice_id"),
        "customer_id",
        F.col("billing_month").alias("month_key"),
        "total_amount_php",
        "overage_php",
        "is_payment_issue",
        "is_unpaid",
    )
    tickets = ticket_rollup(silver["support_tickets"]).withColumnRenamed("opened_month", "month_key")
    retention = retention_rollup(silver["retention_actions"]).withColumnRenamed("action_month", "month_key")
    churn = silver["churn_events"].select(
        F.col("churn_id").alias("_churn_id"),
        "customer_id",
        F.col("churn_month").alias("month_key"),
        "churn_type",
        "churn_reason",
        F.lit(1).alias("_churn_hit"),
    )
    keys = ["customer_id", "month_key"]
    rights = [
        (invoices, keys),
        (tickets, keys),
        (retention, keys),
        (churn, keys),
        (subscribers, ["customer_id"]),
    ]

    def attach(rows: DataFrame, sides: list[tuple[DataFrame, list[str]]]) -> DataFrame:
        for right, on in sides:
            rows = rows.join(right, on, "left")
        return rows

    # A subscriber with a large share of usage rows (a fleet account) would put all
    # of them in one join partition. Such subscribers (at most 1 / HOT_SHARE of
    # them) are joined against broadcast copies of just their own rows; NULL
    # subscribers match nothing and are not shuffled by key at all.
    is_hot = F.col("customer_id").isin(hot_keys(usage, "customer_id"))
    hot_sides = broadcast_all_if_small([(r.where(is_hot), on) for r, on in rights])
    no_sides = [(r.where(F.lit(False)), on) for r, on in rights]
    usual = attach(usage.where(F.col("customer_id").isNotNull() & ~is_hot), rights)
    large = attach(usage.where(is_hot), hot_sides).unionByName(attach(usage.where(F.col("customer_id").isNull()), no_sides))
    columns = [
        "customer_id",
        "month_key",
        "region",
        "plan_id",
        "plan_type",
        "monthly_fee_php",
        *tenure_columns(),
        "data_used_gb",
        "voice_minutes_used",
        "sms_sent",
        "avg_download_mbps",
        "dropped_call_rate",
        "total_amount_php",
        "overage_php",
        "is_payment_issue",
        "is_unpaid",
        F.coalesce("tickets_opened", F.lit(0)).cast("long").alias("tickets_opened"),
        F.coalesce("high_priority_tickets", F.lit(0)).cast("long").alias("high_priority_tickets"),
        "avg_csat",
        F.coalesce("retention_actions", F.lit(0)).cast("long").alias("retention_actions"),
        F.coalesce("retention_accepted", F.lit(0)).cast("long").alias("retention_accepted"),
        flag(F.col("_churn_hit") == 1).alias("churned_this_month"),
        "churn_type",
        "churn_reason",
        *ROW_IDS,
    ]
    return usual.select(*columns), large.select(*columns)


def position_rows(rows: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Number each customer's rows by month (NULL month last) as ``_pos``, keyed by ``_gk``.

    Without ``tiebreak``, rows of one customer and month are ordered by all
    their columns, which makes exact copies interchangeable. ``rows`` must
    come from files or a checkpoint (stable order), as exact copies are told
    apart by their place in it.
    Adds ``_first_data_used_gb``, the usage of the customer's first row.
    """
    tiebreak = tiebreak or [c for c in rows.columns if not c.startswith("_")]
    keyed = rows.withColumn(GROUP, group_key("customer_id"))
    return with_position(
        keyed, GROUP, date_order_key("month_key"), tiebreak, first_of=["data_used_gb"], split_copies=True
    )


# Offsets of the earlier (positive) and later (negative) rows each column is read from.
NEIGHBOURS = {
    "data_used_gb": [1, 2, 3],
    "tickets_opened": [1, 2],
    "is_payment_issue": [1, 2],
    "retention_accepted": [1, 2],
    "churned_this_month": [-1],
}


def add_window_features(positioned: DataFrame) -> DataFrame:
    """Rolling features and the next-row label over positioned customer-month rows.

    Neighbours are read with ``lag`` and ``lead`` inside bounded blocks of
    positions (:func:`churnwise.functions.sequence.with_neighbours`), so the
    window is balanced however many rows one customer has. Adds the five window columns of the spine and, for
    the risk rules, ``_shielded`` (an accepted offer in the two previous rows).
    """
    return _window_features(with_neighbours(positioned, GROUP, NEIGHBOURS))


def _window_features(j: DataFrame) -> DataFrame:
    """The columns of :func:`add_window_features` from rows that hold their neighbours' values."""
    shifted = {shifted_name(c, k) for c, ks in NEIGHBOURS.items() for k in ks}
    cols = [c for c in j.columns if c not in (GROUP, POS) and c not in shifted]
    gb_prev = [F.col(shifted_name("data_used_gb", x)) for x in (1, 2, 3)]
    n_prev = sum((c.isNotNull().cast("int") for c in gb_prev), F.lit(0))
    s_prev = sum((F.coalesce(c, F.lit(0)) for c in gb_prev), F.lit(0))
    avg = F.when(n_prev > 0, s_prev.cast("double") / n_prev)
    pay = [F.col("is_payment_issue")] + [F.col(shifted_name("is_payment_issue", x)) for x in (1, 2)]
    tickets = [F.col("tickets_opened")] + [F.col(shifted_name("tickets_opened", x)) for x in (1, 2)]
    ra = [F.col(shifted_name("retention_accepted", x)) for x in (1, 2)]
    return j.select(
        GROUP,
        POS,
        *cols,
        avg.alias("data_used_gb_prev3_avg"),
        sum((F.coalesce(c, F.lit(0)).cast("long") for c in tickets), F.lit(0).cast("long")).alias("tickets_last3"),
        F.when(
            F.coalesce(*pay).isNotNull(),
            sum((F.coalesce(c, F.lit(0)).cast("long") for c in pay), F.lit(0).cast("long")),
        ).alias("payment_issues_last3"),
        F.col(shifted_name("churned_this_month", -1)).cast("int").alias("churned_next_month"),
        flag(F.greatest(*[F.coalesce(c, F.lit(0)) for c in ra]) > 0).alias("_shielded"),
    ).withColumn(
        "data_usage_change_pct",
        F.when(
            F.col("data_used_gb_prev3_avg") > 0,
            (F.col("data_used_gb").cast("double") - F.col("data_used_gb_prev3_avg"))
            / F.col("data_used_gb_prev3_avg"),
        ),
    )


def _with_own_windows(rows: DataFrame) -> DataFrame:
    """Positions and window features of customers whose rows one task can hold, in one window in the same row order."""
    own = Window.partitionBy("customer_id").orderBy(date_order_key("month_key"), salt_bucket(ROW_IDS), *ROW_IDS)
    so_far = own.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return _window_features(
        rows.select(
            group_key("customer_id").alias(GROUP),
            (F.row_number().over(own) - 1).cast("long").alias(POS),
            "*",
            F.first("data_used_gb").over(so_far).alias(FIRST_GB),
            *[
                (F.lag(c, k) if k > 0 else F.lead(c, -k)).over(own).alias(shifted_name(c, k))
                for c, ks in NEIGHBOURS.items()
                for k in ks
            ],
        )
    )


def positioned_spine(silver: dict[str, DataFrame]) -> DataFrame:
    """The spine with hidden ordering columns (``_gk``, ``_pos``) used by the risk rules.

    ``_large`` marks the rows of customers with a large share of all rows and
    those without a customer; only these take the balanced way through blocks.
    """
    usual, large = _base_parts(silver)
    balanced = add_window_features(position_rows(materialize(large), ROW_IDS))
    return (
        _with_own_windows(usual)
        .withColumn(LARGE, F.lit(False))
        .unionByName(balanced.withColumn(LARGE, F.lit(True)))
        .drop(*ROW_IDS)
    )


def fct_customer_month(silver: dict[str, DataFrame]) -> DataFrame:
    """The customer-month spine: the 25 base columns, rolling features and ``churned_next_month``."""
    return positioned_spine(silver).select(*SPINE_COLUMNS)


def ensure_positioned(spine: DataFrame) -> DataFrame:
    """Spine rows with ``_gk``, ``_pos`` and the hidden window columns, computing them if absent.

    Rows already positioned (from :func:`positioned_spine`) are returned as
    they are; otherwise the window columns are recomputed from the base
    columns over a fresh ordering.
    """
    if POS in spine.columns and "_shielded" in spine.columns:
        return spine
    derived = {
        "data_used_gb_prev3_avg",
        "data_usage_change_pct",
        "payment_issues_last3",
        "tickets_last3",
        "churned_next_month",
    }
    base = materialize(spine.select(*[c for c in spine.columns if c not in derived and not c.startswith("_")]))
    return add_window_features(position_rows(base)).withColumn(LARGE, F.lit(True))


def usage_trend(base: DataFrame) -> DataFrame:
    """Mean data use over up to three earlier rows of the customer and the fractional change."""
    p = ensure_positioned(base)
    return p.select("customer_id", "month_key", "data_used_gb", "data_used_gb_prev3_avg", "data_usage_change_pct")


def rolling_friction(base: DataFrame) -> DataFrame:
    """Tickets and payment issues summed over the current and two previous rows."""
    p = ensure_positioned(base)
    return p.select("customer_id", "month_key", "tickets_last3", "payment_issues_last3")


def churn_label(base: DataFrame) -> DataFrame:
    """``churned_next_month``: the next row's churn flag, NULL on a customer's last row."""
    p = ensure_positioned(base)
    return p.select("customer_id", "month_key", "churned_this_month", "churned_next_month")


def training_set(spine: DataFrame) -> DataFrame:
    """Spine rows whose next-month label is known; windows were taken over all rows first."""
    return spine.where(F.col("churned_next_month").isNotNull()).select(*SPINE_COLUMNS)
