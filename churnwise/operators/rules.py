"""Subscriber lifecycle and churn-risk rules applied to observed tables.

The rules are deterministic: expected active months, contract terms, usage
rating, unpaid-invoice streaks, decayed payment and ticket signals,
engagement decline, the retention shield, a rule-based monthly churn hazard,
retention targeting and churn-reason attribution. Ordered rules use the
balanced position machinery of :mod:`churnwise.functions.sequence`, never a
window over a whole customer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import clip, flag, group_key, long_div, month_diff, month_start
from churnwise.functions.joins import broadcast_if_small, skew_safe_left_join
from churnwise.functions.sequence import POS, date_order_key, decayed_sums, with_decayed_sums, with_position
from churnwise.operators.spine import FIRST_GB, GROUP, LARGE, ensure_positioned
from churnwise.session import materialize

# Rule weights of the monthly churn hazard.
BASE_HAZARD = 0.010
W_CONTRACT_ENDING = 0.045
W_TICKETS = 0.016
W_DECLINING = 0.040
W_LATE = 0.022
W_PRICE = 0.030
W_TENURE = 0.004
TOP_FEE = 2499.0
SHIELD_FACTOR = 0.45
HAZARD_MIN = 0.002
HAZARD_MAX = 0.45
DEFAULT_PRICE_SENSITIVITY = 2 / 7
# Decay per row of the payment-problem and ticket signals.
LATE_DECAY = 0.6
TICKET_DECAY = 0.5
# Engagement: usage ratio floor of the baseline and the decline threshold.
BASELINE_FLOOR = 0.1
DECLINE_RATIO = 0.7
# Attribution: below this the largest driver gives way to competitor_switch.
MIN_DRIVER = 0.012


def active_months(
    customers: DataFrame, churn: DataFrame, start: str = "2024-01-01", end: str = "2025-12-01"
) -> DataFrame:
    """One row per subscriber row per month from signup through churn, clipped to ``[start, end]``.

    The last month is the earlier of ``end`` and the subscriber's earliest
    churn month. Empty spans produce no rows; tenure counts calendar month
    boundaries since signup.
    """
    months = active_spans(customers, churn, start, end).select(
        "customer_id",
        "signup_date",
        F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_key"),
    )
    return months.select(
        "customer_id", "month_key", month_diff("signup_date", "month_key").cast("int").alias("tenure_months")
    )


def active_spans(
    customers: DataFrame, churn: DataFrame, start: str = "2024-01-01", end: str = "2025-12-01"
) -> DataFrame:
    """First and last active month, ``_first`` and ``_last``, and churn month ``_left`` of each subscriber active in the period."""
    first_churn = (
        churn.where(F.col("churn_month").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.min("churn_month").alias("_churn_month"))
    )
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    c = customers.where(F.col("signup_date").isNotNull()).join(first_churn.hint("merge"), "customer_id", "left")
    return c.select(
        "customer_id",
        "signup_date",
        month_start("_churn_month").alias("_left"),
        F.greatest(month_start("signup_date"), s).alias("_first"),
        F.coalesce(F.least(e, month_start("_churn_month")), e).alias("_last"),
    ).where(F.col("_last") >= F.col("_first"))


def derive_account_terms(customers: DataFrame, plans: DataFrame, tiers: DataFrame) -> DataFrame:
    """Contract dates from signup and the plan's term, and device tier from the handset brand.

    ``tiers`` holds (device_brand, device_tier). The contract ends on the first
    day of the month ``contract_months`` after the signup month; both dates
    are NULL for a term of 0, an unknown plan or a NULL signup.
    """
    p = broadcast_if_small(plans.select("plan_id", F.col("contract_months").alias("_n")))
    t = broadcast_if_small(
        tiers.select("device_brand", F.col("device_tier").alias("_tier")).dropDuplicates(["device_brand"])
    )
    j = customers.join(p, "plan_id", "left").join(t, "device_brand", "left")
    has_term = (F.col("_n") > 0) & F.col("signup_date").isNotNull()
    return j.select(
        "customer_id",
        F.when(has_term, F.col("signup_date")).alias("contract_start_date"),
        F.when(has_term, F.add_months(month_start("signup_date"), F.col("_n"))).alias("contract_end_date"),
        F.col("_tier").alias("device_tier"),
    )


def rated_overage(gb: Column, allowance: Column, per_gb: float) -> Column:
    """``max(gb - allowance, 0) * per_gb`` rounded half up to centavos, exactly."""
    over = F.greatest(gb - allowance, F.lit(0).cast("decimal(10,2)"))
    return F.round(over * F.lit(per_gb).cast("decimal(10,4)"), 2).cast("decimal(12,2)")


def rate_usage(usage: DataFrame, customers: DataFrame, plans: DataFrame, per_gb: float = 12.0) -> DataFrame:
    """Overage charge beyond the plan allowance and the resulting invoice total per usage row."""
    p = broadcast_if_small(plans.select("plan_id", "monthly_fee_php", "data_allowance_gb"))
    c = customers.select("customer_id", "plan_id").join(p, "plan_id", "left")
    j = skew_safe_left_join(usage, c, "customer_id")
    over = F.when(
        F.col("data_used_gb").isNotNull() & F.col("data_allowance_gb").isNotNull() & F.col("monthly_fee_php").isNotNull(),
        rated_overage(F.col("data_used_gb"), F.col("data_allowance_gb"), per_gb),
    )
    return j.select(
        "usage_id",
        "customer_id",
        F.col("usage_month").alias("month_key"),
        over.alias("overage_php"),
        (F.col("monthly_fee_php") + over).cast("decimal(12,2)").alias("total_amount_php"),
    )


def unpaid_streak(billing: DataFrame) -> DataFrame:
    """Consecutive invoices with status exactly 'unpaid' ending at each invoice of a subscriber.

    Invoices are ordered by month (NULL last). The streak is the distance to
    the last earlier invoice that was not unpaid; that invoice is found by
    counting non-unpaid invoices before each row and joining on that count,
    so no subscriber's history is gathered in one task.
    """
    # Only the columns the streak needs, checkpointed so that exact copies can be
    # told apart by their place in a stable input.
    rows = materialize(
        billing.where(F.col("customer_id").isNotNull()).select(
            "invoice_id", "customer_id", "billing_month", "payment_status"
        )
    ).withColumn(GROUP, group_key("customer_id"))
    unpaid = F.coalesce(F.col("payment_status") == "unpaid", F.lit(False))
    tiebreak = ["invoice_id", "payment_status"]
    pos = with_position(
        rows,
        GROUP,
        date_order_key("billing_month"),
        tiebreak,
        count_before={"_resets_before": ~unpaid},
        split_copies=True,
    ).withColumn("_unpaid", unpaid)
    resets = pos.where(~F.col("_unpaid")).select(
        GROUP, F.col("_resets_before").alias("_rank"), F.col(POS).alias("_reset_pos")
    )
    j = pos.join(
        resets,
        (pos[GROUP] == resets[GROUP]) & (pos["_resets_before"] - 1 == resets["_rank"]) & pos["_unpaid"],
        "left",
    )
    streak = F.when(~pos["_unpaid"], F.lit(0)).otherwise(
        pos[POS] - F.coalesce(resets["_reset_pos"], F.lit(-1))
    )
    return j.select(
        pos["invoice_id"], pos["customer_id"], pos["billing_month"], streak.cast("int").alias("unpaid_streak")
    )


def involuntary_churn(streaks: DataFrame, limit: int = 2) -> DataFrame:
    """First month each subscriber's unpaid streak reaches ``limit``: predicted non-payment churn."""
    return (
        streaks.where(F.col("unpaid_streak") >= limit)
        .groupBy("customer_id")
        .agg(F.min("billing_month").alias("churn_month"))
        .select(
            "customer_id",
            "churn_month",
            F.lit("involuntary").alias("churn_type"),
            F.lit("non_payment").alias("churn_reason"),
        )
    )


def with_decayed_signals(spine: DataFrame) -> DataFrame:
    """Positioned spine plus ``late_recent`` and ``tickets_recent``.

    ``late_recent = 0.6 * previous + is_payment_issue`` and
    ``tickets_recent = 0.5 * previous + tickets_opened`` along each customer's
    rows, starting from 0, NULL inputs as 0.
    """
    signals = {
        "late_recent": ("is_payment_issue", LATE_DECAY),
        "tickets_recent": ("tickets_opened", TICKET_DECAY),
    }
    p = ensure_positioned(spine)
    large = p.where(LARGE)
    # The decay branch reads only the key, position and two inputs of the
    # positioned spine, so Spark prunes it to those columns.
    balanced = large.join(decayed_sums(large, GROUP, signals), [GROUP, POS], "left")
    return with_decayed_sums(p.where(~F.col(LARGE)), "customer_id", signals).unionByName(balanced)


def decayed_signals(spine: DataFrame) -> DataFrame:
    """Exponentially decayed payment-problem and ticket signals per spine row."""
    return with_decayed_signals(spine).select("customer_id", "month_key", "late_recent", "tickets_recent")


def _engagement_columns() -> list[Column]:
    gb = F.col("data_used_gb")
    base = F.col(FIRST_GB)
    floor = F.greatest(base, F.lit(BASELINE_FLOOR).cast("decimal(10,2)"))
    known = gb.isNotNull() & base.isNotNull()
    ratio = F.when(known, F.try_divide(gb.cast("double"), floor.cast("double")))
    # Compare exactly in decimals: gb / floor < 0.7  <=>  gb * 10 < floor * 7.
    declining = flag(known & (gb * 10 < floor * 7))
    return [ratio.alias("usage_ratio"), declining.alias("declining")]


def engagement_decline(spine: DataFrame) -> DataFrame:
    """Data use against the customer's first row, flagged when under 70%."""
    p = ensure_positioned(spine)
    return p.select("customer_id", "month_key", *_engagement_columns())


def retention_shield(spine: DataFrame) -> DataFrame:
    """1 when either of the customer's two previous rows accepted a retention offer."""
    p = ensure_positioned(spine)
    return p.select("customer_id", "month_key", F.col("_shielded").alias("shielded"))


def hazard_columns(price_sensitivity: Column) -> list[Column]:
    """``hazard`` and ``hazard_after_offer`` from the risk features, in double arithmetic."""

    def term(x: Column) -> Column:
        return F.coalesce(x, F.lit(0.0))

    cef = F.col("contract_ending_flag").cast("double")
    tickets = clip(F.col("tickets_recent"), 0.0, 4.0)
    late = clip(F.col("late_recent"), 0.0, 3.0)
    fee = F.col("monthly_fee_php").cast("double")
    tenure = clip(F.col("tenure_months").cast("double"), 0.0, 36.0)
    raw = (
        F.lit(BASE_HAZARD)
        + term(F.lit(W_CONTRACT_ENDING) * cef)
        + term(F.lit(W_TICKETS) * tickets)
        + term(F.lit(W_DECLINING) * F.col("declining").cast("double"))
        + term(F.lit(W_LATE) * late)
        + term(F.lit(W_PRICE) * price_sensitivity * (fee / F.lit(TOP_FEE)))
        - term(F.lit(W_TENURE) * tenure / F.lit(12.0))
    )
    shielded = F.when(F.col("_shielded") == 1, raw * F.lit(SHIELD_FACTOR)).otherwise(raw)
    hazard = F.least(F.greatest(shielded, F.lit(HAZARD_MIN)), F.lit(HAZARD_MAX))
    after = F.when(F.col("retention_accepted") > 0, hazard * F.lit(SHIELD_FACTOR)).otherwise(hazard)
    return [hazard.alias("hazard"), after.alias("hazard_after_offer")]


def risk_features(spine: DataFrame, price_sensitivity: DataFrame | None = None) -> DataFrame:
    """Positioned spine rows with decayed signals, engagement, shield, price sensitivity and hazard.

    ``price_sensitivity`` is an optional (customer_id, price_sensitivity)
    table; subscribers without one get the default of 2/7.
    """
    d = with_decayed_signals(spine)
    d = d.select("*", *_engagement_columns())
    if price_sensitivity is not None:
        ps = price_sensitivity.select("customer_id", F.col("price_sensitivity").cast("double").alias("_ps"))
        d = skew_safe_left_join(d, ps, "customer_id")
        ps_col = F.coalesce(F.col("_ps"), F.lit(DEFAULT_PRICE_SENSITIVITY))
    else:
        ps_col = F.lit(DEFAULT_PRICE_SENSITIVITY)
    d = d.withColumn("price_sensitivity", ps_col)
    return d.select("*", *hazard_columns(F.col("price_sensitivity")))


def churn_hazard(spine: DataFrame, price_sensitivity: DataFrame | None = None) -> DataFrame:
    """Rule-based monthly churn probability per spine row, before and after a same-month accepted offer."""
    return risk_features(spine, price_sensitivity).select("customer_id", "month_key", "hazard", "hazard_after_offer")


HASH_SPACE = 2**40
HASH_RANGES = 4096


def _hash_order_prefix(groups: DataFrame, weight: str) -> DataFrame:
    """Adds ``_cum``: the running sum of ``weight`` over groups in key-hash order, own group included.

    Groups are cut into fixed hash ranges; a running sum inside each range
    plus the totals of the earlier ranges (at most ``HASH_RANGES`` rows,
    broadcast) gives the prefix without ordering all groups in one task.
    """
    g = groups.withColumn("_range", long_div(F.col("_u"), F.lit(HASH_SPACE // HASH_RANGES)))
    totals = g.groupBy("_range").agg(F.sum(weight).alias("_rt"))
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_rt").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
    )
    within = Window.partitionBy("_range").orderBy("_u", "_key").rowsBetween(Window.unboundedPreceding, 0)
    return g.join(F.broadcast(offsets), "_range").withColumn("_cum", F.col("_off") + F.sum(weight).over(within))


def retention_targets(scored: DataFrame, threshold: float = 0.07, share: float = 0.40) -> DataFrame:
    """A repeatable ``share`` of the rows with hazard above ``threshold``, named with their campaign.

    Rows are chosen by (customer_id, month_key) only, never by hazard or row
    order, so reruns and any partitioning choose the same rows, and all rows
    of a customer-month are chosen together. Customer-months are taken in
    the order of a hash of their key until the chosen rows reach the share;
    single-row customer-months later in that order then fill the remainder,
    so a fleet account's large customer-months cannot push the count far
    from the share.
    """
    # The choice reads them several times, so the hazards are computed once.
    eligible = materialize(scored.where(F.col("hazard") > threshold).select("customer_id", "month_key", "hazard")).withColumn(
        "_key", F.concat_ws("|", group_key("customer_id"), group_key("month_key"))
    )
    groups = eligible.groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_u", F.pmod(F.xxhash64("_key"), F.lit(HASH_SPACE))
    )
    total = groups.agg(F.sum("_n")).first()[0] or 0
    target = int(math.floor(share * total + 0.5))
    first = _hash_order_prefix(groups, "_n").withColumn("_first", F.col("_cum") <= target)
    taken = first.where("_first").agg(F.max("_cum")).first()[0] or 0
    singles = _hash_order_prefix(first.where(~F.col("_first") & (F.col("_n") == 1)).drop("_range", "_off", "_cum"), "_n")
    fill = singles.where(F.col("_cum") <= target - taken).select("_key")
    chosen = first.where("_first").select("_key").unionByName(fill)
    return eligible.join(chosen, "_key", "left_semi").select(
        "customer_id",
        "month_key",
        "hazard",
        F.concat(F.lit("RETAIN-"), F.date_format("month_key", "yyyyMM")).alias("campaign_name"),
    )


# Reasons compared by churn_reason_attribution, in tie-breaking order.
ATTRIBUTED_REASONS = [
    "contract_expired",
    "poor_service_experience",
    "reduced_engagement",
    "price_dissatisfaction",
]


def churn_reason_attribution(
    features: DataFrame, streaks: DataFrame, limit: int = 2
) -> DataFrame:
    """Reason and type of each churn row, from the unpaid streak and the largest risk driver.

    ``features`` are :func:`risk_features` rows; ``streaks`` are
    :func:`unpaid_streak` rows. A streak of ``limit`` or more in the churn
    month gives non_payment; otherwise the largest driver wins (earliest on
    ties), or competitor_switch when it is under 0.012.
    """
    churners = features.where(F.col("churned_this_month") == 1)
    s = streaks.groupBy("customer_id", F.col("billing_month").alias("month_key")).agg(
        F.max("unpaid_streak").alias("_streak")
    )
    j = churners.join(s, ["customer_id", "month_key"], "left")

    def z(x: Column) -> Column:
        return F.coalesce(x, F.lit(0.0))

    drivers = [
        z(F.lit(W_CONTRACT_ENDING) * F.col("contract_ending_flag").cast("double")),
        z(F.lit(W_TICKETS) * clip(F.col("tickets_recent"), 0.0, 4.0)),
        z(F.lit(W_DECLINING) * F.col("declining").cast("double")),
        z(F.lit(W_PRICE) * F.col("price_sensitivity") * (F.col("monthly_fee_php").cast("double") / F.lit(TOP_FEE))),
    ]
    top = F.greatest(*drivers)
    pick = None
    for reason, d in zip(ATTRIBUTED_REASONS, drivers):
        pick = F.when(d == top, reason) if pick is None else pick.when(d == top, reason)
    voluntary = F.when(top < MIN_DRIVER, "competitor_switch").otherwise(pick)
    reason = F.when(F.coalesce(F.col("_streak"), F.lit(0)) >= limit, "non_payment").otherwise(voluntary)
    return j.select(
        "customer_id",
        "month_key",
        reason.alias("attributed_reason"),
        F.when(reason == "non_payment", "involuntary").otherwise("voluntary").alias("attributed_type"),
        "churn_reason",
    )


def base_summary(raw: dict[str, DataFrame]) -> DataFrame:
    """One row: row counts of six feeds and overall churn as events per subscriber."""
    names = [
        ("customers", "customers"),
        ("invoices", "billing"),
        ("usage_rows", "network_usage"),
        ("tickets", "support_tickets"),
        ("retention_actions", "retention_actions"),
        ("churn_events", "churn_events"),
    ]
    # One aggregate over a union of literal tags: each feed is scanned once for
    # its row count, with no columns read and no join between the counts.
    tagged = None
    for alias, table in names:
        t = raw[table].select(F.lit(alias).alias("_t"))
        tagged = t if tagged is None else tagged.unionByName(t)
    counts = tagged.agg(*[F.count_if(F.col("_t") == alias).alias(alias) for alias, _ in names])
    return counts.select(
        *[alias for alias, _ in names],
        F.try_divide(F.col("churn_events").cast("double"), F.col("customers").cast("double")).alias(
            "overall_churn_rate"
        ),
    )


# Named hazard terms, in formula order, for per-row attributions.
HAZARD_TERMS = [
    "contract_ending_flag",
    "tickets_recent",
    "declining",
    "late_recent",
    "price_sensitivity",
    "tenure_months",
]


def hazard_attributions(features: DataFrame) -> DataFrame:
    """Per spine row, each rule term's additive contribution to the unclipped hazard.

    Long format: (customer_id, month_key, feature, attribution); the
    contributions plus the base rate give the raw hazard before the shield
    and the clip.
    """
    fee = F.col("monthly_fee_php").cast("double")
    terms = {
        "contract_ending_flag": F.lit(W_CONTRACT_ENDING) * F.col("contract_ending_flag").cast("double"),
        "tickets_recent": F.lit(W_TICKETS) * clip(F.col("tickets_recent"), 0.0, 4.0),
        "declining": F.lit(W_DECLINING) * F.col("declining").cast("double"),
        "late_recent": F.lit(W_LATE) * clip(F.col("late_recent"), 0.0, 3.0),
        "price_sensitivity": F.lit(W_PRICE) * F.col("price_sensitivity") * (fee / F.lit(TOP_FEE)),
        "tenure_months": -(F.lit(W_TENURE) * clip(F.col("tenure_months").cast("double"), 0.0, 36.0) / F.lit(12.0)),
    }
    wide = features.select(
        "customer_id", "month_key", *[F.coalesce(terms[t], F.lit(0.0)).alias(t) for t in HAZARD_TERMS]
    )
    return wide.unpivot(["customer_id", "month_key"], HAZARD_TERMS, "feature", "attribution")
