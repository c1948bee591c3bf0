"""KPI marts over the customer-month spine.

Monthly aggregates partially aggregate on every executor before the small
final shuffle (one group per month or per month and region). Ratios are
rounded half up from the exact quotient in integer arithmetic, so every
engine that sums exactly produces the same value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.functions.columns import exact_mean, month_start, rounded_ratio


def gross_adds(customers: DataFrame) -> DataFrame:
    """Signups per calendar month over the whole subscriber table; NULL signups form one row."""
    return customers.groupBy(month_start("signup_date").alias("month_key")).agg(
        F.count(F.lit(1)).alias("gross_adds")
    )


def _monthly_sums(spine: DataFrame, *keys: str) -> DataFrame:
    churned = F.col("churned_this_month") == 1
    return spine.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("churned_this_month").cast("long").alias("churned_customers"),
        F.sum("total_amount_php").cast("decimal(20,2)").alias("billed_revenue_php"),
        F.sum(F.when(churned, F.col("monthly_fee_php"))).cast("decimal(20,2)").alias("revenue_lost_to_churn_php"),
        F.sum("tickets_opened").cast("long").alias("tickets_opened"),
        F.sum("retention_actions").cast("long").alias("retention_actions"),
        F.sum("retention_accepted").cast("long").alias("retention_accepted"),
        exact_mean("data_used_gb").alias("avg_data_used_gb"),
    )


def kpi_executive_monthly(spine: DataFrame, customers: DataFrame) -> DataFrame:
    """Company KPIs per spine month, ordered by month.

    Active base, gross adds, churned, churn rate, billed revenue, ARPU,
    revenue lost to churn (current plan fee of churners) and its annualized
    value, tickets per 100 customers, retention touches and acceptance rate,
    and mean data use.
    """
    m = _monthly_sums(spine, "month_key")
    adds = gross_adds(customers).where(F.col("month_key").isNotNull())
    j = m.join(adds, "month_key", "left")
    active = F.col("active_customers")
    return j.select(
        "month_key",
        "active_customers",
        F.coalesce("gross_adds", F.lit(0)).cast("long").alias("gross_adds"),
        "churned_customers",
        rounded_ratio("churned_customers", active, 4).alias("churn_rate"),
        "billed_revenue_php",
        rounded_ratio("billed_revenue_php", active, 2, num_scale=2).alias("arpu_php"),
        "revenue_lost_to_churn_php",
        (F.col("revenue_lost_to_churn_php") * 12).cast("decimal(22,2)").alias("annualized_revenue_at_risk_php"),
        rounded_ratio(F.col("tickets_opened") * 100, active, 2).alias("tickets_per_100_customers"),
        "retention_actions",
        rounded_ratio("retention_accepted", "retention_actions", 4).alias("retention_acceptance_rate"),
        "avg_data_used_gb",
    ).orderBy("month_key")


def kpi_regional_monthly(spine: DataFrame) -> DataFrame:
    """Regional KPIs per (month, region) present in the spine; NULL region is its own group."""
    m = _monthly_sums(spine, "month_key", "region")
    active = F.col("active_customers")
    return m.select(
        "month_key",
        "region",
        "active_customers",
        "churned_customers",
        rounded_ratio("churned_customers", active, 4).alias("churn_rate"),
        "billed_revenue_php",
        rounded_ratio("billed_revenue_php", active, 2, num_scale=2).alias("arpu_php"),
        "tickets_opened",
    ).orderBy("month_key", "region")


def scored_revenue(prob: str = "hazard") -> F.Column:
    """Per-row ``prob * fee * 12`` rounded half up to centavos, as an exact decimal."""
    product = F.col(prob).cast("double") * F.col("monthly_fee_php").cast("double") * 12.0
    return F.round(product.cast("decimal(30,10)"), 2).cast("decimal(20,2)")


def scored_revenue_at_risk(scored: DataFrame, prob: str = "hazard") -> DataFrame:
    """Per spine month: sum over rows of probability x monthly fee x 12, each product in centavos."""
    return scored.groupBy("month_key").agg(
        F.coalesce(F.sum(scored_revenue(prob)), F.lit(0)).cast("decimal(20,2)").alias("scored_revenue_at_risk_php")
    )


def revenue_at_risk_by_region(scored: DataFrame, prob: str = "hazard") -> DataFrame:
    """Realized and model-scored revenue at risk per (month, region) of the spine."""
    churned = F.col("churned_this_month") == 1
    agg = scored.groupBy("month_key", "region").agg(
        F.coalesce(F.sum(F.when(churned, F.col("monthly_fee_php"))), F.lit(0))
        .cast("decimal(20,2)")
        .alias("revenue_lost_to_churn_php"),
        F.coalesce(F.sum(scored_revenue(prob)), F.lit(0)).cast("decimal(20,2)").alias("scored_revenue_at_risk_php"),
    )
    return agg.select(
        "month_key",
        "region",
        "revenue_lost_to_churn_php",
        (F.col("revenue_lost_to_churn_php") * 12).cast("decimal(22,2)").alias("annualized_revenue_at_risk_php"),
        "scored_revenue_at_risk_php",
    )


def kpi_plan_monthly(spine: DataFrame) -> DataFrame:
    """Per (month, current plan) of the spine: active base, churners, churn rate, billed revenue, ARPU and lost fees.

    A NULL plan (unknown subscriber) is its own group. Ratios are rounded half up from the exact quotient.
    """
    churned = F.col("churned_this_month") == 1
    m = spine.groupBy("month_key", "plan_id").agg(
        F.count(F.lit(1)).alias("active_customers"),
        F.sum("churned_this_month").cast("long").alias("churned_customers"),
        F.sum("total_amount_php").cast("decimal(20,2)").alias("billed_revenue_php"),
        F.sum(F.when(churned, F.col("monthly_fee_php"))).cast("decimal(20,2)").alias("revenue_lost_to_churn_php"),
    )
    active = F.col("active_customers")
    return m.select(
        "month_key",
        "plan_id",
        "active_customers",
        "churned_customers",
        rounded_ratio("churned_customers", active, 4).alias("churn_rate"),
        "billed_revenue_php",
        rounded_ratio("billed_revenue_php", active, 2, num_scale=2).alias("arpu_php"),
        "revenue_lost_to_churn_php",
    )


def support_resolution_monthly(tickets: DataFrame) -> DataFrame:
    """Per (opened month, category, priority as given): tickets, still-open tickets, mean resolution days and CSAT.

    Means are exact over non-NULL values (negative resolution times included as recorded).
    """
    return tickets.groupBy("opened_month", "category", "priority").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count_if(F.col("resolved_date").isNull()).alias("open_tickets"),
        exact_mean("resolution_days").alias("avg_resolution_days"),
        exact_mean("csat_score").alias("avg_csat"),
    )
