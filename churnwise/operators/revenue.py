"""Revenue over time: what changed it, what is still owed, and what a new subscriber is worth.

Each report first reduces the invoices or active months to a bounded number of
rows per subscriber or month, so that no later step grows with one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import month_diff, month_start
from churnwise.operators.rules import active_spans

MONEY = "decimal(20,2)"


def _php(c: Column | str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def revenue_bridge_monthly(billing: DataFrame) -> DataFrame:
    """From last month's billed revenue to this month's: new, returned, growing, shrinking and lost subscribers.

    Exact copies of an invoice count once; invoices without subscriber or month are left out. The month before is the
    previous one with invoices. After adding up, a subscriber has at most one row per month, however many lines it pays for.
    """
    month = month_start("billing_month")
    paid = (
        billing.where(F.col("customer_id").isNotNull() & F.col("billing_month").isNotNull())
        .distinct()
        .groupBy("customer_id", month.alias("month_key"))
        .agg(_php("total_amount_php").alias("now"))
    )
    months = paid.select("month_key").distinct().withColumn("_i", F.row_number().over(Window.orderBy("month_key")))
    own = Window.partitionBy("customer_id").orderBy("_i")
    moves = paid.join(F.broadcast(months), "month_key").select(
        "_i",
        "now",
        F.lag("_i").over(own).alias("_last"),
        F.lag("now").over(own).alias("before"),
        F.coalesce(F.lead("_i").over(own) == F.col("_i") + 1, F.lit(False)).alias("_stays"),
    )
    steady = F.col("_last") == F.col("_i") - 1
    rise = F.col("now") - F.col("before")
    here = {
        "new_php": F.when(F.col("_last").isNull(), F.col("now")),
        "returned_php": F.when(F.col("_last") < F.col("_i") - 1, F.col("now")),
        "expansion_php": F.when(steady & (rise > 0), rise),
        "contraction_php": F.when(steady & (rise < 0), -rise),
        "closing_php": F.col("now"),
    }
    after = {"opening_php": F.col("now"), "lost_php": F.when(~F.col("_stays"), F.col("now"))}
    order = ["opening_php", "new_php", "returned_php", "expansion_php", "contraction_php", "lost_php", "closing_php"]

    def event(index: Column, amounts: dict[str, Column]) -> Column:
        return F.struct(index.alias("_i"), *[amounts.get(c, F.lit(None)).cast(MONEY).alias(c) for c in order])

    events = moves.select(F.inline(F.array(event(F.col("_i"), here), event(F.col("_i") + 1, after))))
    sums = events.groupBy("_i").agg(*[_php(c).alias(c) for c in order])
    return months.join(sums, "_i").select("month_key", *order)


def receivables_aging(billing: DataFrame) -> DataFrame:
    """What was owed at each month's end, by the invoices' age in months: '0', '1', '2' or '3+'.

    An invoice is open from its month until the month it is paid in. Invoices are added up by these two months before
    they are spread over the months between, so the spreading doesn't grow with the number of invoices.
    """
    invoices = billing.where(F.col("billing_month").isNotNull()).distinct()
    spans = invoices.groupBy(month_start("billing_month").alias("_billed"), month_start("paid_date").alias("_paid")).agg(
        F.count("*").alias("_n"), _php("total_amount_php").alias("_php")
    )
    months = spans.select(F.col("_billed").alias("month_key")).distinct()
    last = months.agg(F.max("month_key").alias("_last"))
    ends = F.least(F.coalesce(F.add_months("_paid", -1), F.col("_last")), F.col("_last"))
    open_at = (
        spans.join(F.broadcast(last))
        .where(ends >= F.col("_billed"))
        .select("*", F.explode(F.sequence("_billed", ends, F.expr("INTERVAL 1 MONTH"))).alias("month_key"))
        .join(F.broadcast(months), "month_key")
    )
    age = month_diff("_billed", "month_key")
    return open_at.groupBy("month_key", F.when(age >= 3, "3+").otherwise(age.cast("string")).alias("age_bucket")).agg(
        F.sum("_n").alias("open_invoices"), _php("_php").alias("open_php")
    )


def plan_lifetime_value(customers: DataFrame, plans: DataFrame, churn: DataFrame) -> DataFrame:
    """Per plan and month of tenure: the share of subscribers who stay that long, and what a new one has paid by then.

    A subscriber is at risk in every active month of the reporting period, so those who joined earlier enter at the
    tenure they had when it began. ``survival`` multiplies the shares that stay; the month of churn is still paid.
    """
    # Subscribers are as many as the data has and are never broadcast, however well their files compress. They are
    # counted by plan, signup and active months before the months between are listed.
    on_plan = customers.select("customer_id", "plan_id").join(plans.select("plan_id", "monthly_fee_php"), "plan_id")
    plan = ["plan_id", "monthly_fee_php"]
    alike = (
        active_spans(customers, churn)
        .join(on_plan.hint("merge"), "customer_id")
        .groupBy(*plan, month_start("signup_date").alias("_signup"), "_first", "_last", "_left")
        .agg(F.count("*").alias("_n"))
    )
    months = alike.select("*", F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("month_key"))
    counts = months.groupBy(*plan, month_diff("_signup", "month_key").cast("int").alias("tenure_months")).agg(
        F.sum("_n").alias("at_risk"),
        F.sum(F.when(F.col("month_key") == F.col("_left"), F.col("_n")).otherwise(0)).alias("churned"),
    )
    # A plan has one row per month of tenure from here on.
    order = Window.partitionBy("plan_id").orderBy("tenure_months")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stays = counts.withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(so_far))
    reached = F.coalesce(F.lag("survival").over(order), F.lit(1.0))
    months = F.col("tenure_months") - F.coalesce(F.lag("tenure_months").over(order), F.lit(-1))
    return stays.withColumn("_paid", reached * months).select(
        "plan_id",
        "tenure_months",
        "at_risk",
        "churned",
        "survival",
        (F.col("monthly_fee_php").cast("double") * F.sum("_paid").over(so_far)).alias("expected_revenue_php"),
    )
