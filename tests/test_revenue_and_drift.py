"""Revenue reports and feature drift against plain loops on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from churnwise import jobs
from churnwise.operators import drift, revenue
from churnwise.operators.rules import active_months

MONTHS = [dt.date(2025, m, 1) for m in (1, 2, 3, 5, 6, 8)]  # April and July have no invoices


def later(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


@pytest.fixture(scope="module")
def invoices():
    rng = random.Random(2)
    rows = []
    for i in range(400):
        month = rng.choice(MONTHS).replace(day=rng.choice([1, 1, 15]))
        paid = rng.choice([None, month.replace(day=20), later(month, 1), later(month, 2).replace(day=9), later(month, 5), dt.date(2024, 12, 3)])
        amount = rng.choice([None, Decimal(rng.randint(0, 90_000)) / 100])
        rows.append((f"I{i}", rng.choice([None, *"abcdefgh"]), month if i % 40 else None, amount, paid))
    return rows + rows[:30]


def billing(spark, rows):
    return spark.createDataFrame(rows, "invoice_id string, customer_id string, billing_month date, total_amount_php decimal(10,2), paid_date date")


def test_revenue_bridge_equals_a_loop_over_months(spark, invoices):
    revenue_of = defaultdict(lambda: defaultdict(Decimal))
    for _, customer, month, amount, _ in set(invoices):
        if customer and month:
            revenue_of[month.replace(day=1)][customer] += amount or 0
    want, before, seen = [], {}, set()
    for month, now in sorted(revenue_of.items()):
        both = [now[c] - before[c] for c in now.keys() & before.keys()]
        parts = [
            sum(before.values()), sum(now[c] for c in now.keys() - seen), sum(now[c] for c in (now.keys() & seen) - before.keys()),
            sum(d for d in both if d > 0), -sum(d for d in both if d < 0), sum(before[c] for c in before.keys() - now.keys()), sum(now.values()),
        ]
        assert parts[-1] == parts[0] + parts[1] + parts[2] + parts[3] - parts[4] - parts[5]
        want.append((month, *map(Decimal, parts)))
        before, seen = dict(now), seen | now.keys()
    got = revenue.revenue_bridge_monthly(billing(spark, invoices))
    assert sorted(map(tuple, got.collect())) == want and {t for _, t in got.dtypes[1:]} == {"decimal(20,2)"}
    assert revenue.revenue_bridge_monthly(billing(spark, [])).count() == 0


def test_receivables_equal_a_count_per_month_end(spark, invoices):
    rows, want = {r for r in invoices if r[2]}, defaultdict(lambda: [0, Decimal(0)])
    for end in MONTHS:
        for _, _, month, amount, paid in rows:
            age = (end.year - month.year) * 12 + end.month - month.month
            if age >= 0 and (paid is None or paid >= later(end, 1)):
                want[end, str(age) if age < 3 else "3+"][0] += 1
                want[end, str(age) if age < 3 else "3+"][1] += amount or 0
    got = {(r["month_key"], r["age_bucket"]): [r["open_invoices"], r["open_php"]] for r in revenue.receivables_aging(billing(spark, invoices)).collect()}
    assert got == dict(want)
    assert revenue.receivables_aging(billing(spark, [])).count() == 0


def test_lifetime_value_equals_a_loop_over_tenures(spark):
    rng = random.Random(4)
    signup = [rng.choice([dt.date(2019, 3, 7), dt.date(2023, 12, 31), dt.date(2024, rng.randint(1, 12), 5), None]) for _ in range(60)]
    people = [(f"C{i}", rng.choice(["P1", "P2", "P9", None]), day) for i, day in enumerate(signup)]
    churned = [(f"C{rng.randint(0, 70)}", dt.date(2024, rng.randint(1, 12), rng.choice([1, 9]))) for _ in range(30)] + [("C1", None), (None, MONTHS[0])]
    customers = spark.createDataFrame(people, "customer_id string, plan_id string, signup_date date")
    churn = spark.createDataFrame(churned, "customer_id string, churn_month date")
    fees = {"P1": Decimal("100.50"), "P2": Decimal("20.00")}
    plans = spark.createDataFrame(list(fees.items()), "plan_id string, monthly_fee_php decimal(10,2)")
    first = {}
    for customer, month in churned:
        if customer and month:
            first[customer] = min(first.get(customer, dt.date.max), month.replace(day=1))
    risk = defaultdict(lambda: [0, 0])
    plan_of = {customer: plan for customer, plan, _ in people}
    for customer, month, tenure in active_months(customers, churn).collect():
        risk[plan_of[customer], tenure][0] += 1
        risk[plan_of[customer], tenure][1] += first.get(customer) == month
    want = []
    for plan, fee in fees.items():
        survival = total = 1.0
        total = 0.0
        for tenure in range(max(t for p, t in risk if p == plan) + 1):
            total += survival
            if (plan, tenure) in risk:
                at_risk, left = risk[plan, tenure]
                survival *= 1 - left / at_risk
                want.append((plan, tenure, at_risk, left, pytest.approx(survival, abs=1e-12), pytest.approx(float(fee) * total)))
    assert sorted(map(tuple, revenue.plan_lifetime_value(customers, plans, churn).collect())) == sorted(want, key=lambda r: r[:2])


def test_lifetime_value_broadcasts_no_subscribers(spark, sf001):
    plan = jobs.plan_lifetime_value(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 1  # with the plan catalog


def test_drift_equals_the_largest_gap_between_shares(spark):
    rng = random.Random(6)
    rows = []
    for _ in range(3000):
        month = rng.choice([dt.date(2025, 3, 1), dt.date(2025, 5, 15), dt.date(2025, 6, 1), dt.date(2025, 7, 20), None])
        shift = 5 if month and month.month == 7 else 0
        values = (rng.choice([None, Decimal(rng.randint(0, 5000) + 400 * shift) / 100]), rng.randint(0, 3) + shift, None if month and month.month == 6 else 1.5)
        rows.append((month, *values, "text", 1))
    table = spark.createDataFrame(rows, "month_key date, gb decimal(10,2), tickets int, csat double, region string, churned_this_month int")
    got = {(r["month_key"], r["feature"]): tuple(r)[2:] for r in drift.feature_drift_monthly(table).collect()}
    want = {}
    for month in (6, 7):
        for column, feature in enumerate(["gb", "tickets", "csat"], 1):
            base = [r[column] for r in rows if r[0] and r[0].month <= 5]
            now = [r[column] for r in rows if r[0] and r[0].month == month]
            b, n = ([v for v in side if v is not None] for side in (base, now))
            gap = max((abs(sum(x <= v for x in b) / len(b) - sum(x <= v for x in n) / len(n)) for v in {*b, *n}), default=None) if b and n else None
            nulls = [side.count(None) / len(side) for side in (now, base)]
            want[dt.date(2025, month, 1), feature] = (len(now), gap if gap is None else pytest.approx(gap, abs=1e-12), *map(pytest.approx, nulls))
    assert got == want
    assert drift.feature_drift_monthly(table.limit(0)).count() == 0
    only_later = drift.feature_drift_monthly(table.where("month_key > '2025-06-15'")).collect()
    assert len(only_later) == 3 and all(r["drift"] is None and r["baseline_null_share"] is None for r in only_later)
