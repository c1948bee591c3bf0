"""Dimensions, facts and customer-month rows of feeds small enough to work out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest

from churnwise import jobs
from churnwise.sources.schemas import FEED_DDL

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)

# Made up for the test: subscriber A has two invoices in February, B leaves, and C's plan is not in the catalog.
ROWS = {
    "customers": [
        ("A", 24, "F", "North", "Baler", "P1", "Acme", "mid", "app", True, None, date(2024, 1, 10), JAN, date(2024, 3, 1)),
        ("B", None, "M", "South", None, "P2", "Acme", None, "app", None, True, date(2023, 12, 5), None, None),
        ("C", 45, None, None, "Baler", "P9", None, None, "dealer", True, True, FEB, None, None),
    ],
    "plans": [("P1", "Basic", "prepaid", 100, 10, 60, 5, 2, JAN), ("P2", "Voice", "postpaid", 200, 0, 99999, 5, 0, JAN)],
    "billing": [
        ("i1", "A", FEB, 100, 12, 112, "late", date(2024, 3, 2)),
        ("i2", "A", FEB, 100, 0, 100, "unpaid", None),
        ("i3", "B", FEB, 200, 0, 200, "paid", FEB),
        ("i4", None, JAN, 5, 0, 5, None, None),
    ],
    "network_usage": [("u1", "A", FEB, 5, 1, 2, 3, 0), ("u2", "B", FEB, None, 1, 2, 3, 0), ("u3", None, FEB, 1, 1, 2, 3, 0)],
    "support_tickets": [
        ("t1", "A", date(2024, 2, 10), "app", "network_quality", "high", date(2024, 2, 12), 4),
        ("t2", "A", date(2024, 2, 11), "app", None, "High", None, None),
        ("t3", None, date(2024, 1, 31), "app", None, "low", date(2024, 1, 30), 1),
    ],
    "retention_actions": [
        ("r1", "A", date(2024, 2, 5), "RETAIN", "discount_offer", 50, True),
        ("r2", "A", date(2024, 2, 6), "RETAIN", "discount_offer", 50, None),
    ],
    "churn_events": [("e1", "B", date(2024, 2, 20), FEB, "voluntary", "competitor_switch", "P1", 2)],
}


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("feeds"))
    for name, rows in ROWS.items():
        decimals = [" decimal" in c for c in FEED_DDL[name].replace("(10,2)", "").replace("(8,2)", "").split(", ")]
        typed = [tuple(Decimal(v) if d and v is not None else v for v, d in zip(r, decimals, strict=True)) for r in rows]
        spark.createDataFrame(typed, FEED_DDL[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def values(df, *columns: str) -> set[tuple]:
    rows = df.select(*columns).collect()
    found = {tuple(float(v) if isinstance(v, Decimal) else v for v in r) for r in rows}
    return found


def test_dimensions(spark, feeds):
    assert values(jobs.dim_customer(spark, feeds), "customer_id", "age_band", "plan_name", "monthly_fee_php", "churn_month", "is_churned") == {
        ("A", "18-24", "Basic", 100, None, 0),
        ("B", "60+", "Voice", 200, FEB, 1),
        ("C", "45-59", None, None, None, 0),
    }
    assert values(jobs.dim_plan(spark, feeds), "plan_id", "php_per_gb", "launch_date") == {("P1", 10, JAN), ("P2", None, JAN)}
    assert values(jobs.dim_date(spark, feeds), "*") == {(JAN, 2024, 1, 1, "January"), (FEB, 2024, 2, 1, "February")}
    assert values(jobs.dim_location(spark, feeds), "*") == {("North / Baler", "North", "Baler"), (None, "South", None), (None, None, "Baler")}
    assert values(jobs.dim_device(spark, feeds), "*") == {("Acme / mid", "Acme", "mid"), (None, "Acme", None), (None, None, None)}
    assert values(jobs.dim_channel(spark, feeds), "*") == {("app", "app"), ("dealer", "dealer")}


def test_facts(spark, feeds):
    assert values(jobs.fct_billing_monthly(spark, feeds), "invoice_id", "date_key", "plan_id", "region", "is_payment_issue", "is_unpaid") == {
        ("i1", FEB, "P1", "North", 1, 0),
        ("i2", FEB, "P1", "North", 1, 1),
        ("i3", FEB, "P2", "South", 0, 0),
        ("i4", JAN, None, None, 0, 0),
    }
    assert values(jobs.fct_usage_monthly(spark, feeds), "usage_id", "plan_id", "region", "allowance_utilization") == {
        ("u1", "P1", "North", 0.5),
        ("u2", "P2", "South", None),
        ("u3", None, None, None),
    }
    assert values(jobs.fct_support_tickets(spark, feeds), "ticket_id", "date_key", "region", "resolution_days", "csat_score") == {
        ("t1", FEB, "North", 2, 4),
        ("t2", FEB, "North", None, None),
        ("t3", JAN, None, -1, 1),
    }
    assert values(jobs.fct_retention_actions(spark, feeds), "action_id", "date_key", "region", "accepted") == {
        ("r1", FEB, "North", True),
        ("r2", FEB, "North", None),
    }
    assert values(jobs.fct_churn_events(spark, feeds), "churn_id", "region", "last_plan_id", "lost_monthly_revenue_php") == {
        ("e1", "South", "P1", 100)
    }


def test_customer_months_repeat_with_invoices(spark, feeds):
    columns = "customer_id", "total_amount_php", "tenure_months", "contract_ending_flag", "tickets_opened", "avg_csat", "retention_accepted"
    assert values(jobs.customer_month_base(spark, feeds), *columns, "churned_this_month") == {
        ("A", 112, 1, 1, 2, 4, 1, 0),
        ("A", 100, 1, 1, 2, 4, 1, 0),
        ("B", 200, 2, 0, 0, None, 0, 1),
        (None, None, None, 0, 0, None, 0, 0),
    }


def test_monthly_kpis(spark, feeds):
    (row,) = jobs.kpi_executive_monthly(spark, feeds).collect()
    want = {
        "active_customers": 4,
        "gross_adds": 1,
        "churned_customers": 1,
        "churn_rate": 0.25,
        "billed_revenue_php": 412,
        "arpu_php": 103,
        "revenue_lost_to_churn_php": 200,
        "tickets_per_100_customers": 100,
        "retention_actions": 4,
        "retention_acceptance_rate": 0.5,
    }
    assert {k: float(row[k]) for k in want} == want
    assert row["avg_data_used_gb"] == pytest.approx(11 / 3)
    assert values(jobs.kpi_regional_monthly(spark, feeds), "region", "active_customers", "billed_revenue_php", "tickets_opened") == {
        ("North", 2, 212, 4),
        ("South", 1, 200, 0),
        (None, 1, None, 0),
    }
