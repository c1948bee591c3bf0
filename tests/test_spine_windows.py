"""Spine window columns and risk rules equal sequential computations over the same row order."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnwise.functions.sequence import POS
from churnwise.operators import rules, spine
from churnwise.tables import load_silver


def _by_customer(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[r["_gk"]].append(r)
    for g in groups.values():
        g.sort(key=lambda r: r[POS])
    return groups


def _close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return abs(float(a) - float(b)) <= rel * max(1.0, abs(float(b)))


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_spine_windows_and_risk_match_loops(spark, request, which):
    silver = load_silver(spark, request.getfixturevalue(which))
    features = rules.risk_features(spine.positioned_spine(silver))
    rows = features.collect()
    assert len(rows) == spine.customer_month_base(silver).count()
    for g in _by_customer(rows).values():
        months = [(r["month_key"] is None, r["month_key"]) for r in g]
        assert [m for m in months if m[0]] == months[len(months) - sum(m[0] for m in months):]
        late = tickets = 0.0
        for i, r in enumerate(g):
            prev = [g[j]["data_used_gb"] for j in range(max(0, i - 3), i) if g[j]["data_used_gb"] is not None]
            avg = float(sum(prev)) / len(prev) if prev else None
            assert _close(r["data_used_gb_prev3_avg"], avg)
            pct = (float(r["data_used_gb"]) - avg) / avg if avg and avg > 0 and r["data_used_gb"] is not None else None
            assert _close(r["data_usage_change_pct"], pct)
            frame = g[max(0, i - 2): i + 1]
            assert r["tickets_last3"] == sum(x["tickets_opened"] for x in frame)
            pays = [x["is_payment_issue"] for x in frame if x["is_payment_issue"] is not None]
            assert r["payment_issues_last3"] == (sum(pays) if pays else None)
            nxt = g[i + 1]["churned_this_month"] if i + 1 < len(g) else None
            assert r["churned_next_month"] == nxt
            shield = any((g[j]["retention_accepted"] or 0) > 0 for j in range(max(0, i - 2), i))
            assert r["_shielded"] == int(shield)
            late = 0.6 * late + (r["is_payment_issue"] or 0)
            tickets = 0.5 * tickets + (r["tickets_opened"] or 0)
            assert _close(r["late_recent"], late) and _close(r["tickets_recent"], tickets)
            base = g[0]["data_used_gb"]
            gb = r["data_used_gb"]
            if gb is None or base is None:
                assert r["usage_ratio"] is None and r["declining"] == 0
            else:
                ratio = float(gb) / max(float(base), 0.1)
                assert _close(r["usage_ratio"], ratio)
                assert r["declining"] == int(gb * 10 < max(base, type(base)("0.10")) * 7)
            h = 0.010
            h += 0.045 * r["contract_ending_flag"]
            h += 0.016 * min(max(tickets, 0.0), 4.0)
            h += 0.040 * r["declining"]
            h += 0.022 * min(max(late, 0.0), 3.0)
            h += 0.030 * (2 / 7) * (float(r["monthly_fee_php"]) / 2499.0) if r["monthly_fee_php"] is not None else 0.0
            h -= 0.004 * min(max(r["tenure_months"], 0), 36) / 12.0 if r["tenure_months"] is not None else 0.0
            if shield:
                h *= 0.45
            h = min(max(h, 0.002), 0.45)
            assert _close(r["hazard"], h)
            assert _close(r["hazard_after_offer"], h * 0.45 if r["retention_accepted"] > 0 else h)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_unpaid_streak_matches_loop_where_order_is_fixed(spark, request, which):
    silver = load_silver(spark, request.getfixturevalue(which))
    got = rules.unpaid_streak(silver["billing"]).collect()
    billing = silver["billing"].where("customer_id is not null").collect()
    assert len(got) == len(billing)
    by_cust = defaultdict(list)
    for r in billing:
        by_cust[r["customer_id"]].append(r)
    tie_free = {
        c for c, rs in by_cust.items() if len({r["billing_month"] for r in rs}) == len(rs)
    }
    expected = {}
    for c in tie_free:
        rs = sorted(by_cust[c], key=lambda r: (r["billing_month"] is None, r["billing_month"]))
        streak = 0
        for r in rs:
            streak = streak + 1 if r["payment_status"] == "unpaid" else 0
            expected[r["invoice_id"]] = streak
    checked = 0
    for r in got:
        if r["customer_id"] in tie_free:
            assert r["unpaid_streak"] == expected[r["invoice_id"]], r
            checked += 1
    assert checked > 0
    # Customers with ties: each streak is bounded by that customer's unpaid rows.
    for r in got:
        n_unpaid = sum(x["payment_status"] == "unpaid" for x in by_cust[r["customer_id"]])
        assert 0 <= r["unpaid_streak"] <= n_unpaid


def test_most_customers_are_windowed_where_the_last_join_left_them(spark, sf001):
    usual, _ = spine._base_parts(load_silver(spark, sf001))
    assert usual.count() > 0

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    joined = usual.hint("merge").repartition("customer_id")
    features = rules.with_decayed_signals(spine._with_own_windows(joined).withColumn(spine.LARGE, F.lit(False)))
    own = features.where(~F.col(spine.LARGE)).select("customer_id", "late_recent", "churned_next_month")
    plan = own._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan and "hashpartitioning(_gk" not in plan
    assert shuffles(own) == shuffles(joined.select("customer_id"))
