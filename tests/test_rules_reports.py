"""Rule-based reports checked against direct Python computations over the same inputs."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from churnwise import jobs
from churnwise.operators import kpis, rules, spine
from churnwise.sources.schemas import FEEDS, MAX_TEXT_LENGTH, feed_key
from churnwise.tables import load_raw, load_silver
from tests.helpers import assert_same_rows, spark_rows


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_feed_contract_quarantine_equals_row_by_row_rules(spark, request, which):
    feed_dir = request.getfixturevalue(which)
    raw = load_raw(spark, feed_dir)
    want = []
    for t in FEEDS:
        rows = raw[t].collect()
        key = feed_key(t)
        counts = Counter(r[key] for r in rows if r[key] is not None)
        for r in rows:
            k = r[key]
            if k is None:
                want.append((t, None, "null_key", key, None))
            elif counts[k] > 1:
                want.append((t, k, "repeated_key", key, k))
            for c in raw[t].columns:
                v = r[c]
                if c in MAX_TEXT_LENGTH and v is not None and len(v) > MAX_TEXT_LENGTH[c]:
                    want.append((t, k, "too_long", c, v))
    got = jobs.validate_feed_contract(spark, feed_dir)
    assert_same_rows(spark_rows(got), want, "quarantine")


def test_scored_revenue_sums_rounded_products(spark, sf001):
    features = rules.risk_features(spine.positioned_spine(load_silver(spark, sf001)))
    rows = features.select("month_key", "region", "hazard", "monthly_fee_php", "churned_this_month").collect()
    want = defaultdict(lambda: Decimal("0.00"))
    want_region = defaultdict(lambda: [Decimal("0.00"), Decimal("0.00")])
    for r in rows:
        if r["monthly_fee_php"] is None:
            continue
        cents = Decimal(repr(r["hazard"] * float(r["monthly_fee_php"]) * 12.0)).quantize(Decimal("0.01"), "ROUND_HALF_UP")
        want[r["month_key"]] += cents
        want_region[(r["month_key"], r["region"])][1] += cents
        if r["churned_this_month"] == 1:
            want_region[(r["month_key"], r["region"])][0] += r["monthly_fee_php"]
    got = {r["month_key"]: r["scored_revenue_at_risk_php"] for r in kpis.scored_revenue_at_risk(features).collect()}
    assert got == dict(want)
    for r in kpis.revenue_at_risk_by_region(features).collect():
        lost, scored = want_region[(r["month_key"], r["region"])]
        assert r["revenue_lost_to_churn_php"] == lost and r["scored_revenue_at_risk_php"] == scored
        assert r["annualized_revenue_at_risk_php"] == lost * 12


def test_churn_models_meet_holdout_requirement(spark, data_root):
    report = {r["model_name"]: r for r in jobs.churn_model_train(spark, f"{data_root}/sf0.1").collect()}
    assert set(report) == {"random_forest", "gradient_boosted_trees"}
    for r in report.values():
        assert r["train_rows"] > 0 and r["test_rows"] > 0
        assert r["test_auc"] >= 0.58


def test_retention_targets_compute_each_hazard_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = spark.range(500).selectExpr("cast(id as string) customer_id", "date'2025-01-01' month_key", "id / 1000 hazard")
    scored = rows.mapInArrow(counted, rows.schema)
    assert rules.retention_targets(scored).count() == round(0.4 * rows.where("hazard > 0.07").count())
    assert seen.value == 500
