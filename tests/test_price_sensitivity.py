"""Scores of the pricing team decide whether churn is put down to price."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from churnwise.operators import rules, spine
from churnwise.session import materialize
from churnwise.tables import load_silver


def test_price_is_a_reason_only_for_subscribers_who_are_known_to_mind_it(spark, data_root):
    silver = load_silver(spark, os.path.join(data_root, "sf0.001"))
    rows = materialize(spine.positioned_spine(silver))
    streaks = rules.unpaid_streak(silver["billing"])

    def reasons(scores):
        found = rules.churn_reason_attribution(rules.risk_features(rows, scores), streaks)
        return {(r["customer_id"], r["month_key"], r["attributed_reason"]) for r in found.collect()}

    everyone = silver["customers"].select("customer_id", F.lit(1).cast("decimal(5,4)").alias("price_sensitivity"))
    unscored = everyone.withColumn("price_sensitivity", F.lit(None).cast("decimal(5,4)"))
    default = reasons(None)
    assert reasons(unscored) == default and reasons(everyone.limit(0)) == default
    assert all(reason != "price_dissatisfaction" for *_, reason in default)
    assert any(reason == "price_dissatisfaction" for *_, reason in reasons(everyone))
