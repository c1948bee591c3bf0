"""Reports without SQL statements, checked against brute-force computations and round trips."""

from __future__ import annotations

import math
import random
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnwise import jobs
from churnwise.operators import approx, rules
from churnwise.plans import warehouse
from churnwise.sources.feeds import FeedError, read_feed
from churnwise.sources.schemas import FEEDS
from churnwise.sources.store import TableStore
from churnwise.tables import load_silver


def _brute_metrics(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap = 0.0
    for p in pos:
        tp = sum(1 for s, y in zip(scores, labels) if s >= p and y == 1)
        k = sum(1 for s in scores if s >= p)
        ap += tp / k
    ap /= len(pos)
    eps = 1e-15
    ll = sum(-math.log(min(max(s, eps), 1 - eps)) if y else -math.log(1 - min(max(s, eps), 1 - eps))
             for s, y in zip(scores, labels)) / len(scores)
    brier = sum((s - y) ** 2 for s, y in zip(scores, labels)) / len(scores)
    return auc, ap, ll, brier


def test_approx_aggregates_within_their_bounds(spark, sf001):
    s = load_silver(spark, sf001)
    quant = approx.approx_usage_quantiles(s["network_usage"], s["customers"]).collect()
    rows = s["network_usage"].join(s["customers"].select("customer_id", "plan_id"), "customer_id", "left")
    pdf = rows.where("data_used_gb is not null").select("usage_month", "plan_id", "data_used_gb").toPandas()
    groups = {k: sorted(float(x) for x in g["data_used_gb"]) for k, g in pdf.groupby(["usage_month", "plan_id"], dropna=False)}
    norm = {(pd.Timestamp(k[0]).date(), None if pd.isna(k[1]) else k[1]): v for k, v in groups.items()}
    assert len(quant) == len(norm)
    for r in quant:
        values = norm[(r["month_key"], r["plan_id"])]
        n = len(values)
        assert r["n"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
    est = approx.approx_distinct_subscribers(s["network_usage"], s["customers"]).collect()
    exact = (
        s["network_usage"].where("customer_id is not null")
        .join(s["customers"].select("customer_id", "region"), "customer_id", "left")
        .groupBy("usage_month", "region").agg(F.countDistinct("customer_id").alias("n")).collect()
    )
    truth = {(r["usage_month"], r["region"]): r["n"] for r in exact}
    assert len(est) == len(truth)
    for r in est:
        t = truth[(r["month_key"], r["region"])]
        assert abs(r["subscribers"] - t) <= max(0.05 * t, 1 if t < 20 else 0)


def test_missing_feed_fails_by_name(spark):
    empty = tempfile.mkdtemp(prefix="no-feeds-")
    with pytest.raises(FeedError) as err:
        read_feed(spark, empty, "billing")
    assert "billing" in str(err.value)


def test_store_publishes_all_or_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="store-test-")
    store = TableStore(spark, root)
    assert store.current_version() is None
    first = warehouse.land_bronze(spark, odd_dir, root).collect()
    counts = {r["table_name"]: r["row_count"] for r in first}
    assert counts == {t: spark.read.parquet(f"{odd_dir}/{t}.parquet").count() for t in FEEDS}
    v1 = store.current_version()
    # A run stopped before its commit leaves the published version current.
    spark.range(3).write.parquet(f"{root}/versions/unfinished/customers")
    assert store.current_version() == v1
    again = {r["table_name"]: r["row_count"] for r in warehouse.land_bronze(spark, odd_dir, root).collect()}
    assert again == counts and store.current_version() != v1


def test_quality_report_counts_match_checks(spark, sf001):
    report = {(r["model"], r["check_name"], r["column_name"]): r for r in jobs.quality_report(spark, sf001).collect()}
    assert len(report) == 37
    silver = load_silver(spark, sf001)
    uniq = jobs.check_unique(spark, sf001).collect()
    dup_invoices = sum(1 for r in uniq if r["table_name"] == "billing" and r["column_name"] == "invoice_id")
    assert report[("stg_billing", "unique", "invoice_id")]["failures"] == dup_invoices
    bad_status = silver["billing"].where("payment_status not in ('paid','late','unpaid')").select("payment_status").distinct().count()
    assert report[("stg_billing", "accepted_values", "payment_status")]["failures"] == bad_status
    grain = jobs.check_grain(spark, sf001).where("table_name = 'fct_customer_month'").count()
    assert report[("fct_customer_month", "grain", "customer_id,month_key")]["failures"] == grain
    assert all(r["passed"] == (r["failures"] == 0) for r in report.values())


def test_warehouse_build_skips_downstream_of_failed_checks(spark, sf001):
    report, checks = warehouse.warehouse_build(spark, sf001, tempfile.mkdtemp(prefix="build-test-"))
    status = {r["model"]: (r["status"], r["row_count"]) for r in report.collect()}
    failed = {r["model"] for r in checks.collect() if not r["passed"]}
    assert len(status) == 21
    for model, (st, n) in status.items():
        blocked = warehouse.upstream(model) & failed
        assert (st == "skipped") == bool(blocked), model
        assert (n is None) == (st == "skipped")
    full, _ = warehouse.warehouse_build(spark, sf001, tempfile.mkdtemp(prefix="build-test-"), skip_on_failure=False)
    assert {r["status"] for r in full.collect()} == {"built"}
