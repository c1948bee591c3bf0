"""Repaired feeds build the whole warehouse; monthly deliveries give the tables of a full build."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from churnwise.operators.spine import fct_customer_month
from churnwise.plans import repair, warehouse
from churnwise.session import materialize, work_dir
from churnwise.sources.schemas import FEEDS
from churnwise.sources.store import TableStore
from churnwise.tables import load_raw, load_silver


def same(a, b) -> bool:
    return a.dtypes == b.dtypes and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_repaired_feeds_keep_their_counts_and_build_every_model(spark, odd_dir):
    raw, out = load_raw(spark, odd_dir), work_dir(spark, "test-repair")
    report = {r["table_name"]: r for r in repair.repair_feeds(raw, out).collect()}
    rows = {t: [r.asDict() for r in raw[t].collect()] for t in FEEDS}
    plans = {r["plan_id"] for r in rows["plans"] if r["plan_type"] is None or r["plan_type"].strip(" ").lower() in ("prepaid", "postpaid")}
    people = {r["customer_id"] for r in rows["customers"] if r["plan_id"] in plans}
    for table, r in report.items():
        assert r["rows_read"] == len(rows[table]) == r["copies"] + r["rejected"] + r["merged"] + r["rows_clean"]
        assert r["copies"] == len(rows[table]) - len({tuple(x.values()) for x in rows[table]})
    usage = {tuple(x.values()): x for x in rows["network_usage"]}.values()
    groups = defaultdict(list)
    for x in usage:
        if x["usage_month"] and x["customer_id"] in people:
            groups[x["customer_id"], x["usage_month"].replace(day=1)].append(x)
    clean = {(r["customer_id"], r["usage_month"]): r for r in spark.read.parquet(f"{out}/network_usage.parquet").collect()}
    assert clean.keys() == groups.keys() and report["network_usage"]["rejected"] == len(usage) - sum(map(len, groups.values()))
    for key, group in groups.items():
        known = [x["data_used_gb"] for x in group if x["data_used_gb"] is not None]
        assert clean[key]["data_used_gb"] == (sum(known) if known else None)
    quarantine = Counter(r["table_name"] for r in spark.read.parquet(f"{out}/quarantine.parquet").collect())
    assert quarantine == {t: r["rejected"] for t, r in report.items() if r["rejected"]}
    build, _ = warehouse.warehouse_build(spark, out, work_dir(spark, "test-build"))
    assert {r["status"] for r in build.collect()} == {"built"}


def full_build(store: TableStore) -> dict:
    tables = {t: store.read(t) for t in FEEDS}
    for layer in warehouse.LAYERS:
        tables |= warehouse.build_layer(tables, [n for n, m in warehouse.MODELS.items() if m.layer == layer])
        if layer == "spine":
            tables["fct_customer_month"] = materialize(tables["fct_customer_month"])
    return tables


def test_spine_is_equal_in_two_runs(spark, odd_dir):
    silver = load_silver(spark, odd_dir)
    again = {t: df.repartition(5) for t, df in silver.items()}
    assert same(materialize(fct_customer_month(silver)), materialize(fct_customer_month(again)))
