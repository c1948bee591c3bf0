"""The balanced ordered operations equal their sequential definitions.

Positions, shifted values and decayed sums are checked against plain Python
loops over the same order, on built rows that include a NULL group, a NULL
order value, exact copies and one group far longer than a decay block.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from churnwise.functions.columns import group_key
from churnwise.functions.sequence import (
    POS,
    date_order_key,
    decayed_sums,
    shifted_name,
    shifted_values,
    with_decayed_sums,
    with_neighbours,
    with_position,
)


def _rows(n_long: int = 4000):
    # Made-up rows for the test: (group, month, row id, payment flag, tickets).
    rnd = random.Random(7)
    rows = []
    # A long group (like a fleet account), spread over 24 months with many rows per month.
    for i in range(n_long):
        rows.append(("BIG", f"2024-{1 + i % 12:02d}-01", f"u{i:06d}", float(rnd.random() < 0.1), rnd.randint(0, 3)))
    for c in range(50):
        for m in range(1, 13):
            if rnd.random() < 0.8:
                rows.append((f"C{c:03d}", f"2025-{m:02d}-01", f"v{c:03d}{m:02d}", float(rnd.random() < 0.2), rnd.randint(0, 2)))
    rows.append((None, "2024-03-01", "n1", 1.0, 1))
    rows.append((None, "2024-02-01", "n2", 0.0, 0))
    rows.append(("C000", None, "late", 1.0, 5))
    rows.append(("C001", "2025-01-01", "dup", 1.0, 1))
    rows.append(("C001", "2025-01-01", "dup", 1.0, 1))
    return rows


def _frame(spark):
    return spark.createDataFrame(_rows(), "customer_id string, m string, rid string, x double, t int").withColumn(
        "month_key", F.to_date("m")
    )


def _positioned(spark):
    df = _frame(spark).withColumn("_gk", group_key("customer_id"))
    return with_position(
        df, "_gk", date_order_key("month_key"), ["rid"], buckets=16, first_of=["t"], count_before={"xs": F.col("x") > 0}
    )


def _groups(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["_gk"], []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: r[POS])
    return groups


def test_positions_are_a_valid_order(spark):
    rows = _positioned(spark).collect()
    for g in _groups(rows).values():
        assert [r[POS] for r in g] == list(range(len(g)))
        keys = [(r["month_key"] is None, r["month_key"] or 0) for r in g]
        assert keys == sorted(keys)
        assert all(r["_first_t"] == g[0]["t"] for r in g)
        seen = 0
        for r in g:
            assert r["xs"] == seen
            seen += r["x"] > 0


def test_shifted_values_match_neighbours(spark):
    p = _positioned(spark)
    lags = shifted_values(p, "_gk", {"t": [1, 2, -1]})
    rows = p.join(lags, ["_gk", POS], "left").collect()
    for g in _groups(rows).values():
        for i, r in enumerate(g):
            for k in (1, 2, -1):
                j = i - k
                want = g[j]["t"] if 0 <= j < len(g) else None
                assert r[shifted_name("t", k)] == want


def test_decayed_sums_match_recursion(spark):
    p = _positioned(spark)
    d = decayed_sums(p, "_gk", {"a": ("x", 0.6), "b": ("t", 0.5)}, block=64)
    rows = p.join(d, ["_gk", POS]).collect()
    groups = _groups(rows)
    assert len(rows) == len(_rows())
    for g in groups.values():
        a = b = 0.0
        for r in g:
            a = 0.6 * a + (r["x"] or 0.0)
            b = 0.5 * b + (r["t"] or 0)
            for got, want in ((r["a"], a), (r["b"], b)):
                assert abs(got - want) <= 1e-9 * abs(want) or (want < 1e-290 and abs(got - want) < 1e-290)


def test_block_windows_match_neighbours(spark):
    p = _positioned(spark)
    rows = with_neighbours(p, "_gk", {"t": [1, 3], "x": [-1, -2]}, block=16).collect()
    assert len(rows) == len(_rows())
    for g in _groups(rows).values():
        for i, r in enumerate(g):
            for col, k in (("t", 1), ("t", 3), ("x", -1), ("x", -2)):
                j = i - k
                want = g[j][col] if 0 <= j < len(g) else None
                assert r[shifted_name(col, k)] == want


def test_positions_with_a_large_group_of_copies(spark, tmp_path):
    # Made-up rows for the test: one row sent 3,000 times, plus a few others of the same key.
    rows = [("K", "2024-05-01", "same", 1.0, 2)] * 3000 + [("K", "2024-04-01", f"r{i}", 0.0, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "customer_id string, m string, rid string, x double, t int").withColumn(
        "month_key", F.to_date("m")
    )
    path = str(tmp_path / "copies")
    df.repartition(7).write.parquet(path)
    stable = spark.read.parquet(path).withColumn("_gk", group_key("customer_id"))
    p = with_position(stable, "_gk", date_order_key("month_key"), ["rid"], buckets=64, split_copies=True)
    got = sorted((r[POS], r["rid"]) for r in p.collect())
    assert [g[0] for g in got] == list(range(3005))
    assert {g[1] for g in got[:5]} == {f"r{i}" for i in range(5)}
    assert all(g[1] == "same" for g in got[5:])


def test_decayed_sums_within_one_task_match_recursion(spark):
    rows = [("a", i, float(i % 7 == 0) if i < 900 else None) for i in range(2_500)] + [("b", 0, 2.0), ("b", 1, None)]
    df = spark.createDataFrame(rows, f"k string, {POS} long, x double")
    got = with_decayed_sums(df, "k", {"slow": ("x", 0.6), "fast": ("x", 0.5)}).orderBy("k", POS).collect()
    slow = fast = 0.0
    for (k, i, x), r in zip(rows, got, strict=True):
        slow, fast = ((0.0, 0.0) if i == 0 else (0.6 * slow, 0.5 * fast))
        slow, fast = slow + (x or 0.0), fast + (x or 0.0)
        assert (r["k"], r[POS]) == (k, i)
        assert math.isclose(r["slow"], slow, rel_tol=1e-9, abs_tol=1e-300)
        assert math.isclose(r["fast"], fast, rel_tol=1e-9, abs_tol=1e-300)
