"""Ordered per-group computations that stay balanced when one group is huge.

A plain ``Window.partitionBy(customer)`` sends every row of a customer to one
task. One fleet account can hold a large share of all usage rows, so the
customer-month features are computed here without ever gathering a group:

* :func:`with_position` numbers the rows of each group in order. Rows are
  counted per (group, order value, salt bucket); a running sum over those
  counts (a bounded number per group) gives each bucket its offset, and rows
  are numbered inside their bucket.
* :func:`with_neighbours` reads the values of the rows ``k`` positions
  earlier or later with ``lag``/``lead`` inside blocks of positions that
  also hold copies of the neighbouring blocks' boundary rows;
  :func:`shifted_values` does the same with one shuffle-aggregate keyed on
  (group, position). Either way no task sees more than its share.
* :func:`decayed_sums` evaluates ``v_i = rate * v_{i-1} + x_i`` in blocks of
  positions: a bounded window inside each block, block-end values, and a
  carry from the few blocks that still matter in double precision.

Group keys must be non-NULL; :func:`churnwise.functions.columns.group_key`
turns a nullable column into one.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import long_div

POS = "_pos"
NULL_DATE_ORDER = 2**31 - 1


def date_order_key(c: str | Column) -> Column:
    """Non-NULL integer sort key of a date: days since epoch, NULL sorting after every date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.unix_date(c).cast("long"), F.lit(NULL_DATE_ORDER).cast("long"))


SALT_BUCKETS = 1024


def salt_bucket(tiebreak: Sequence[str | Column], buckets: int = SALT_BUCKETS) -> Column:
    """The bucket by which rows with equal order keys are ordered first, before their tiebreak columns."""
    return F.pmod(F.xxhash64(*tiebreak), F.lit(buckets))


COPIED_SHARE = 0.01


def _copied_often(df: DataFrame, tie: list[Column], share: float = COPIED_SHARE) -> list[int]:
    """Hashes of the rows of which copies make up more than ``share`` of ``df``: at most ``1 / share``, in order."""
    hashes = df.select(F.xxhash64(*tie).alias("_tie"))
    found = hashes.freqItems(["_tie"], share).first()[0]  # a superset, from one pass
    if not found:
        return []
    limit = share * df.count()
    counts = hashes.where(F.col("_tie").isin(found)).groupBy("_tie").count().where(F.col("count") > limit)
    return sorted(row["_tie"] for row in counts.collect())


def with_position(
    df: DataFrame,
    key: str,
    order_key: Column,
    tiebreak: Sequence[str],
    buckets: int = SALT_BUCKETS,
    first_of: Iterable[str] = (),
    count_before: dict[str, Column] | None = None,
    split_copies: bool = False,
) -> DataFrame:
    """Add ``_pos``: the 0-based position of each row within ``key``, ordered by ``order_key``.

    Rows with equal ``order_key`` are ordered by ``tiebreak``; rows equal in
    all tiebreak columns must be interchangeable (exact copies); with
    ``split_copies`` a huge group of copies is spread over salt buckets and
    numbered by many tasks. For each
    column in ``first_of`` a column ``_first_<name>`` holds that column's value
    at position 0 of the row's group. For each ``name: condition`` in
    ``count_before`` a column ``name`` counts the earlier rows of the group
    for which the condition holds.
    """
    first_of = list(first_of)
    count_before = dict(count_before or {})
    tie = [F.col(c) for c in tiebreak]
    salt = salt_bucket(tie, buckets)
    rows = df.withColumn("_o", order_key)
    if split_copies:
        # Exact copies share every tiebreak value, hence their salt bucket. Only a row with very many copies gets
        # buckets of its own, among which a row id deals the copies; any order of copies gives the same table.
        rows = rows.withColumn("_cid", F.monotonically_increasing_id())
        for i, copied in enumerate(_copied_often(df, tie)):
            own = F.lit(buckets * (i + 1)) + F.pmod("_cid", F.lit(buckets))
            salt = F.when(F.xxhash64(*tie) == copied, own).otherwise(salt)
        tie = [*tie, F.col("_cid")]
    rows = rows.withColumn("_s", salt)
    for name, cond in count_before.items():
        rows = rows.withColumn(f"_i_{name}", F.when(cond, 1).otherwise(0).cast("long"))

    # Rows are numbered inside their (key, order value, salt) bucket; the bucket sizes
    # and first values are then read off the numbered rows, which are already
    # partitioned by the bucket, so the input is consumed and shuffled once.
    wb = Window.partitionBy(key, "_o", "_s").orderBy(*tie)
    numbered = rows.withColumn("_r", F.row_number().over(wb))
    for name in count_before:
        numbered = numbered.withColumn(
            f"_wb_{name}",
            F.coalesce(F.sum(f"_i_{name}").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        )
    first_aggs = [F.min_by(F.col(c), F.col("_r")).alias(f"_bf_{c}") for c in first_of]
    cnt_aggs = [F.sum(f"_i_{name}").alias(f"_bc_{name}") for name in count_before]
    stats = numbered.groupBy(key, "_o", "_s").agg(F.max("_r").alias("_n"), *first_aggs, *cnt_aggs)
    w = Window.partitionBy(key).orderBy("_o", "_s")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        key,
        "_o",
        "_s",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"),
        *[
            F.first(f"_bf_{c}").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(f"_first_{c}")
            for c in first_of
        ],
        *[F.coalesce(F.sum(f"_bc_{name}").over(before), F.lit(0)).alias(f"_ob_{name}") for name in count_before],
    )
    out = numbered.join(offsets, [key, "_o", "_s"], "inner")
    out = out.withColumn(POS, (F.col("_start") + F.col("_r") - 1).cast("long"))
    for name in count_before:
        out = out.withColumn(name, (F.col(f"_ob_{name}") + F.col(f"_wb_{name}")).cast("long"))
    drop = ["_o", "_s", "_r", "_start", "_cid"]
    for name in count_before:
        drop += [f"_i_{name}", f"_ob_{name}", f"_wb_{name}"]
    return out.drop(*drop)


def shifted_values(positioned: DataFrame, key: str, spec: dict[str, Sequence[int]]) -> DataFrame:
    """Values of columns at positions ``_pos - k`` for the offsets ``k`` given per column.

    Returns one row per (key, ``_pos``) that has at least one such neighbour,
    with columns named by :func:`shifted_name` (``k`` negative looks ahead).
    A missing neighbour gives NULL. Each source row is replicated once per
    offset and aggregated on (key, target position), which is unique per
    row, so the shuffle is balanced whatever the group sizes.
    """
    columns = list(spec)
    offsets = sorted({k for ks in spec.values() for k in ks})
    exploded = positioned.select(
        key,
        F.explode(F.array(*[F.lit(k) for k in offsets])).alias("_k"),
        POS,
        *columns,
    ).withColumn("_t", F.col(POS) + F.col("_k"))
    aggs = [
        F.max(F.when(F.col("_k") == k, F.col(c))).alias(shifted_name(c, k))
        for c, ks in spec.items()
        for k in ks
    ]
    return exploded.groupBy(key, F.col("_t").alias(POS)).agg(*aggs)


def with_neighbours(
    positioned: DataFrame, key: str, spec: dict[str, Sequence[int]], block: int = 1024
) -> DataFrame:
    """Add the values of columns at positions ``_pos - k``, for the offsets ``k`` given per column.

    Rows are windowed in blocks of ``block`` consecutive positions of a key.
    Each block also receives copies of the last rows of the block before
    (as many as the largest look-back) and the first rows of the block after
    (as many as the largest look-ahead), so ``lag`` and ``lead`` inside a
    block see every neighbour they need. No window partition holds more
    than ``block`` plus a few rows, however many rows the key has. Added
    columns are named by :func:`shifted_name`; a missing neighbour gives NULL.
    """
    back = max([k for ks in spec.values() for k in ks if k > 0], default=0)
    ahead = max([-k for ks in spec.values() for k in ks if k < 0], default=0)
    if back >= block or ahead >= block:
        raise ValueError("offsets must be smaller than the block")
    blk = long_div(F.col(POS), F.lit(block))
    within = F.col(POS) - blk * block
    rows = positioned.withColumn("_blk", blk).withColumn("_ctx", F.lit(False))
    parts = [rows]
    if back:
        parts.append(
            rows.where(within >= block - back).withColumn("_blk", F.col("_blk") + 1).withColumn("_ctx", F.lit(True))
        )
    if ahead:
        parts.append(
            rows.where((within < ahead) & (F.col("_blk") > 0))
            .withColumn("_blk", F.col("_blk") - 1)
            .withColumn("_ctx", F.lit(True))
        )
    allrows = parts[0]
    for extra in parts[1:]:
        allrows = allrows.unionByName(extra)
    w = Window.partitionBy(key, "_blk").orderBy(POS)

    def at(c: str, k: int) -> Column:
        return F.lag(F.col(c), k).over(w) if k > 0 else F.lead(F.col(c), -k).over(w)

    # The row k places away in the block is the neighbour only if it sits exactly k positions away.
    checked = [
        F.when(at(POS, k) == F.col(POS) - k, at(c, k)).alias(shifted_name(c, k))
        for c, ks in spec.items()
        for k in ks
    ]
    return allrows.select("*", *checked).where(~F.col("_ctx")).drop("_blk", "_ctx")


def shifted_name(column: str, k: int) -> str:
    return f"{column}__{_suffix(k)}"


def _suffix(k: int) -> str:
    return f"m{-k}" if k < 0 else str(k)


def decay_horizon(rate: float) -> int:
    """Rows after which ``rate ** rows`` is below 2**-1100, under the smallest positive double."""
    return math.ceil(1100 / -math.log2(rate))


def decayed_sums(
    positioned: DataFrame,
    key: str,
    specs: dict[str, tuple[str, float]],
    block: int = 128,
) -> DataFrame:
    """Exponentially decayed running sums along ``_pos`` within each key.

    ``specs`` maps an output name to ``(input column, rate)`` and computes
    ``out_i = rate * out_{i-1} + x_i`` with ``out`` = 0 before the first row and
    NULL inputs taken as 0. Returns (key, ``_pos``, outputs...).

    The recursion is evaluated as ``sum_j rate**(i-j) * x_j``: within a block
    of ``block`` positions by a running window, across blocks by carrying each
    block's end value forward. Older blocks than ``decay_horizon`` are below
    the double range and add nothing, so the carry reads a bounded number of
    blocks and no group is ever gathered in one task.
    """
    b = block
    rates = {name: rate for name, (_, rate) in specs.items()}
    n_carry = max(math.ceil(decay_horizon(r) / b) + 1 for r in rates.values())
    xs = {name: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for name, (c, _) in specs.items()}

    t = positioned.select(key, POS, *[x.alias(f"_x_{n}") for n, x in xs.items()]).withColumn(
        "_blk", long_div(F.col(POS), F.lit(b))
    )
    t = t.withColumn("_off", (F.col(POS) - F.col("_blk") * b).cast("double"))

    w = (
        Window.partitionBy(key, "_blk")
        .orderBy(POS)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = t.select(
        key,
        POS,
        "_blk",
        "_off",
        *[
            (
                F.pow(F.lit(r), F.col("_off"))
                * F.sum(F.col(f"_x_{n}") * F.pow(F.lit(r), -F.col("_off"))).over(w)
            ).alias(f"_l_{n}")
            for n, r in rates.items()
        ],
    )

    ends = t.groupBy(key, "_blk").agg(
        *[
            F.sum(F.col(f"_x_{n}") * F.pow(F.lit(r), F.lit(float(b - 1)) - F.col("_off"))).alias(f"_e_{n}")
            for n, r in rates.items()
        ]
    )
    carried = (
        ends.select(
            key,
            F.explode(F.sequence(F.lit(1), F.lit(n_carry))).alias("_k"),
            "_blk",
            *[f"_e_{n}" for n in rates],
        )
        .groupBy(key, (F.col("_blk") + F.col("_k")).alias("_blk"))
        .agg(
            *[
                F.sum(F.col(f"_e_{n}") * F.pow(F.lit(r), F.lit(float(b)) * (F.col("_k") - 1))).alias(f"_c_{n}")
                for n, r in rates.items()
            ]
        )
    )
    out = local.join(carried, [key, "_blk"], "left")
    return out.select(
        key,
        POS,
        *[
            (
                F.col(f"_l_{n}")
                + F.pow(F.lit(r), F.col("_off") + 1) * F.coalesce(F.col(f"_c_{n}"), F.lit(0.0))
            ).alias(n)
            for n, r in rates.items()
        ],
    )


def with_decayed_sums(positioned: DataFrame, key: str, specs: dict[str, tuple[str, float]], block: int = 800) -> DataFrame:
    """``positioned`` with the sums of :func:`decayed_sums` as columns, for keys whose rows one task can hold.

    Rows that are already partitioned by ``key`` are not shuffled. Powers of the
    rates stay in the range of doubles inside a block; the value at a block's
    end is carried into the next ones, as far as :func:`decay_horizon`.
    """
    rows = positioned.withColumn("_blk", long_div(F.col(POS), F.lit(block)))
    rows = rows.withColumn("_off", (F.col(POS) - F.col("_blk") * block).cast("double"))
    inside = Window.partitionBy(key, "_blk").orderBy(POS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_blk", POS).rowsBetween(Window.unboundedPreceding, -1)
    xs = {name: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for name, (c, _) in specs.items()}
    rates = {name: F.lit(rate) for name, (_, rate) in specs.items()}
    rows = rows.select(
        "*",
        *[(F.pow(r, "_off") * F.sum(xs[n] * F.pow(r, -F.col("_off"))).over(inside)).alias(f"_l_{n}") for n, r in rates.items()],
    )
    sums = {name: F.col(f"_l_{name}") for name in specs}
    for _ in range(math.ceil(max(decay_horizon(rate) for _, rate in specs.values()) / block)):
        ends = {n: F.last(F.when(F.col("_off") == block - 1, x), ignorenulls=True).over(before) for n, x in sums.items()}
        rows = rows.withColumns({f"_c_{n}": F.coalesce(end, F.lit(0.0)) for n, end in ends.items()})
        sums = {n: F.col(f"_l_{n}") + F.pow(r, F.col("_off") + 1) * F.col(f"_c_{n}") for n, r in rates.items()}
    return rows.select(*positioned.columns, *[x.alias(n) for n, x in sums.items()])
