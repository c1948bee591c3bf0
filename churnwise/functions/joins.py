"""Join helpers.

Large tables (subscribers, usage, invoices) are never broadcast by force:
they grow with the data, so their joins are left to Spark's size estimates
and adaptive execution, which splits skewed partitions at run time. Only
lookup tables whose row count has been checked are broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table broadcast to every executor.
BROADCAST_MAX_ROWS = 100_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``F.broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    The check reads at most ``max_rows + 1`` rows, so it is cheap for a lookup
    table and bounded for a large one. Beyond the bound Spark plans a
    shuffle join as usual.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


# A key holding more than this share of a table's rows is joined by broadcast.
HOT_SHARE = 0.001


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE) -> list:
    """Non-NULL values of ``key`` holding more than ``share`` of the rows of ``df``.

    At most ``1 / share`` values qualify, so they fit in a filter. The counts
    aggregate partially on every executor.
    """
    known = df.where(F.col(key).isNotNull()).select(key)
    counts = known.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return sorted(r[0] for r in counts.where(F.col("_n") > share * known.count()).collect())


def broadcast_all_if_small(
    sides: list[tuple[DataFrame, list[str]]], max_rows: int = BROADCAST_MAX_ROWS
) -> list[tuple[DataFrame, list[str]]]:
    """Like :func:`broadcast_if_small` for several tables, with their sizes checked in one job."""
    counts = None
    for i, (df, _) in enumerate(sides):
        c = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("i"), "n")
        counts = c if counts is None else counts.unionByName(c)
    sizes = {r["i"]: r["n"] for r in counts.collect()}
    return [(F.broadcast(df) if sizes[i] <= max_rows else df, on) for i, (df, on) in enumerate(sides)]


def skew_safe_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left.join(right, key, "left")`` for a right side unique per ``key``, safe when ``left`` is skewed.

    Keys holding more than :data:`HOT_SHARE` of the left rows are joined
    against a broadcast copy of their own right rows (size checked); rows
    with a NULL key, which match nothing, get NULL right columns without a
    keyed shuffle; all other rows take the usual shuffle join.
    """
    is_hot = F.col(key).isin(hot_keys(left, key))
    ((hot_right, _),) = broadcast_all_if_small([(right.where(is_hot), [key])])
    return (
        left.where(F.col(key).isNotNull() & ~is_hot).join(right, key, "left")
        .unionByName(left.where(is_hot).join(hot_right, key, "left"))
        .unionByName(left.where(F.col(key).isNull()).join(right.where(F.lit(False)), key, "left"))
    )
