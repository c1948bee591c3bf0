"""How far feature values have moved from those a model was trained on.

The measure is the largest gap between two distributions: over all values, the
difference between the shares of rows at or below it. Rows are first counted
per value. The counts are then added up in value ranges side by side, each
starting from the totals of the lower ranges, so no task sorts a whole feature.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnwise.functions.columns import month_start
from churnwise.session import materialize

TRAINING_ENDS = "2025-05-01"
VALUE_RANGES = 64


def feature_drift_monthly(rows: DataFrame, month: str = "month_key", without: tuple[str, ...] = ("churned_this_month",), until: str = TRAINING_ENDS) -> DataFrame:
    """(month_key, feature, rows, drift, null_share, baseline_null_share) for each numeric column and month after ``until``.

    NULLs take no part in the distributions; without a value on either side the drift is NULL. Rows without a month are
    left out.
    """
    names = [f.name for f in rows.schema.fields if isinstance(f.dataType, NumericType) and f.name not in without]
    later = month_start(month) > F.to_date(F.lit(until))
    features = F.array(*[F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names])
    # The baseline is the month NULL.
    counts = materialize(
        rows.where(F.col(month).isNotNull())
        .select(F.when(later, month_start(month)).alias("month_key"), F.inline(features))
        .groupBy("month_key", "feature", "value")
        .agg(F.count("*").alias("n"))
    )
    sizes = counts.groupBy("month_key", "feature").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("known")
    )
    baseline = sizes.where("month_key IS NULL").select("feature", F.col("rows").alias("_rows"), F.col("known").alias("_known"))
    months = sizes.where("month_key IS NOT NULL")

    known = counts.where("value IS NOT NULL")
    steps = [i / VALUE_RANGES for i in range(1, VALUE_RANGES)]
    cuts = known.groupBy("feature").agg(F.percentile_approx("value", steps).alias("_cuts"))
    ranged = known.join(F.broadcast(cuts), "feature").select(
        "month_key", "feature", "value", "n", F.size(F.filter("_cuts", lambda cut: cut < F.col("value"))).alias("_range")
    )
    # Every later month is compared at its own values and at those of the baseline.
    of_baseline = (
        ranged.where("month_key IS NULL").drop("month_key").join(F.broadcast(months.select("month_key", "feature")), "feature")
    ).select("month_key", "feature", "_range", "value", F.col("n").alias("_before"), F.lit(0).cast("long").alias("_now"))
    of_month = ranged.where("month_key IS NOT NULL").select(
        "month_key", "feature", "_range", "value", F.lit(0).cast("long").alias("_before"), F.col("n").alias("_now")
    )
    keys = ["month_key", "feature"]
    both = of_baseline.unionByName(of_month).groupBy(*keys, "_range", "value").agg(F.sum("_before").alias("_before"), F.sum("_now").alias("_now"))
    lower = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = both.groupBy(*keys, "_range").agg(F.sum("_before").alias("_b"), F.sum("_now").alias("_n")).select(
        *keys, "_range", F.coalesce(F.sum("_b").over(lower), F.lit(0)).alias("_b"), F.coalesce(F.sum("_n").over(lower), F.lit(0)).alias("_n")
    )
    within = Window.partitionBy(*keys, "_range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reached = both.join(offsets, [*keys, "_range"]).select(
        *keys, (F.col("_b") + F.sum("_before").over(within)).alias("_b"), (F.col("_n") + F.sum("_now").over(within)).alias("_n")
    )
    sides = months.join(baseline, "feature", "left")
    gap = F.abs(F.try_divide(F.col("_b").cast("double"), F.col("_known")) - F.try_divide(F.col("_n").cast("double"), F.col("known")))
    gaps = reached.join(F.broadcast(sides), keys).groupBy(*keys).agg(F.max(gap).alias("drift"))
    return sides.join(gaps, keys, "left").select(
        *keys,
        "rows",
        "drift",
        ((F.col("rows") - F.col("known")) / F.col("rows")).alias("null_share"),
        ((F.col("_rows") - F.col("_known")) / F.col("_rows")).alias("baseline_null_share"),
    )
