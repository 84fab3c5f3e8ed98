"""Sigma clipping for an outlier-robust mean and standard deviation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, some, sqrt, try_divide, when

from purser.functions.statistics import overflow_safe_aggregate
from purser.operators.joins import lookup
from purser.operators.quantiles import medians
from purser.sources.scratch import checkpoint_with_size, checkpoint_summary


def sigma_clip(
    counts: DataFrame, by: Sequence[str], sigmas: float = 3.0, max_cuts: int = 30
) -> DataFrame:
    """Iteratively remove values more than `sigmas` sample standard deviations from the group mean.

    Takes value counts and returns one row per group: the number of iterations that removed values
    (`cuts`), the `kept` and `removed` counts, and the `mean`, `sd`, `min` and `max` of the retained
    values. These always form a contiguous range, so each group's state fits in one row and each
    iteration is a single aggregation over the counts.
    """
    if sigmas < 1:
        raise ValueError("cutting at less than one deviation could leave no value")

    def is_outlier(col_name: str) -> Column:
        return (F.abs(col(col_name) - col("mean")) > sigmas * col("sd")).eqNullSafe(
            True
        )

    has_outliers = is_outlier("min") | is_outlier("max")
    is_inlier = col("value").between(col("min"), col("max")) & ~is_outlier("value")
    iterations = F.max(col("cuts") + has_outliers.cast("int"))

    counts = checkpoint_summary(
        counts.select(*by, "value", "occurrences").dropna(subset="value")
    )
    with_median = lookup(counts, medians(counts, by, "origin"), by)
    moments = _compute_moments(with_median, by, F.sum("occurrences"), lit(0))
    for _ in range(max_cuts + 1):
        observation = Observation()
        stats, size = checkpoint_with_size(
            moments.observe(observation, some(has_outliers).alias("will_cut"))
        )
        if not size.rows or not observation.get["will_cut"]:
            break
        inliers = lookup(counts, stats, by, rows_per_key="size", size=size).filter(
            is_inlier
        )
        moments = _compute_moments(inliers, by, F.max("size"), iterations)
    removed = (col("size") - col("kept")).alias("removed")
    return stats.select(*by, "cuts", "kept", removed, "mean", "sd", "min", "max")


def _compute_moments(
    counts: DataFrame, by: Sequence[str], size: Column, iterations: Column
) -> DataFrame:
    """Compute per-group moments, centred on the median to avoid catastrophic cancellation."""
    value = col("value")
    median = col("origin")
    weight = col("occurrences")
    n = F.sum(weight)
    low = F.min(value)
    high = F.max(value)

    def mean(scale: float) -> Column:
        return median * scale + F.sum(weight * (value * scale - median * scale)) / n

    def stddev(scale: float) -> Column:
        deviation = value * scale - median * scale
        sum_dev = F.sum(weight * deviation)
        sum_sq_dev = F.sum(weight * deviation * deviation)
        sum_squares = when(
            low < high, greatest(sum_sq_dev - sum_dev * sum_dev / n, lit(0.0))
        )
        return sqrt(try_divide(sum_squares.otherwise(0.0), n - 1))

    magnitude = greatest(F.abs(value), F.abs(median))
    return counts.groupBy(*by, "origin").agg(
        size.alias("size"),
        iterations.alias("cuts"),
        n.alias("kept"),
        when(low < high, overflow_safe_aggregate(mean, magnitude))
        .otherwise(low)
        .alias("mean"),
        overflow_safe_aggregate(stddev, magnitude).alias("sd"),
        low.alias("min"),
        high.alias("max"),
    )
