"""Discrete quantiles: the result is always an input value, never interpolated.

Spark's built-in exact percentile holds all of a group's values in one buffer. This module uses a
frequency table (see `purser.operators.frequencies`) instead, so it scales to any cardinality.
"""

from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    log1p,
    percentile_approx,
    rint,
    signum,
    when,
)

from purser.operators.joins import lookup
from purser.operators.ranking import with_running_totals, with_windowed_totals
from purser.sources.scratch import checkpoint_with_size

HALF = Fraction(1, 2)

# Bins are 0.4% wide at this resolution, and fewer than 400,000 of them cover all doubles.
_BINS_PER_LOG_UNIT = 256

# A sketch has a relative rank error of at most 1 / SKETCH_ACCURACY. Sampling it at SKETCH_POINTS
# evenly spaced ranks adds half the spacing between points to that error.
SKETCH_ACCURACY = 1_000
SKETCH_POINTS = 200


def quantiles(
    counts: DataFrame, by: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return each group's `value_count` n and the value at rank ceil(n * p) for each probability p.

    Probabilities must be positive. Null and NaN are ignored; groups with no other values are omitted.
    """
    value = col("value")
    values = counts.select(*by, value, "occurrences").dropna(subset="value")
    values, size = checkpoint_with_size(values)
    if size.is_small:
        ranked = with_windowed_totals(values.coalesce(1), [value], ["occurrences"], by)
    else:
        ranked = _rank_quantile_candidates(values, by, probabilities.values())

    rank = col("running_occurrences")
    n = col("total_occurrences")
    quantile_aggs = [
        F.min(when(_reaches_quantile(rank, n, p), value)).alias(name)
        for name, p in probabilities.items()
    ]
    return ranked.groupBy(*by).agg(F.max(n).alias("value_count"), *quantile_aggs)


def medians(
    counts: DataFrame, by: Sequence[str] = (), name: str = "median"
) -> DataFrame:
    """Return the exact lower median of each group."""
    return quantiles(counts, by, {name: HALF}).drop("value_count")


def approximate_medians(
    df: DataFrame, columns: Sequence[str], weight: Column
) -> DataFrame:
    """Return `value_count` and `median` (within 0.5% rank error) for each non-empty double column.

    Scans the data once and shuffles only sketches. Spark's sketch does not support weights, so one
    is built per distinct `weight`, and its rows are approximated by evenly spaced quantiles.
    """
    probabilities = [(point + 0.5) / SKETCH_POINTS for point in range(SKETCH_POINTS)]
    sketch = percentile_approx("value", probabilities, SKETCH_ACCURACY)
    points = (
        df.select(weight.alias("weight"), *columns)
        .unpivot("weight", list(columns), "column_name", "value")
        .dropna(subset="value")
        .groupBy("column_name", "weight")
        .agg(F.sum("weight").alias("occurrences"), sketch.alias("points"))
        .withColumn("value", explode("points"))
    )
    # Every point carries its sketch's total weight, so the count must be scaled back down.
    medians_df = quantiles(points, ["column_name"], {"median": HALF})
    return medians_df.withColumn(
        "value_count", expr(f"value_count div {SKETCH_POINTS}")
    )


def _reaches_quantile(rank: Column, n: Column, probability: Fraction) -> Column:
    return rank * probability.denominator >= n * probability.numerator


def _rank_quantile_candidates(
    values: DataFrame, by: Sequence[str], probabilities: Iterable[Fraction]
) -> DataFrame:
    """Compute running and total occurrences for candidate quantile values only.

    A histogram locates the bin containing each quantile, so values in other bins are never sorted.
    """
    log_value = signum("value") * log1p(F.abs("value"))
    binned = values.withColumn("_band", rint(log_value * _BINS_PER_LOG_UNIT))
    bin_keys = [*by, "_band"]
    histogram = binned.groupBy(*bin_keys).agg(F.sum("occurrences").alias("rows"))

    end_rank = col("running_rows")
    n = col("total_rows")
    rank_offset = end_rank - col("rows")
    contains_quantile = [
        _reaches_quantile(end_rank, n, p) & ~_reaches_quantile(rank_offset, n, p)
        for p in probabilities
    ]
    target_bins = with_windowed_totals(histogram, ["_band"], ["rows"], by).filter(
        reduce(or_, contains_quantile)
    )

    candidates = lookup(binned, target_bins, bin_keys, "inner")
    return with_running_totals(
        candidates, ["value"], ["occurrences"], bin_keys
    ).withColumns(
        {
            "running_occurrences": rank_offset + col("running_occurrences"),
            "total_occurrences": n,
        }
    )
