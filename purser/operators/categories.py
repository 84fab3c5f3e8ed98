"""Encoding, stratification and sampling for categorical columns of any cardinality.

Per-category statistics stay in a lookup table with one row per value, which is joined to the input.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    floor,
    lit,
    sequence,
    zeroifnull,
)

from purser.operators.joins import lookup
from purser.operators.ranking import with_running_totals
from purser.session import shuffle_partitions
from purser.sources.scratch import checkpoint_observed

# Pseudo-count that shrinks each category's mean towards the global mean.
SMOOTHING_WEIGHT = 5


def with_target_encoding(
    df: DataFrame,
    training_df: DataFrame,
    keys: Sequence[str],
    targets: Mapping[str, Column],
) -> DataFrame:
    """Add each target's smoothed mean over the training rows with matching keys (null-safe).

    Keys not seen in training get the global mean, which is 0 if the target is always null.
    """
    mean_cols = [
        zeroifnull(avg(target)).alias(name) for name, target in targets.items()
    ]
    priors = training_df.agg(*mean_cols).first().asDict()
    smoothed_means = [
        (
            priors[name]
            + F.sum(target - priors[name]) / (count(target) + SMOOTHING_WEIGHT)
        ).alias(name)
        for name, target in targets.items()
    ]
    return lookup(df, training_df.groupBy(*keys).agg(*smoothed_means), keys).fillna(
        priors
    )


def with_strata(
    df: DataFrame, column: str, order_by: Column, num_strata: int, output_col: str
) -> DataFrame:
    """Add the stratum, from 1 to `num_strata`, of each row's value; null values get null.

    Values are sorted by their mean of `order_by` and split into roughly equal-frequency bins, so a
    frequent value dominates its stratum and rare values are grouped with similar ones.
    """
    grouped = df.dropna(subset=column).groupBy(column)
    stats_df = grouped.agg(
        count("*").alias("rows"), F.round(avg(order_by), 9).alias("order")
    )
    cumulative_df = with_running_totals(stats_df, ["order", column], ["rows"])
    quantile = (col("running_rows") - col("rows")) / col("total_rows")
    strata_df = cumulative_df.select(
        column, (1 + floor(num_strata * quantile)).alias(output_col)
    )
    return lookup(df, strata_df, [column])


def with_weighted_sample(
    df: DataFrame,
    weights_df: DataFrame,
    by: Sequence[str],
    uniform_draw: Column,
    output_col: str,
) -> DataFrame:
    """Add a `value` sampled from the row's group in proportion to its integer `weight`.

    The result is null if the group has no values. `uniform_draw` is a per-row uniform sample from 0
    to 1. Each value maps to an interval of that range, which is bucketed to allow an equi-join.
    `df` is scanned once.
    """
    cumulative_df = with_running_totals(
        weights_df.withColumn("n", lit(1)), ["value"], ["weight", "n"], by
    )
    intervals_df = cumulative_df.select(
        *by,
        col("value").alias(output_col),
        col("running_n").alias("_number"),
        ((col("running_weight") - col("weight")) / col("total_weight")).alias("_from"),
        (col("running_weight") / col("total_weight")).alias("_to"),
    )
    intervals_df, metrics = checkpoint_observed(intervals_df, values=F.max("_number"))
    # Uniform draws spread a group's rows evenly, so with this many buckets no task is overloaded.
    num_buckets = max(metrics["values"] or 1, shuffle_partitions(df.sparkSession))

    low, high = col("_from"), col("_to")
    covered_buckets = sequence(floor(low * num_buckets), floor(high * num_buckets))
    lookup_df = intervals_df.drop("_number").withColumn(
        "_slot", explode(covered_buckets)
    )
    bucketed_df = df.withColumn("_luck", uniform_draw).withColumn(
        "_slot", floor(col("_luck") * num_buckets)
    )
    in_interval = (low <= col("_luck")) & (col("_luck") < high)
    # Sort speed depends on the cardinality of the leading key, so the bucket goes first.
    joined_df = lookup(bucketed_df, lookup_df, ["_slot", *by], is_even=True)
    return joined_df.filter(high.isNull() | in_interval).select(*df.columns, output_col)
