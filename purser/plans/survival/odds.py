"""Survival odds ratios adjusted for confounding.

A port or a deck can look safe merely because it has more women or first-class passengers.
The Mantel-Haenszel odds ratio controls for this by stratifying on sex and class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, sqrt, try_divide

from purser.functions.statistics import Z_95
from purser.operators.frequencies import aggregate_marginals
from purser.operators.joins import with_group_aggregates
from purser.plans.manifest.features import load_observed_passengers
from purser.sources.scratch import checkpoint_summary

STRATA = ("sex", "pclass")
FEATURES = ("embarked", "age_group", "fare_group", "is_alone", "deck")


def adjusted_odds_ratios(
    passengers: DataFrame,
    features: Sequence[str] = FEATURES,
    strata: Sequence[str] = STRATA,
) -> DataFrame:
    """Compute crude and adjusted odds ratios for each feature value, one-vs-rest.

    `survived` must be 0 or 1. A ratio is null if its denominator is 0, and the confidence interval
    is null if the ratio is null or 0.
    """
    outcome_aggs = [
        F.sum("survived").alias("lived"),
        F.sum(1 - col("survived")).alias("died"),
    ]
    counts = aggregate_marginals(passengers, features, outcome_aggs, strata)
    counts = counts.drop(*features).withColumnRenamed("column_name", "feature")

    lived, died = col("lived"), col("died")
    others_lived = col("others_lived")
    others_died = col("others_died")
    stratum_size = lived + died + others_lived + others_died
    numerator = lived * others_died / stratum_size
    denominator = died * others_lived / stratum_size
    concordant_share = (lived + others_died) / stratum_size
    terms = {
        "lived": lived,
        "died": died,
        "in_favour": numerator,
        "against": denominator,
        "favour_spread": concordant_share * numerator,
        "mixed_spread": concordant_share * denominator
        + (1 - concordant_share) * numerator,
        "against_spread": (1 - concordant_share) * denominator,
    }
    pooled = (
        _with_complement_counts(counts, ["feature", *strata])
        .groupBy("feature", "group_value")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
    )
    return _compute_odds_ratios(_with_complement_counts(pooled, ["feature"]))


def adjusted_survival_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival odds ratios by port, age group, fare group, deck and travelling alone.

    Ratios are reported both crude and adjusted for sex and class. Only observed outcomes are used,
    since the supplied labels mostly follow sex and would bias every adjusted ratio towards 1.
    """
    return adjusted_odds_ratios(
        load_observed_passengers(spark, data_dir).filter("is_observed")
    )


def _with_complement_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add outcome counts for the rest of each row's group, as doubles so products don't overflow."""
    totals = {f"others_{name}": F.sum(name) for name in ("lived", "died")}
    complements = {
        total: (col(total) - col(total.removeprefix("others_"))).cast("double")
        for total in totals
    }
    return with_group_aggregates(
        checkpoint_summary(counts), keys, **totals
    ).withColumns(complements)


def _compute_odds_ratios(pooled: DataFrame) -> DataFrame:
    """Compute odds ratios, with a 95% CI from the Robins-Breslow-Greenland (1986) variance."""
    lived, died, numerator, denominator = map(
        col, ("lived", "died", "in_favour", "against")
    )
    crude = try_divide(lived * col("others_died"), died * col("others_lived"))
    adjusted = try_divide(numerator, denominator)
    log_variance = (
        try_divide("favour_spread", numerator * numerator)
        + try_divide("mixed_spread", numerator * denominator)
        + try_divide("against_spread", denominator * denominator)
    ) / 2
    error_factor = exp(Z_95 * sqrt(log_variance))
    return pooled.select(
        "feature",
        "group_value",
        (lived + died).alias("passengers"),
        lived.alias("survived_count"),
        crude.alias("crude_odds_ratio"),
        adjusted.alias("adjusted_odds_ratio"),
        (adjusted / error_factor).alias("adjusted_low"),
        (adjusted * error_factor).alias("adjusted_high"),
    )
