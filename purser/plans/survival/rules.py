"""Association rules that link combinations of passenger features to a survival outcome.

A null feature in a rule is a wildcard. Passengers are first counted by all features, and candidate
rules are the cube subtotals of those counts. The minimum support limits the number of rules per
feature subset, so all steps after the aggregation work on a table of bounded size.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    col,
    every,
    explode,
    grouping_id,
    isnotnull,
    lit,
    posexplode,
    sequence,
    struct,
    try_divide,
    when,
)

from purser.plans.manifest.features import load_observed_passengers
from purser.sources.scratch import checkpoint_observed, checkpoint_summary

RULE_FEATURES = (
    "sex",
    "pclass",
    "embarked",
    "age_group",
    "fare_group",
    "deck",
    "title",
    "family_size",
)
MIN_SUPPORT = Fraction(1, 200)
MIN_CONFIDENCE = Fraction(4, 5)


def mine_rules(observed: DataFrame) -> DataFrame:
    """Return frequent, confident rules whose confidence exceeds that of every generalization."""
    counts = observed.groupBy(*RULE_FEATURES).agg(
        F.count("*").alias("passengers"), F.sum("survived").alias("lived")
    )
    base_counts, metrics = checkpoint_observed(
        counts, rows=F.sum("passengers"), lived=F.sum("lived")
    )
    row_count = metrics["rows"] or 0
    survivor_count = metrics["lived"] or 0

    support = col("hits")
    passengers = col("passengers")
    feature_mask = sum(
        isnotnull(name).cast("int") * (1 << bit)
        for bit, name in enumerate(RULE_FEATURES)
    )
    outcome_counts = posexplode(array(passengers - col("lived"), "lived"))
    frequent = checkpoint_summary(
        base_counts.cube(*RULE_FEATURES)
        .agg(
            *[F.sum(name).alias(name) for name in ("passengers", "lived")],
            _wildcard_count()
        )
        .withColumn("demands", feature_mask)
        # Drop groups where a null feature is a missing value rather than a cube wildcard.
        .filter(bit_count("demands") + col("open_traits") == len(RULE_FEATURES))
        .select(
            *RULE_FEATURES,
            "demands",
            passengers,
            outcome_counts.alias("survived", "hits")
        )
        .filter(_meets_threshold(support, lit(row_count), MIN_SUPPORT))
    )

    rules = frequent.filter(
        (col("demands") > 0) & _meets_threshold(support, passengers, MIN_CONFIDENCE)
    )
    subset_features = [
        when(bit_get("subset", lit(bit)) == 1, col(name)).alias(name)
        for bit, name in enumerate(RULE_FEATURES)
    ]
    generalizations = (
        rules.withColumn("subset", explode(sequence(lit(0), col("demands") - 1)))
        .filter(col("subset").bitwiseAND(col("demands")) == col("subset"))
        .withColumn("form", struct("survived", *subset_features))
    )
    # A generalization has at least the rule's support, so it is always in `frequent`.
    generalization_counts = frequent.select(
        struct("survived", *RULE_FEATURES),
        _to_decimal(support),
        _to_decimal(passengers),
    ).toDF("form", "form_hits", "form_passengers")
    is_more_confident = _to_decimal(support) * col("form_passengers") > col(
        "form_hits"
    ) * _to_decimal(passengers)
    outcome_total = when(col("survived") == 1, survivor_count).otherwise(
        row_count - survivor_count
    )
    return (
        generalizations.join(generalization_counts, "form")
        .groupBy(
            "survived",
            *RULE_FEATURES,
            bit_count("demands").alias("conditions"),
            passengers,
            support
        )
        .agg(every(is_more_confident).alias("beats_all"))
        .filter("beats_all")
        .drop("beats_all")
        .withColumn("confidence", support / passengers)
        .withColumn("lift", try_divide(col("confidence") * row_count, outcome_total))
    )


def survival_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feature combinations that predict an observed outcome with at least 80% confidence."""
    return mine_rules(load_observed_passengers(spark, data_dir).filter("is_observed"))


def _wildcard_count() -> Column:
    return bit_count(grouping_id()).alias("open_traits")


def _meets_threshold(count: Column, total: Column, threshold: Fraction) -> Column:
    return (
        _to_decimal(count) * threshold.denominator
        >= _to_decimal(total) * threshold.numerator
    )


def _to_decimal(count: Column) -> Column:
    """Cast a count to decimal, since the product of two counts can overflow 64 bits."""
    return count.cast("decimal(18, 0)")
