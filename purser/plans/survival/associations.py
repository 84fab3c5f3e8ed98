"""Feature associations with survival and pairwise correlations between numeric columns."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    corr,
    count,
    inline,
    isnull,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from purser.functions.statistics import clamp
from purser.operators.joins import with_group_aggregates
from purser.operators.reshape import fill_missing_keys
from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import process_passengers, with_features
from purser.plans.manifest.report import REPORT_GROUPS
from purser.plans.survival.breakdowns import UNREPORTED_FEATURES, outcome_counts
from purser.sources.scratch import checkpoint, checkpoint_summary

CATEGORICAL_COLUMNS = REPORT_GROUPS + UNREPORTED_FEATURES
NUMERIC_COLUMNS = (
    "survived",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
    "family_size",
    "is_alone",
)


def associations(processed: DataFrame) -> DataFrame:
    """Compute each categorical feature's association with survival, using only 0/1 outcomes."""
    passengers = col("passengers")
    survivors = col("survived_count")
    rate = col("rate")
    counts = checkpoint_summary(outcome_counts(processed, CATEGORICAL_COLUMNS))
    categories = with_group_aggregates(
        counts, ["feature"], rate=F.sum(survivors) / F.sum(passengers)
    )

    # A category's two contingency cells have the same squared residual, so they combine into one term.
    term = try_divide(
        F.pow(survivors - passengers * rate, 2), passengers * rate * (1 - rate)
    )
    chi_square = when(count("*") > 1, F.sum(term))
    feature_stats = categories.groupBy("feature").agg(
        F.sum(passengers).alias("passengers"),
        count("*").alias("categories"),
        chi_square.alias("chi_square"),
        clamp(sqrt(chi_square / F.sum(passengers)), 0.0, 1.0).alias("cramers_v"),
    )
    expected_keys = [(name,) for name in CATEGORICAL_COLUMNS]
    return fill_missing_keys(
        feature_stats, ["feature"], expected_keys, zeros=["passengers", "categories"]
    )


def correlations(processed: DataFrame) -> DataFrame:
    """Compute the correlation of each pair of numeric columns; null if either column is constant."""
    numeric_df = checkpoint(
        processed.select(*[col(name).cast("double") for name in NUMERIC_COLUMNS])
    )
    # Collect one row per null pattern, which is enough to derive each pair's row count and ranges.
    ranges = [struct(F.min(name), F.max(name)).alias(name) for name in NUMERIC_COLUMNS]
    by_null_pattern = numeric_df.groupBy(*map(isnull, NUMERIC_COLUMNS))
    patterns = by_null_pattern.agg(count("*").alias("rows"), *ranges).collect()

    def build_pair_stats(*pair: str) -> Column:
        complete_patterns = [
            row for row in patterns if all(row[name][0] is not None for name in pair)
        ]
        extrema = {
            name: {bound for row in complete_patterns for bound in row[name]}
            for name in pair
        }
        correlation = lit(None).cast("double")
        if all(len(bounds) > 1 for bounds in extrema.values()):
            # Correlation is scale-invariant; rescale to prevent overflow when squaring.
            scaled = [
                col(name) / max(map(abs, bounds)) for name, bounds in extrema.items()
            ]
            correlation = clamp(corr(*scaled), -1.0, 1.0)
        return struct(
            *[
                lit(name).alias(alias)
                for name, alias in zip(pair, ("column_a", "column_b"))
            ],
            lit(sum(row.rows for row in complete_patterns))
            .cast("bigint")
            .alias("pair_rows"),
            correlation.alias("correlation"),
        )

    pair_stats = array(
        *[build_pair_stats(*pair) for pair in combinations(NUMERIC_COLUMNS, 2)]
    )
    return numeric_df.agg(pair_stats.alias("pairs")).select(inline("pairs"))


def survival_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each categorical feature against survival."""
    return associations(process_passengers(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between numeric columns, using rows where both are non-null."""
    cleaned = load_cleaned_passengers(spark, data_dir, through="fare")
    return correlations(with_features(cleaned, ["family_size", "is_alone"]))
