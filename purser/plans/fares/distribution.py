"""Quantiles, outliers and summary statistics for fare and age."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    get,
    lit,
    percentile_approx,
    posexplode,
    when,
)

from purser.operators.cleaning import cast_columns
from purser.operators.clipping import sigma_clip
from purser.operators.frequencies import value_counts
from purser.operators.joins import lookup
from purser.operators.labels import COPIES
from purser.operators.quantiles import approximate_medians, quantiles
from purser.operators.ranking import top_n
from purser.operators.reshape import fill_missing_keys
from purser.plans.manifest.cleaning import (
    MEDIAN_IMPUTED_COLUMNS,
    clean_passengers,
    typed_passengers,
)
from purser.plans.manifest.merging import load_inputs, merge_with_counts
from purser.schema import ID
from purser.sources.scratch import checkpoint_summary

QUARTILES = {"q1": Fraction(1, 4), "median": Fraction(1, 2), "q3": Fraction(3, 4)}
WHISKER_IQR_MULTIPLIER = 1.5
PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
TOP_FARES = 10

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 5_000


def age_fare_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of age and fare for each class, before imputation."""
    group_keys = ["column_name", "pclass"]
    counts = value_counts(
        typed_passengers(spark, data_dir), MEDIAN_IMPUTED_COLUMNS, by=["pclass"]
    )
    counts = checkpoint_summary(counts).dropna(subset="value")
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    whisker_length = WHISKER_IQR_MULTIPLIER * (q3 - q1)
    outlier_count = when(
        (value < q1 - whisker_length) | (value > q3 + whisker_length),
        col("occurrences"),
    )
    return (
        lookup(counts, quantiles(counts, group_keys, QUARTILES), group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("value_count").alias("value_count"),
            F.min(value).alias("minimum"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.max(value).alias("maximum"),
            F.sum(outlier_count.otherwise(0)).alias("outliers"),
        )
    )


def fill_medians_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate age and fare imputation medians from mergeable sketches, within 0.5% rank error."""
    merged = merge_with_counts(load_inputs(spark, data_dir))
    typed = cast_columns(merged, dict.fromkeys(MEDIAN_IMPUTED_COLUMNS, "double"))
    medians_df = approximate_medians(typed, MEDIAN_IMPUTED_COLUMNS, weight=col(COPIES))
    expected_keys = [(name,) for name in MEDIAN_IMPUTED_COLUMNS]
    return fill_missing_keys(
        medians_df, ["column_name"], expected_keys, zeros=["value_count", "median"]
    )


def fare_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven fare percentiles for each class and port, using one sketch per group."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    percentiles_df = (
        typed_passengers(spark, data_dir)
        .groupBy("pclass", "embarked")
        .agg(
            count("fare").alias("value_count"),
            percentile_approx("fare", probabilities, PERCENTILE_ACCURACY).alias(
                "fares"
            ),
        )
    )
    percentile = get(lit(list(PERCENTILES)), "index").alias("percentile")
    return percentiles_df.select(
        "*", posexplode("fares").alias("index", "fare")
    ).select("pclass", "embarked", percentile, "value_count", "fare")


def top_fares(cleaned: DataFrame) -> DataFrame:
    """Return the top passengers of each port and class by descending fare, breaking ties by ID."""
    order = [desc("fare"), asc_nulls_last(ID)]
    top = top_n(cleaned, order, TOP_FARES, by=["embarked", "pclass"])
    return top.select("embarked", "pclass", "position", ID, "name", "fare")


def top_fares_by_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-paying passengers of each port and class."""
    return top_fares(clean_passengers(spark, data_dir))


def fare_outlier_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fare statistics per class after removing outliers by iterative 3-sigma clipping."""
    counts = value_counts(typed_passengers(spark, data_dir), ["fare"], by=["pclass"])
    return sigma_clip(counts, ["pclass"]).select(
        "pclass",
        col("cuts").alias("rounds"),
        "kept",
        "removed",
        *[col(stat).alias(f"{stat}_fare") for stat in ("mean", "sd", "min", "max")],
    )
