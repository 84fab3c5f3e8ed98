"""Survival metrics by additional dimensions.

Each breakdown takes processed passengers, either read from a stored table or built from raw inputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, col, count, explode, expr, grouping

from purser.functions.features import join_matching_names
from purser.functions.statistics import percent, wilson_interval
from purser.functions.words import ascii_words
from purser.operators.frequencies import aggregate_marginals
from purser.operators.kpis import group_kpis
from purser.operators.ranking import with_running_totals
from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import process_passengers
from purser.plans.manifest.report import SURVIVAL_KPIS, SURVIVAL_KPIS_WITH_MEANS

CUBE_COLUMNS = ("sex", "pclass", "age_group", "embarked")
UNREPORTED_FEATURES = ("deck", "fare_group", "is_alone")


def outcome_counts(processed: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count passengers and survivors per feature and value, using only 0/1 outcomes."""
    count_exprs = [
        count("*").alias("passengers"),
        F.sum("survived").alias("survived_count"),
    ]
    return aggregate_marginals(
        processed.filter(col("survived").isin(0, 1)), features, count_exprs
    ).select(
        col("column_name").alias("feature"),
        "group_value",
        "passengers",
        "survived_count",
    )


def by_every_combination(processed: DataFrame) -> DataFrame:
    """Compute survival metrics for every grouping set of the cube, identified by `grouped_by`.

    Pre-aggregates at the finest grain, so each passenger is aggregated once instead of 16 times.
    """
    pre_aggregated = processed.groupBy(*CUBE_COLUMNS).agg(
        *SURVIVAL_KPIS_WITH_MEANS.tallies()
    )
    grouped_by = join_matching_names(
        {name: grouping(name) == 0 for name in CUBE_COLUMNS}
    )
    cube = pre_aggregated.cube(*CUBE_COLUMNS).agg(
        *SURVIVAL_KPIS_WITH_MEANS.from_tallies(), grouped_by.alias("grouped_by")
    )
    return cube.select("grouped_by", *cube.columns[:-1]).replace(
        "", "all", "grouped_by"
    )


def by_unreported_features(processed: DataFrame) -> DataFrame:
    """Compute survival rates and confidence intervals for the features without a report table."""
    survivors = col("survived_count")
    passengers = col("passengers")
    lower_bound, upper_bound = wilson_interval(survivors, passengers)
    return outcome_counts(processed, UNREPORTED_FEATURES).withColumns(
        {
            "survival_rate_percent": percent(survivors, passengers),
            "low_percent": lower_bound * 100,
            "high_percent": upper_bound * 100,
        }
    )


def by_fare_decile(processed: DataFrame) -> DataFrame:
    """Compute survival metrics per fare decile, assigned by the exact count of strictly lower fares."""
    fare_totals = processed.groupBy("fare").agg(*SURVIVAL_KPIS.tallies())
    decile = expr("1 + 10 * (running_rows - rows) div total_rows").cast("int")
    return (
        with_running_totals(fare_totals, ["fare"], ["rows"])
        .groupBy(decile.alias("decile"))
        .agg(
            F.min("fare").alias("min_fare"),
            F.max("fare").alias("max_fare"),
            *SURVIVAL_KPIS.from_tallies(),
        )
    )


def by_name_word(processed: DataFrame) -> DataFrame:
    """Compute survival metrics per word, counting a passenger once per distinct word in their name."""
    word = explode(array_distinct(ascii_words(col("name"))))
    return group_kpis(
        processed.withColumn("word", word), ["word"], SURVIVAL_KPIS_WITH_MEANS
    )


def survival_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a survival cube over sex, class, age group and port, including all subtotals."""
    return by_every_combination(process_passengers(spark, data_dir))


def survival_by_derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival rates by deck, fare group and `is_alone`, with 95% Wilson intervals."""
    return by_unreported_features(process_passengers(spark, data_dir))


def survival_by_fare_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics by fare decile. Tied fares share a decile, so sizes may vary."""
    return by_fare_decile(load_cleaned_passengers(spark, data_dir, through="fare"))


def name_word_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics for each word that occurs in passenger names."""
    return by_name_word(load_cleaned_passengers(spark, data_dir, through="fare"))
