"""Feature engineering: derive six features from cleaned passenger records."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from purser.functions.features import (
    bucketize,
    extract,
    first_char,
    flag,
    sum_with_constant,
)
from purser.operators.imputation import DEFAULT_TEXT
from purser.operators.ranking import sort_with_row_numbers
from purser.plans.manifest.cleaning import clean_passengers, load_cleaned_passengers
from purser.schema import FEATURE_TYPES, ID

# Captures the title between the comma after the surname and the next period.
TITLE_PATTERN = r",\s*([^.]+)\."

# Exclusive upper bounds and labels for each bucket. The last bucket is unbounded.
AGE_BOUNDS = (13, 18, 60)
AGE_GROUPS = ("Child", "Teen", "Adult", "Senior")
FARE_BOUNDS = (10, 50)
FARE_GROUPS = ("Low", "Medium", "High")
CHILD_AGE_LIMIT = AGE_BOUNDS[0]

PREVIEW_COLUMNS = (ID, "survived", "pclass", "sex", "age", *FEATURE_TYPES)


def title() -> Column:
    """Extract the title from `name`: an empty string if there is no match, null if `name` is null."""
    return extract(col("name"), TITLE_PATTERN)


def with_features(
    cleaned: DataFrame, feature_names: Iterable[str] = tuple(FEATURE_TYPES)
) -> DataFrame:
    """Add the given features (all six by default) to a batch or streaming DataFrame."""
    family_size = sum_with_constant([col("sibsp"), col("parch")], 1)
    features = {
        "family_size": family_size,
        "is_alone": flag(family_size == 1),
        "title": title(),
        "age_group": bucketize(col("age"), AGE_BOUNDS, AGE_GROUPS),
        "fare_group": bucketize(col("fare"), FARE_BOUNDS, FARE_GROUPS),
        "deck": first_char(col("cabin"), DEFAULT_TEXT),
    }
    return cleaned.withColumns({name: features[name] for name in feature_names})


def process_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned passengers with all derived features.

    The `purser.jobs.stages.process` job applies the same logic to stored data and writes the result.
    """
    return with_features(clean_passengers(spark, data_dir))


def mark_observed(passengers: DataFrame) -> DataFrame:
    """Add `is_observed` to `merge_and_clean` output: true for 0/1 outcomes that cannot be backfills."""
    is_observed = (
        col("survived").isin(0, 1) & col(ID).isNotNull() & ~col("is_unlabelled")
    )
    return passengers.withColumn("is_observed", is_observed.eqNullSafe(True))


def load_observed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and process the passengers in `data_dir`, adding the `is_observed` flag."""
    return mark_observed(with_features(load_cleaned_passengers(spark, data_dir)))


def build_preview(processed: DataFrame) -> DataFrame:
    """Select the preview columns, sort by ID (nulls first) and add row numbers."""
    return sort_with_row_numbers(processed.select(*PREVIEW_COLUMNS), [ID])


def sorted_passenger_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all processed passengers, sorted by ID with row numbers.

    The `purser.jobs.stages.export` job writes them to CSV files in this order.
    """
    return build_preview(process_passengers(spark, data_dir))
