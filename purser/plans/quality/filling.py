"""Impact analysis of single-value imputation, and age imputation by group median."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    hypot,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from purser.functions.statistics import safe_moment
from purser.operators.frequencies import value_counts
from purser.operators.imputation import DEFAULT_NUMBER
from purser.operators.joins import lookup
from purser.operators.quantiles import medians
from purser.plans.manifest.cleaning import (
    MEDIAN_IMPUTED_COLUMNS,
    impute_and_standardize,
    fit_manifest_fill_values,
    load_raw_passengers,
    parse_raw_values,
    typed_passengers,
)
from purser.plans.manifest.features import title, with_features
from purser.plans.manifest.merging import load_inputs
from purser.schema import ID
from purser.sources.scratch import checkpoint_summary

# Grouping keys for median age imputation, from most to least specific.
AGE_IMPUTATION_KEYS = {"class_title": ("pclass", "title"), "class": ("pclass",)}

# Maps each imputed column to the grouping column derived from it.
IMPUTED_GROUP_COLUMNS = {
    "age": "age_group",
    "fare": "fare_group",
    "cabin": "deck",
    "embarked": "embarked",
}


def filled_share_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of imputed rows in each age group, fare group, deck and port.

    All nulls in a column get the same fill value and fall into one group, which can bias that
    group's survival rate. Includes every row of both passenger tables.
    """
    typed = parse_raw_values(load_raw_passengers(spark, data_dir))
    flagged = typed.withColumns(
        {f"no_{name}": isnull(name) for name in IMPUTED_GROUP_COLUMNS}
    )
    imputed = with_features(
        impute_and_standardize(
            flagged, fit_manifest_fill_values(load_inputs(spark, data_dir))
        )
    )
    group_structs = [
        struct(col(group).alias("value"), col(f"no_{name}").alias("is_filled")).alias(
            group
        )
        for name, group in IMPUTED_GROUP_COLUMNS.items()
    ]
    is_imputed = col("place.is_filled")
    survived = col("survived")
    return (
        imputed.select(survived, *group_structs)
        .unpivot("survived", list(IMPUTED_GROUP_COLUMNS.values()), "feature", "place")
        .groupBy("feature", col("place.value").alias("group_value"))
        .agg(
            count_if(~is_imputed).alias("given_rows"),
            count_if(is_imputed).alias("filled_rows"),
            (count_if(is_imputed) / count("*")).alias("filled_share"),
            (avg(when(~is_imputed, survived)) * 100).alias("given_survival_percent"),
            (avg(when(is_imputed, survived)) * 100).alias("filled_survival_percent"),
        )
    )


def imputation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean and standard deviation of age and fare by class, before and after imputation."""
    typed = typed_passengers(spark, data_dir)
    fill_values = medians(
        value_counts(typed, MEDIAN_IMPUTED_COLUMNS), ["column_name"], "fill_value"
    )
    observed_stats = (
        typed.unpivot("pclass", list(MEDIAN_IMPUTED_COLUMNS), "column_name", "value")
        .groupBy("column_name", "pclass")
        .agg(
            count("value").alias("given_rows"),
            count_if(col("value").isNull()).alias("filled_rows"),
            safe_moment(avg, col("value")).alias("mean_before"),
            safe_moment(stddev_samp, col("value")).alias("sd_before"),
        )
    )

    # Imputed values form a second sample with zero variance, so the combined statistics are exact.
    n_observed = col("given_rows")
    n_imputed = col("filled_rows")
    fill_value = col("fill_value")
    mean_diff = coalesce(col("mean_before") - fill_value, lit(0.0))
    observed_share = n_observed / (n_observed + n_imputed)
    dof = n_observed + n_imputed - 1
    within_sd = zeroifnull(col("sd_before") * sqrt(try_divide(n_observed - 1, dof)))
    between_sd = mean_diff * sqrt(try_divide(observed_share * n_imputed, dof))
    return (
        lookup(observed_stats, fill_values, ["column_name"])
        .fillna(DEFAULT_NUMBER, ["fill_value"])
        .select(
            "column_name",
            "pclass",
            fill_value,
            n_observed,
            n_imputed,
            "mean_before",
            "sd_before",
            (fill_value + mean_diff * observed_share).alias("mean_after"),
            hypot(within_sd, between_sd).alias("sd_after"),
        )
    )


def impute_age_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute age with the median by class and title, falling back to the class, then overall median."""
    passengers = typed_passengers(spark, data_dir).select(
        "source", ID, "pclass", title().alias("title"), col("age").alias("given")
    )
    counts = checkpoint_summary(
        value_counts(passengers, ["given"], by=["pclass", "title"])
    )
    for origin, group_keys in AGE_IMPUTATION_KEYS.items():
        passengers = lookup(passengers, medians(counts, group_keys, origin), group_keys)

    candidates = {origin: col(origin) for origin in ("given", *AGE_IMPUTATION_KEYS)}
    candidates["overall"] = lit(medians(counts).first().median).cast("double")
    candidates["default"] = lit(DEFAULT_NUMBER)
    origin_exprs = [when(age.isNotNull(), origin) for origin, age in candidates.items()]
    return passengers.select(
        "source",
        ID,
        "pclass",
        "title",
        coalesce(*candidates.values()).alias("age"),
        coalesce(*origin_exprs).alias("age_origin"),
    )
