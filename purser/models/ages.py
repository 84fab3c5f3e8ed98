"""Age estimation from title, class, family and fare.

The model uses a few low-cardinality features. Passengers with identical features are pre-aggregated
into one group, so fitting scans the input once and all later steps run on the aggregates.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, count, lit

from purser.functions.features import flag, round_to_step, log_scale
from purser.functions.statistics import clamp, weighted_mean
from purser.operators.joins import lookup
from purser.plans.manifest.cleaning import typed_passengers
from purser.plans.manifest.features import title
from purser.schema import AGE_RANGE, ID
from purser.sources.scratch import checkpoint_with_size, checkpoint_summary

MAX_RELATIVES = 10
LOG_FARE_STEP = 0.25

# Categorical columns are encoded as their mean age, which works at any cardinality.
MEAN_ENCODED_COLUMNS = ("title", "pclass")


def with_estimated_age(typed_df: DataFrame) -> DataFrame:
    """Add `estimated_age` from a least-squares fit on plausible ages, or 0 if there are none."""
    features = _build_features()
    features_df = typed_df.withColumns(features | {"title": title()})
    groups_df = checkpoint_summary(
        features_df.filter(col("age").between(*AGE_RANGE))
        .groupBy(*MEAN_ENCODED_COLUMNS, *features)
        .agg(count("*").alias("passengers"), avg("age").alias("age"))
    )
    mean_age = weighted_mean(col("age"), col("passengers"))
    global_mean_age = groups_df.agg(mean_age).first()[0]
    if global_mean_age is None:
        return typed_df.withColumn("estimated_age", lit(0.0))

    training_df = groups_df
    for name in MEAN_ENCODED_COLUMNS:
        means_df, size = checkpoint_with_size(
            groups_df.groupBy(name).agg(mean_age.alias(f"{name}_age"))
        )
        features_df, training_df = (
            lookup(df, means_df, [name], size=size) for df in (features_df, training_df)
        )
    estimate = _fit_least_squares(training_df, _terms(list(features), global_mean_age))
    return features_df.select(
        *typed_df.columns, clamp(estimate, *AGE_RANGE).alias("estimated_age")
    )


def impute_age_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's original age, model estimate, and age with nulls filled by the estimate."""
    return with_estimated_age(typed_passengers(spark, data_dir)).select(
        "source",
        ID,
        "age",
        "estimated_age",
        coalesce("age", "estimated_age").alias("filled_age"),
    )


def _build_features() -> dict[str, Column]:
    def clamp_relatives(name: str) -> Column:
        return coalesce(clamp(col(name), 0, MAX_RELATIVES), lit(0))

    return {
        "female": flag(col("sex") == "female"),
        "siblings": clamp_relatives("sibsp"),
        "parents": clamp_relatives("parch"),
        "with_parents": flag(col("parch") > 0),
        "log_fare": coalesce(
            round_to_step(log_scale(col("fare")), LOG_FARE_STEP), lit(0.0)
        ),
    }


def _terms(feature_names: list[str], global_mean_age: float) -> dict[str, Column]:
    class_age = coalesce("pclass_age", lit(global_mean_age))
    title_age = coalesce("title_age", class_age)
    main_effects = {"class_age": class_age} | {
        name: col(name) for name in feature_names
    }
    # Effects can vary by title: relatives aboard suggest a younger Miss but an older Mrs.
    interactions = {
        f"{name}_by_title": value * title_age for name, value in main_effects.items()
    }
    return {"title_age": title_age} | main_effects | interactions


def _fit_least_squares(groups_df: DataFrame, terms: dict[str, Column]) -> Column:
    """Fit group mean ages by weighted least squares and return the prediction expression."""
    assembler = VectorAssembler(inputCols=list(terms), outputCol="features")
    regression = LinearRegression(
        labelCol="age", weightCol="passengers", solver="normal", regParam=1e-6
    )
    model = regression.fit(assembler.transform(groups_df.withColumns(terms)))
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * term for weight, term in zip(weights, terms.values())),
        model.intercept,
    )
