"""Survival prediction, a better source of labels than the baseline that only women survive."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, floor, lit, struct

from purser.functions.features import flag, round_to_step, log_scale
from purser.functions.statistics import clamp, hashed_uniform, wilson_interval
from purser.plans.manifest.features import load_observed_passengers
from purser.plans.manifest.report import REPORT_GROUPS
from purser.schema import AGE_RANGE, HEADERS, ID
from purser.sources.csv_files import write_csv
from purser.sources.scratch import checkpoint, checkpoint_summary, scratch_folder

# Categorical features are used individually and in these crosses. Feature hashing avoids collecting
# a vocabulary and tolerates values that were not seen in training.
CATEGORICAL_FEATURES = (*REPORT_GROUPS, "fare_group", "deck")
FEATURE_CROSSES = (("sex", "pclass"), ("sex", "age_group"), ("pclass", "age_group"))
HASH_BUCKETS = 1 << 13

AGE_STEP = 10.0
LOG_FARE_STEP = 1.0
PENALTY = 0.002

HELD_OUT_SHARE = 0.2
CALIBRATION_BANDS = 10


def fit_survival_model(
    training_df: DataFrame, model_dir: str
) -> LogisticRegressionModel | None:
    """Fit a model on processed passengers with 0/1 outcomes and save it to `model_dir`.

    Passengers with identical features are pre-aggregated, so the solver's dozens of iterations scan
    counts rather than individual rows. Return None if the input is empty.
    """
    numeric_cols = _numeric_features()
    counts_df = (
        training_df.withColumns(numeric_cols)
        .groupBy("survived", *CATEGORICAL_FEATURES, *numeric_cols)
        .count()
    )
    checkpointed_df = checkpoint_summary(counts_df)
    if checkpointed_df.isEmpty():
        return None
    regression = LogisticRegression(
        labelCol="survived",
        weightCol="count",
        family="binomial",
        regParam=PENALTY,
        tol=1e-4,
    )
    regression.fit(_with_feature_vector(checkpointed_df)).write().overwrite().save(
        model_dir
    )
    # Reloading drops the training summary, which holds the session and can't be sent to tasks.
    return LogisticRegressionModel.load(model_dir)


def with_predictions(df: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Add the survival `probability` and the `predicted` outcome; both are null without a model."""
    if model is None:
        scored_df = df
        probability = lit(None).cast("double")
    else:
        scored_df = model.transform(
            _with_feature_vector(df.withColumns(_numeric_features()))
        )
        probability = vector_to_array("probability")[1]
    return scored_df.select(*df.columns, probability.alias("probability")).withColumn(
        "predicted", (col("probability") >= 0.5).cast("int")
    )


def write_label_file(predictions_df: DataFrame, output_dir: str) -> int:
    """Overwrite `output_dir` with predicted labels for the merge job and return the row count."""
    labels_df = predictions_df.select(ID, "predicted").toDF(
        HEADERS[ID], HEADERS["survived"]
    )
    return write_csv(labels_df, output_dir)


def prepare_for_scoring(passengers_df: DataFrame) -> DataFrame:
    """Drop free-text columns and rows with a null id, then checkpoint the result."""
    return checkpoint(passengers_df.dropna(subset=ID).drop("name", "ticket", "cabin"))


def is_held_out() -> Column:
    """Return whether a passenger is in the holdout set. The split depends only on the id."""
    return hashed_uniform(col(ID)) < HELD_OUT_SHARE


def predict_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the observed outcomes and predict a survival probability for every passenger.

    The `purser.jobs.maintenance.predict` job persists the model for later runs and writes
    predictions for unlabelled passengers as a label file.
    """
    passengers_df = prepare_for_scoring(load_observed_passengers(spark, data_dir))
    model = fit_survival_model(
        passengers_df.filter("is_observed"), scratch_folder(spark, "model")
    )
    return with_predictions(passengers_df, model).select(
        ID, col("is_observed").alias("is_training"), "probability", "predicted"
    )


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate probability calibration on held-out passengers with observed outcomes.

    Return one row per probability band of width 0.1, with the observed survival rate, its 95%
    confidence interval, and error counts for the model and the baseline that only women survive.
    """
    observed_df = prepare_for_scoring(
        load_observed_passengers(spark, data_dir).filter("is_observed")
    )
    model = fit_survival_model(
        observed_df.filter(~is_held_out()), scratch_folder(spark, "model")
    )
    scored_df = with_predictions(observed_df.filter(is_held_out()), model)

    band = clamp(
        floor(col("probability") * CALIBRATION_BANDS) + 1, 1, CALIBRATION_BANDS
    )
    survived = col("survived")
    low, high = wilson_interval(F.sum(survived), count("*"))
    calibration_df = scored_df.groupBy(band.cast("int").alias("band")).agg(
        count("*").alias("passengers"),
        avg("probability").alias("mean_probability"),
        avg(survived).alias("survival_rate"),
        low.alias("low"),
        high.alias("high"),
        count_if(col("predicted") != survived).alias("model_errors"),
        count_if(flag(col("sex") == "female") != survived).alias("sex_rule_errors"),
    )
    return calibration_df.dropna(subset="mean_probability")


def _numeric_features() -> dict[str, Column]:
    return {
        "rough_age": round_to_step(clamp(col("age"), *AGE_RANGE), AGE_STEP),
        "rough_log_fare": round_to_step(log_scale(col("fare")), LOG_FARE_STEP),
    }


def _with_feature_vector(df: DataFrame) -> DataFrame:
    groups = [*[(name,) for name in CATEGORICAL_FEATURES], *FEATURE_CROSSES]
    string_cols = {
        f"text_{'_'.join(names)}": struct(*names).cast("string") for names in groups
    }
    input_cols = [*string_cols, *_numeric_features()]
    hasher = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=HASH_BUCKETS
    )
    return hasher.transform(df.withColumns(string_cols))
