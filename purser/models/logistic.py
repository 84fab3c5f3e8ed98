"""Logistic regression on observed survival outcomes, with cross-validation."""

from collections import Counter
from statistics import fmean

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    greatest,
    lit,
    log1p,
    pmod,
    try_divide,
)
from pyspark.sql.types import StructType

from purser.functions.features import flag, log_scale
from purser.operators.logistic import LogisticSpec, fit_logistic
from purser.operators.ranking import with_running_totals
from purser.operators.reshape import literal_table
from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import CHILD_AGE_LIMIT, mark_observed, with_features
from purser.schema import ID
from purser.sources.scratch import checkpoint_summary

PENALTY = 0.001
CANDIDATE_PENALTIES = (0.001, 0.01, 0.1)
FOLDS = 5


def terms() -> dict[str, Column]:
    """Return the model terms as expressions over the processed passenger columns."""
    return {
        "intercept": lit(1),
        "female": flag(col("sex") == "female"),
        "first_class": flag(col("pclass") == 1),
        "second_class": flag(col("pclass") == 2),
        "child": flag(col("age") < CHILD_AGE_LIMIT),
        "alone": flag(col("is_alone") == 1),
        "large_family": flag(col("family_size") > 4),
        "age_decades": col("age") / 10,
        "log_fare": log_scale(col("fare")),
    }


class TrainingSet:
    """Observed passengers, pre-aggregated into counts by model terms, outcome and fold."""

    def __init__(self, passengers_df: DataFrame):
        term_cols = terms()
        self.terms = list(term_cols)
        fold = pmod(ID, lit(FOLDS)).cast("int").alias("fold")
        observed_df = passengers_df.filter("is_observed").withColumns(term_cols)
        self.rows = checkpoint_summary(
            observed_df.groupBy("survived", fold, *self.terms).count()
        )
        self._counts = self.rows.groupBy("fold", "survived").sum("count").collect()

    def fold_sizes(self) -> Counter:
        """Return the row count of each non-empty fold."""
        return sum(
            (Counter({fold: count}) for fold, _, count in self._counts), Counter()
        )

    def fit(self, specs: list[LogisticSpec]) -> dict[LogisticSpec, np.ndarray]:
        """Fit the specs whose training rows contain both classes and return their coefficients."""
        valid_specs = [
            spec
            for spec in specs
            if len({row.survived for row in self._counts if row.fold != spec.held_out})
            == 2
        ]
        if not valid_specs:
            return {}
        coefficients = fit_logistic(
            self.rows, "survived", "fold", self.terms, valid_specs, "count"
        )
        return dict(zip(valid_specs, coefficients))

    def evaluate(
        self, models: dict[LogisticSpec, np.ndarray]
    ) -> dict[LogisticSpec, tuple]:
        """Return the mean log loss and exact AUC of each model on its held-out fold."""
        schema = StructType.fromDDL("penalty double, fold int, weights array<double>")
        weight_rows = [(*spec, weights.tolist()) for spec, weights in models.items()]
        # Safe to broadcast: one row per model, regardless of data size.
        weights = literal_table(self.rows.sparkSession, weight_rows, schema)
        logit = sum(
            col("weights")[index] * col(name) for index, name in enumerate(self.terms)
        )
        survivors = col("count") * col("survived")
        counts_df = (
            self.rows.join(broadcast(weights), "fold")
            .groupBy("penalty", "fold", logit.alias("score"))
            .agg(
                F.sum(survivors).alias("lived"),
                F.sum(col("count") - survivors).alias("died"),
            )
        )

        score = col("score")
        lived = col("lived")
        died = col("died")
        softplus = greatest(score, lit(0.0)) + log1p(exp(-F.abs(score)))
        log_loss = F.sum((lived + died) * softplus - lived * score) / F.sum(
            lived + died
        )
        # Count survivor/non-survivor pairs where the survivor scores higher; ties count as half.
        concordant_pairs = F.sum(lived * (col("running_died") - died / 2))
        auc = try_divide(try_divide(concordant_pairs, F.sum(lived)), F.sum(died))
        ranked_df = with_running_totals(
            counts_df, ["score"], ["died"], ["penalty", "fold"]
        )
        metrics = ranked_df.groupBy("penalty", "fold").agg(log_loss, auc).collect()
        return {LogisticSpec(*row[:2]): row[2:] for row in metrics}


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Load the passengers with observed outcomes from `data_dir` as a training set."""
    cleaned_df = load_cleaned_passengers(spark, data_dir, through="fare")
    return TrainingSet(
        mark_observed(with_features(cleaned_df, ["family_size", "is_alone"]))
    )


def survival_logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted effects of sex, class, age, family and fare on the odds of survival."""
    training_set = load_training_set(spark, data_dir)
    spec = LogisticSpec(PENALTY)
    models = training_set.fit([spec])
    coefficients = models[spec].tolist() if models else [None] * len(training_set.terms)
    num_rows = training_set.fold_sizes().total()
    rows = [
        (term, coef, num_rows) for term, coef in zip(training_set.terms, coefficients)
    ]
    schema = StructType.fromDDL("term string, coefficient double, training_rows bigint")
    return literal_table(spark, rows, schema)


def survival_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the logistic model for three candidate penalties."""
    training_set = load_training_set(spark, data_dir)
    fold_sizes = training_set.fold_sizes()
    specs = [
        LogisticSpec(penalty, fold)
        for penalty in CANDIDATE_PENALTIES
        for fold in fold_sizes
    ]
    metrics = training_set.evaluate(training_set.fit(specs))

    def mean_loss(penalty: float) -> float:
        return fmean(
            loss for spec, (loss, _) in metrics.items() if spec.penalty == penalty
        )

    evaluated_penalties = sorted({spec.penalty for spec in metrics}, reverse=True)
    best_penalty = min(evaluated_penalties, key=mean_loss, default=None)
    rows = [
        (
            *spec,
            fold_sizes[spec.held_out],
            *metrics.get(spec, (None, None)),
            spec.penalty == best_penalty,
        )
        for spec in sorted(specs)
    ]
    schema = StructType.fromDDL(
        "penalty double, fold int, test_rows bigint, log_loss double, auc double, is_best boolean"
    )
    return literal_table(spark, rows, schema)
