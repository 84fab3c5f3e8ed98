"""Tests for fitted models against reference solutions, simple baselines and held-out data."""

from collections import defaultdict
from math import log1p
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from purser.models.ages import impute_age_learned, with_estimated_age
from purser.models.importance import FEATURES, survival_feature_importance
from purser.models.logistic import survival_cross_validation, survival_logistic_model
from purser.models.multiple_imputation import (
    draw_imputations,
    multiple_imputation_stats,
    build_pooled_report,
)
from purser.models.prediction import (
    is_held_out,
    predict_survival,
    prediction_calibration,
)
from purser.models.segments import passenger_segments
from purser.plans.fares.distribution import fare_outlier_clipping
from purser.plans.manifest.cleaning import merge_and_clean, typed_passengers
from purser.plans.manifest.features import with_features
from purser.plans.manifest.merging import load_inputs
from purser.plans.quality.filling import imputation_impact
from purser.plans.survival.associations import feature_correlations
from tests.compare import assert_same_rows, statement_rows
from tests.tables import passenger, write_data_folder


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def filled_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def no_survivor_dir(tmp_path_factory):
    rows = [passenger(key, survived="0", age=None) for key in range(4)]
    return write_data_folder(
        tmp_path_factory.mktemp("no-survivor"), passengers_labelled=rows
    )


def load_labelled_rows(data_dir):
    typed = statement_rows("typed_passengers", data_dir)
    excluded = {row.passenger_id for row in typed if row.source == "unlabelled"} | {
        None
    }
    processed = statement_rows("process_passengers", data_dir)
    return [
        row
        for row in processed
        if row.survived in (0, 1) and row.passenger_id not in excluded
    ]


def compute_group_mean_mse(keys, values):
    """Return the mean squared error of predicting each value with its group mean."""
    groups = defaultdict(list)
    for key, value in zip(keys, values):
        groups[key].append(value)
    return sum(np.var(group) * len(group) for group in groups.values()) / len(values)


def build_features_and_labels(rows):
    def to_features(row):
        flags = (
            row.sex == "female",
            row.pclass == 1,
            row.pclass == 2,
            row.age < 13,
            row.is_alone,
        )
        return (
            1,
            *flags,
            (row.family_size or 0) > 4,
            row.age / 10,
            log1p(max(row.fare, 0)),
        )

    return np.array(list(map(to_features, rows))), np.array(
        [row.survived for row in rows]
    )


def log_loss(x, y, weights, penalty=0.0):
    logits = x @ weights
    return (np.logaddexp(0, logits) - y * logits).mean() + penalty / 2 * (
        weights[1:] ** 2
    ).sum()


def fit_reference_logistic_regression(x, y, penalty):
    """Fit L2 logistic regression with a fixed Hessian bound (slow, but converges monotonically)."""
    ridge = penalty * np.diag([0] + [1] * (x.shape[1] - 1))
    inverse_bound = np.linalg.inv(x.T @ x / len(x) / 4 + ridge)
    weights = np.zeros(x.shape[1])
    for _ in range(400):
        errors = 1 / (1 + np.exp(-x @ weights)) - y
        weights -= inverse_bound @ (errors @ x / len(x) + ridge @ weights)
    return weights


def test_logistic_model_minimises_regularised_log_loss(spark, filled_dir):
    x, y = build_features_and_labels(load_labelled_rows(filled_dir))
    model = survival_logistic_model(spark, filled_dir).collect()
    weights = np.array([row.coefficient for row in model])
    assert {row.training_rows for row in model} == {len(y)}
    assert (
        log_loss(x, y, weights, 0.001)
        <= log_loss(x, y, fit_reference_logistic_regression(x, y, 0.001), 0.001) + 1e-9
    )


def test_cross_validation_reports_out_of_fold_metrics(spark, filled_dir):
    rows = load_labelled_rows(filled_dir)
    (x, y), folds = build_features_and_labels(rows), np.array(
        [row.passenger_id % 5 for row in rows]
    )
    actual = survival_cross_validation(spark, filled_dir).collect()
    assert len(actual) == 15
    for row in actual:
        is_test = folds == row.fold
        weights = fit_reference_logistic_regression(
            x[~is_test], y[~is_test], row.penalty
        )
        scores = (x @ weights).round(10)
        score_diffs = np.subtract.outer(
            scores[is_test & (y == 1)], scores[is_test & (y == 0)]
        )
        assert row.test_rows == is_test.sum()
        assert row.log_loss == pytest.approx(
            log_loss(x[is_test], y[is_test], weights), rel=1e-4
        )
        assert row.auc == pytest.approx((np.sign(score_diffs).mean() + 1) / 2, rel=1e-4)

    def mean_loss(penalty):
        return fmean(row.log_loss for row in actual if row.penalty == penalty)

    best_penalty = min({row.penalty for row in actual}, key=mean_loss)
    assert all(row.is_best == (row.penalty == best_penalty) for row in actual)


def test_logistic_coefficients_and_metrics_are_null_for_single_class(
    spark, no_survivor_dir
):
    model = survival_logistic_model(spark, no_survivor_dir).drop("term")
    assert_same_rows(model, [(None, 4)] * 9)
    folds = survival_cross_validation(spark, no_survivor_dir).drop("penalty", "fold")
    assert_same_rows(folds, [(1, None, None, False)] * 12)


def test_predictions_outperform_sex_and_class_baseline(spark, filled_dir):
    training = load_labelled_rows(filled_dir)
    actual = predict_survival(spark, filled_dir).collect()
    all_ids = {
        row.passenger_id for row in statement_rows("clean_passengers", filled_dir)
    } - {None}
    training_ids = {row.passenger_id for row in training}
    assert_same_rows(
        [row[:2] for row in actual], [(key, key in training_ids) for key in all_ids]
    )
    assert all(0 <= p <= 1 and predicted == (p >= 0.5) for _, _, p, predicted in actual)

    probability_by_id = {row.passenger_id: row.probability for row in actual}
    errors = np.array(
        [probability_by_id[row.passenger_id] - row.survived for row in training]
    )
    groups = [(row.sex, row.pclass) for row in training]
    assert (errors**2).mean() < compute_group_mean_mse(
        groups, [row.survived for row in training]
    )
    assert abs(errors.mean()) < 0.01


def test_predictions_are_constant_for_single_class(spark, no_survivor_dir):
    predictions = predict_survival(spark, no_survivor_dir)
    assert_same_rows(predictions, [(key, True, 0.0, 0) for key in range(4)])


def test_probabilities_are_calibrated_on_held_out_data(spark, sample_dir):
    bands = prediction_calibration(spark, sample_dir).collect()
    held_out_count = sum(band.passengers for band in bands)
    assert held_out_count / len(load_labelled_rows(sample_dir)) == pytest.approx(
        0.2, abs=0.02
    )
    assert all(
        (band.band - 1) / 10 <= band.mean_probability <= band.band / 10
        for band in bands
    )
    assert all(band.low <= band.survival_rate <= band.high for band in bands)
    assert sum(band.low <= band.mean_probability <= band.high for band in bands) >= 8
    assert sum(band.model_errors for band in bands) < sum(
        band.sex_rule_errors for band in bands
    )


def test_age_model_outperforms_class_and_title_means(spark, filled_dir):
    typed = statement_rows("typed_passengers", filled_dir)
    actual = impute_age_learned(spark, filled_dir).collect()
    assert_same_rows(
        [r[:3] for r in actual], [(r.source, r.passenger_id, r.age) for r in typed]
    )
    for _, _, age, estimate, filled in actual:
        assert 0 <= estimate <= 100 and filled == (estimate if age is None else age)

    def filter_valid_ages(rows):
        return [row for row in rows if row.age is not None and 0 <= row.age <= 100]

    mse = fmean((row.estimated_age - row.age) ** 2 for row in filter_valid_ages(actual))
    group_imputed = statement_rows("impute_age_by_group", filled_dir)
    observed = filter_valid_ages(
        row for row in group_imputed if row.age_origin == "given"
    )
    for name in ("pclass", "title"):
        assert mse < compute_group_mean_mse(
            [row[name] for row in observed], [row.age for row in observed]
        )


def test_age_model_outperforms_constant_baseline_on_masked_ages(spark, sample_dir):
    typed = typed_passengers(spark, sample_dir).filter("age BETWEEN 0 AND 100")
    masked = typed.withColumns(
        {"truth": col("age"), "age": when(~is_held_out(), col("age"))}
    )
    held_out = (
        with_estimated_age(masked)
        .filter("age IS NULL")
        .select("truth", "estimated_age")
    )
    true_ages, estimates = np.array(held_out.collect()).T
    assert ((estimates - true_ages) ** 2).mean() < 0.8 * true_ages.var()


def test_estimated_age_is_zero_when_all_ages_are_null(spark, no_survivor_dir):
    ages = impute_age_learned(spark, no_survivor_dir).select(
        "estimated_age", "filled_age"
    )
    assert_same_rows(ages, [(0.0, 0.0)] * 4)


def test_segment_inertia_is_close_to_best_kmeans_restart(spark, filled_dir):
    actual = {
        row.passenger_id: row for row in passenger_segments(spark, filled_dir).collect()
    }
    rows = statement_rows("process_passengers", filled_dir)
    family_sizes = [1 if row.family_size is None else row.family_size for row in rows]
    raw = np.column_stack(
        [[(row.age, log1p(max(row.fare, 0))) for row in rows], family_sizes]
    )
    points = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    assert np.array([actual[row.passenger_id][1:4] for row in rows]) == pytest.approx(
        points
    )

    def squared_distances(centroids):
        return sum((p[:, None] - c) ** 2 for p, c in zip(points.T, centroids.T))

    def compute_centroids(segments):
        return np.array(
            [points[segments == label].mean(axis=0) for label in np.unique(segments)]
        )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(25):
            centroids = compute_centroids(squared_distances(centroids).argmin(axis=1))
        return squared_distances(centroids).min(axis=1).sum()

    segments = np.array([actual[row.passenger_id].segment for row in rows])
    assert set(segments) == {1, 2, 3, 4, 5}
    centroid_distances = squared_distances(compute_centroids(segments))
    assigned_distances = centroid_distances[np.arange(len(rows)), segments - 1]
    assert (assigned_distances <= centroid_distances.min(axis=1)).mean() >= 0.98
    assert assigned_distances.sum() <= 1.02 * min(
        map(compute_kmeans_inertia, range(30))
    )


def test_handles_values_that_overflow_when_squared(spark, tmp_path):
    rows = [
        passenger(k, survived=str(k % 2), age=str(k), fare=str(k % 7))
        for k in range(59)
    ]
    rows.append(passenger(59, survived="1", age="1e200", fare="1e200"))
    folder = write_data_folder(tmp_path, passengers_labelled=rows)

    [fare_stats] = fare_outlier_clipping(spark, folder).collect()
    assert (fare_stats.rounds, fare_stats.removed, fare_stats.max_fare) == (1, 1, 6)
    correlation = {
        row[:2]: row[3] for row in feature_correlations(spark, folder).collect()
    }
    assert correlation["age", "fare"] == pytest.approx(1)
    assert correlation["survived", "age"] == pytest.approx(59**-0.5)
    for row in imputation_impact(spark, folder).collect():
        assert (row.sd_before, row.sd_after) == pytest.approx([1e200 / 60**0.5] * 2)

    segments = sorted(passenger_segments(spark, folder).collect())
    assert segments[-1].age_z == pytest.approx(59**0.5)
    assert segments[-1].segment not in {row.segment for row in segments[:-1]}
    weights = [
        row.coefficient for row in survival_logistic_model(spark, folder).collect()
    ]
    assert log_loss(
        *build_features_and_labels(load_labelled_rows(folder)), np.array(weights), 0.001
    ) < np.log(2)
    losses = [
        row.log_loss for row in survival_cross_validation(spark, folder).collect()
    ]
    assert len(losses) == 15 and np.isfinite(losses).all()


def test_feature_importance_detects_predictive_rare_titles(spark, tmp_path):
    common = [(f"Common{key % 20}", key // 20 % 2) for key in range(2_000)]
    rare = [(f"Rare{key % 40}", key % 2) for key in range(1_200)]
    rows = [
        passenger(key, name=f"Avo, {title}. Bel", survived=str(outcome))
        for key, (title, outcome) in enumerate(common + rare)
    ]
    folder = write_data_folder(tmp_path, passengers_labelled=rows)
    top = min(survival_feature_importance(spark, folder).collect())
    assert (
        top.feature == "title" and top.permutation_loss > 5 * top.permutation_loss_error
    )


def test_imputation_samples_all_observed_cabins_and_ages(spark, tmp_path, either_size):
    decks = [
        deck
        for rank, deck in enumerate("ABCDEFGHIJKLMNOPQRST")
        for _ in range(25 - rank)
    ]
    donors = [
        passenger(k, cabin=f"{d}{k % 3}", age=str(40 + k % 9))
        for k, d in enumerate(decks)
    ]
    incomplete = [
        passenger(key, age=None, embarked=None) for key in range(1_000, 2_000)
    ]
    folder = write_data_folder(tmp_path, passengers_labelled=donors + incomplete)
    imputed = draw_imputations(
        merge_and_clean(load_inputs(spark, folder), fills=None)
    ).checkpoint()

    draws = imputed.filter("passenger_id >= 1000").collect()
    assert len(draws) == 5_000 and {row.embarked for row in draws} == {"H"}
    assert {row.cabin for row in draws} == {row["cabin"] for row in donors}
    assert {row.age for row in draws} == set(range(40, 49))
    pooled = {row[:3]: row for row in build_pooled_report(imputed).collect()}
    rarest = pooled["survival_by_deck", "T", "total_passengers"]
    assert rarest.standard_error > 1 and rarest.low < 6 * 1_310 / 310 < rarest.high


def test_random_forest_ranks_sex_and_pclass_above_embarked(spark, sample_dir):
    actual = {
        row.feature: row
        for row in survival_feature_importance(spark, sample_dir).collect()
    }
    ranked = sorted(actual.values())
    assert [row.importance for row in ranked] == sorted(
        row.importance for row in ranked
    )[::-1]
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert {row.feature for row in ranked[:2]} == {"sex", "title"}
    for name in ("sex", "pclass"):
        assert actual[name].permutation_loss > 3 * actual[name].permutation_loss_error
        assert actual[name].permutation_loss > 3 * actual["embarked"].permutation_loss
    baseline_loss = np.var([row.survived for row in load_labelled_rows(sample_dir)])
    assert ranked[0].held_out_loss < 0.8 * baseline_loss


@pytest.mark.parametrize("folder", ["awkward_dir", "no_survivor_dir", "empty_dir"])
def test_all_features_are_ranked_on_edge_case_inputs(spark, request, folder):
    actual = survival_feature_importance(
        spark, request.getfixturevalue(folder)
    ).collect()
    assert sorted(row.feature for row in actual) == sorted(FEATURES)


def test_pooled_estimates_recover_age_group_counts_with_masked_ages(spark, sample_dir):
    observed = merge_and_clean(load_inputs(spark, sample_dir), fills=None).dropna(
        subset="age"
    )
    masked = observed.withColumn("age", when(~is_held_out(), col("age")))
    pooled = {
        row[:3]: row.estimate
        for row in build_pooled_report(draw_imputations(masked)).collect()
    }
    for group, size in with_features(observed).groupBy("age_group").count().collect():
        estimate = pooled["survival_by_age_group", group, "total_passengers"]
        # Allow three standard deviations of the number of masked rows in the group.
        assert estimate == pytest.approx(size, abs=3 * (size * 0.25) ** 0.5)
