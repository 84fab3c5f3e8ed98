"""Tests for the iterative operators against in-memory Python reference computations."""

import random
import statistics
from itertools import product

import numpy as np
import pytest

from purser.operators import kmeans as kmeans_module
from purser.operators.clipping import sigma_clip
from purser.operators.frequencies import value_counts
from purser.operators.kmeans import kmeans
from purser.operators.logistic import LogisticSpec, fit_logistic
from purser.operators.raking import rake
from tests.compare import assert_same_rows


def compute_clipped_stats(values, max_iterations):
    retained, iterations = values, 0
    while iterations < max_iterations and len(set(retained)) > 1:
        mean, sd = statistics.fmean(retained), statistics.stdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= 3 * sd]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    mean, sd = statistics.fmean(retained), (
        statistics.stdev(retained) if len(retained) > 1 else None
    )
    return (
        iterations,
        len(retained),
        len(values) - len(retained),
        mean,
        sd,
        min(retained),
        max(retained),
    )


@pytest.mark.usefixtures("either_size")
def test_sigma_clipping_stops_at_convergence_or_iteration_limit(frame):
    rng = random.Random(7)
    groups = {
        "endless": [1.0] * 50 + [100.0**power for power in range(1, 8)],
        "both tails": [rng.gauss(0, 1) for _ in range(60)] + [-40.0, 35.0],
        "far from 0": [1e9 + rng.randrange(5) for _ in range(30)],
        "constant": [0.1] * 7,
        "one huge": [float(value) for value in range(59)] + [1e200],
        "all huge": [1e300, 2e300, -3e300],
        None: [4.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    counts_df = value_counts(frame(rows, "key string, x double"), ["x"], ["key"])
    expected = [
        (key, *compute_clipped_stats(values, 4)) for key, values in groups.items()
    ]
    assert_same_rows(sigma_clip(counts_df, ["key"], max_cuts=4), expected)


@pytest.mark.usefixtures("either_size")
def test_raking_scales_each_margin_in_turn(frame):
    rng = random.Random(8)
    strata = product(["f", "m", None], [1, 2, None])
    cells = [
        (*stratum, rng.randrange(4), rng.randrange(5, 30)) for stratum in strata
    ] + [("x", 1, 0, 9)]
    weights = {cell: 1.0 for cell in cells if cell[2]}
    for column in [0, 1] * 2:
        for value in {cell[column] for cell in weights}:
            sampled_cells = [cell for cell in weights if cell[column] == value]
            population_total = sum(cell[3] for cell in cells if cell[column] == value)
            factor = population_total / sum(
                weights[cell] * cell[2] for cell in sampled_cells
            )
            weights |= {cell: weights[cell] * factor for cell in sampled_cells}

    df = frame(cells, "sex string, pclass int, seen bigint, everyone bigint")
    raked_df = rake(df, ["sex", "pclass"], "seen", "everyone", sweeps=2)
    assert_same_rows(raked_df, [(*cell, weight) for cell, weight in weights.items()])


@pytest.mark.parametrize("is_separable", [False, True])
def test_logistic_regression_reaches_zero_gradient_on_training_folds(
    frame, is_separable
):
    rng = np.random.default_rng(9)
    x = np.column_stack(
        [np.ones(300), rng.normal(size=300), rng.lognormal(0, 3, 300), [0] * 300]
    )
    y = x[:, 1] > (0 if is_separable else rng.logistic(size=300))
    folds = np.arange(300) % 3
    rows = np.column_stack([y, folds, x]).tolist()
    df = frame(rows, ", ".join(f"{name} double" for name in ["y", "fold", *"abcd"]))

    specs = [LogisticSpec(0.001), LogisticSpec(0.1, held_out=2)]
    for spec, weights in zip(specs, fit_logistic(df, "y", "fold", list("abcd"), specs)):
        train_mask = folds != spec.held_out
        errors = np.exp(-np.logaddexp(0, -x[train_mask] @ weights)) - y[train_mask]
        gradient = errors @ x[
            train_mask
        ] / train_mask.sum() + spec.penalty * weights * [0, 1, 1, 1]
        assert gradient / (1 + x.std(axis=0)) == pytest.approx(0, abs=1e-5)


def test_kmeans_raises_if_it_does_not_converge(frame, monkeypatch):
    monkeypatch.setattr(kmeans_module, "MAX_PASSES", 1)
    with pytest.raises(RuntimeError, match="did not converge"):
        kmeans(frame([(float(x),) for x in range(100)], "x double"), ["x"], 3)


def test_kmeans_finds_well_separated_imbalanced_clusters(frame):
    rng = random.Random(10)
    cluster_sizes = {(0, 0): 900, (3, 0): 60, (0, -3): 30, (9, 9): 3}
    rows = [
        (blob, rng.gauss(x, 0.2), rng.gauss(y, 0.2))
        for blob, ((x, y), size) in enumerate(cluster_sizes.items())
        for _ in range(size)
    ]
    points_df = frame(rows, "blob int, x double, y double")
    assignments = (
        points_df.select("blob", kmeans(points_df, ["x", "y"], 4)).distinct().collect()
    )
    assert sorted(cluster for _, cluster in assignments) == [1, 2, 3, 4]


@pytest.mark.parametrize("distinct, used", [(1, 1), (2, 2), (7, 3)])
def test_kmeans_uses_all_possible_clusters_for_nearly_identical_points(
    frame, distinct, used
):
    points_df = frame([(1e-6 * (i % distinct),) for i in range(21)], "x double")
    clusters = points_df.select(kmeans(points_df, ["x"], 3)).distinct().collect()
    assert sorted(cluster for [cluster] in clusters) == list(range(1, used + 1))
