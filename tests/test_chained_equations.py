"""Tests for multiple imputation on synthetic data with known ground truth."""

import numpy as np
import pytest

from purser.operators import chained_equations
from purser.operators.chained_equations import (
    ImputationTarget,
    impute_chained,
    pool_estimates,
)

ROWS, CHAINS = 4000, 3


def draws(df):
    """Return the imputed values as an array indexed by chain, target and row."""
    targets = ImputationTarget("number"), ImputationTarget("kind", levels=2)
    imputed_df = impute_chained(df, "seed", ["x"], targets, CHAINS, sweeps=5)
    rows = imputed_df.select("chain", "row", "drawn_number", "drawn_kind").collect()
    return np.array(sorted(rows))[:, 2:].reshape(CHAINS, ROWS, 2).transpose(0, 2, 1)


def test_imputation_corrects_missingness_bias_regardless_of_partitioning(frame):
    rng = np.random.default_rng(11)
    x = rng.normal(size=ROWS)
    category = 1.0 + (rng.logistic(size=ROWS) < x)
    true_values = np.array([2 * x + 3 * category + rng.normal(size=ROWS), category])
    # Large values are more likely to be missing, so the observed mean is biased low.
    missing_mask = rng.random((2, ROWS)) < np.where(x > 0, 0.6, 0.1)
    assert true_values[0].mean() - true_values[0][~missing_mask[0]].mean() > 0.5

    rows = zip(range(ROWS), range(ROWS), x, *np.where(missing_mask, None, true_values))
    df = frame(rows, "row int, seed double, x double, number double, kind double")
    chains = draws(df)
    for imputed in chains:
        assert (imputed[~missing_mask] == true_values[~missing_mask]).all()
        assert imputed.mean(axis=1) == pytest.approx(true_values.mean(axis=1), rel=0.03)
        assert imputed.std(axis=1) == pytest.approx(true_values.std(axis=1), rel=0.04)
        assert np.corrcoef(imputed) == pytest.approx(np.corrcoef(true_values), abs=0.03)
    assert (chains[0, 0] != chains[1, 0])[missing_mask[0]].all()
    assert draws(df.repartition(3)) == pytest.approx(chains, abs=1e-6)


@pytest.mark.parametrize("sweeps", [1, 2])
def test_imputed_categories_match_observed_group_frequencies(frame, sweeps):
    groups = {0.0: [1, 2, 3], 1.0: [3, 4, 4, 4]}
    values = [
        (group, category)
        for group, categories in groups.items()
        for category in [*categories, None] * 1000
    ]
    rows = [
        (seed, group, group, category is None, category)
        for seed, (group, category) in enumerate(values)
    ]
    df = frame(rows, "seed double, x double, group double, is_gap boolean, kind double")
    imputed_df = impute_chained(
        df, "seed", ["x"], [ImputationTarget("kind", levels=4)], CHAINS, sweeps
    )
    imputed_rows = imputed_df.filter("is_gap").collect()
    for group, categories in groups.items():
        group_draws = [row.drawn_kind for row in imputed_rows if row.group == group]
        for category in range(1, 5):
            expected_frequency = categories.count(category) / len(categories)
            assert group_draws.count(category) / len(group_draws) == pytest.approx(
                expected_frequency, abs=0.03
            )


def test_imputation_is_independent_of_block_size(spark, monkeypatch):
    df = spark.range(25_000, numPartitions=1).selectExpr(
        "id",
        "id AS seed",
        "sin(id) AS x",
        "IF(id % 7 > 1, sin(id) + cos(id), NULL) AS number",
        "IF(id % 5 > 1, 1 + id % 2, NULL) AS kind",
    )

    def run_imputation(block_bytes, design_rows):
        monkeypatch.setattr(chained_equations, "_BLOCK_BYTES", block_bytes)
        monkeypatch.setattr(chained_equations, "_DESIGN_ROWS", design_rows)
        targets = ImputationTarget("number"), ImputationTarget("kind", levels=2)
        imputed_df = impute_chained(df, "seed", ["x"], targets, CHAINS, sweeps=2)
        return np.array(sorted(imputed_df.collect()))

    single_block_result = run_imputation(1 << 30, 25_000)
    assert len(single_block_result) == CHAINS * 25_000
    np.testing.assert_allclose(
        run_imputation(500_000, 300), single_block_result, atol=1e-6
    )


def test_pooling_follows_rubins_rules(frame):
    rows = [("varies", estimate, 3.0) for estimate in (1, 2, 3, 4, 5)] + [
        ("firm", 7, 0)
    ] * 5
    pooled_df = pool_estimates(
        frame(rows, "key string, estimate double, variance double"), ["key"]
    )
    actual = {row.key: row[1:] for row in pooled_df.collect()}
    # The between-chain component is half the total variance, giving 16 degrees of freedom.
    std_error, t = 6**0.5, 2.1199
    assert actual["varies"] == pytest.approx(
        (3, std_error, 3 - t * std_error, 3 + t * std_error, 0.5), 1e-3
    )
    assert actual["firm"] == (7, 0, 7, 7, 0)
