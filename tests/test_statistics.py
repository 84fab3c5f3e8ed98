"""Tests for the statistical functions against published reference values."""

from math import inf, nan

import pytest
from pyspark.sql.functions import array, col, floor, lit

from purser.functions.statistics import clamp, hashed_uniform, t_95, wilson_interval


def test_clamp_preserves_null_and_nan(evaluate):
    clamped = evaluate(
        lambda x: clamp(x, 0.0, 1.0), [-inf, 0.5, 2.0, inf, None, nan], "double"
    )
    assert clamped == pytest.approx([0, 0.5, 1, 1, None, nan], nan_ok=True)


def test_wilson_intervals_for_ten_trials(evaluate):
    ci_zero, ci_five, ci_ten = evaluate(
        lambda successes: array(*wilson_interval(successes, lit(10))),
        [0, 5, 10],
        "bigint",
    )
    assert ci_zero == [0, pytest.approx(0.2775, abs=1e-4)]
    assert ci_five == pytest.approx([0.2366, 0.7634], abs=1e-4)
    assert ci_ten == [pytest.approx(0.7225, abs=1e-4), 1]


def test_student_t_critical_values(evaluate):
    quantiles = evaluate(t_95, [1 / 4, 1 / 10, 1 / 30, 0.0], "double")
    assert quantiles == pytest.approx([2.776, 2.228, 2.042, 1.960], rel=0.003)


def test_hashed_uniform_is_uniform_on_unit_interval(spark):
    histogram_df = (
        spark.range(100_000).groupBy(floor(hashed_uniform(col("id")) * 10)).count()
    )
    assert dict(histogram_df.collect()) == pytest.approx(
        dict.fromkeys(range(10), 10_000), rel=0.04
    )
