"""Tests for top-N, row numbers, running totals and quantiles against a Python reference."""

import random
from collections import defaultdict
from fractions import Fraction
from math import ceil, inf, nan

import pytest
from pyspark.sql.functions import col, desc

from purser.operators.frequencies import value_counts
from purser.operators.quantiles import approximate_medians, quantiles
from purser.operators.ranking import (
    deduplicate,
    sort_with_row_numbers,
    top_n,
    with_next_row,
    with_running_totals,
)
from tests.compare import assert_near_rank, assert_same_rows, get_executed_plan

SCHEMA = "key string, place int, amount int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 6 + ["a", "b", None]
    places = rng.sample(range(1000), 300)
    return [
        ("lone", -1, 4),
        *[(rng.choice(keys), place, rng.randrange(9)) for place in places],
    ]


def group_and_sort_rows(rows):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: -row[1]):
        groups[row[0]].append(row)
    return groups.values()


def test_top_n_limits_rows_before_shuffle(frame, rows):
    top_df = top_n(frame(rows, SCHEMA), [desc("place")], 3, by=["key"])
    expected = [
        (*row, n)
        for group in group_and_sort_rows(rows)
        for n, row in enumerate(group[:3], 1)
    ]
    assert_same_rows(top_df, expected)
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[1]


@pytest.mark.parametrize("partitions", [1, 17])
def test_deduplication_does_not_depend_on_partitioning(frame, rows, partitions):
    df = frame(rows + rows[:20], SCHEMA).repartition(partitions)
    deduplicated_df = deduplicate(df, ["key"], [desc("place")])
    assert_same_rows(deduplicated_df, [group[0] for group in group_and_sort_rows(rows)])


@pytest.mark.usefixtures("either_size")
def test_row_numbers_are_consecutive_in_sort_order(frame, rows):
    numbered_df = sort_with_row_numbers(frame(rows, SCHEMA), ["place"]).select(
        "position", "place"
    )
    assert numbered_df.collect() == list(
        enumerate(sorted(row[1] for row in rows), start=1)
    )


@pytest.mark.usefixtures("either_size")
def test_next_row_crosses_range_partitions_but_not_groups(frame, rows):
    expected = []
    for group in group_and_sort_rows(rows):
        next_rows = [row[1:] for row in group[1:]] + [(None, None)]
        expected += [row + next_row for row, next_row in zip(group, next_rows)]
    lead_df = with_next_row(
        frame(rows, SCHEMA), [desc("place")], ["place", "amount"], ["key"]
    )
    assert_same_rows(lead_df.select("key", "place", "amount", "following.*"), expected)


@pytest.mark.usefixtures("either_size")
def test_running_totals_reset_per_group(frame, rows):
    expected = []
    for group in group_and_sort_rows(rows):
        amounts = [row[2] for row in group]
        expected += [
            (*row, sum(amounts[:n]), sum(amounts)) for n, row in enumerate(group, 1)
        ]
    totals_df = with_running_totals(
        frame(rows, SCHEMA), [desc("place")], ["amount"], ["key"]
    )
    assert_same_rows(totals_df, expected)


@pytest.mark.usefixtures("either_size")
def test_quantiles_are_exact(frame):
    rng = random.Random(4)
    groups = {
        "wide": [rng.choice([-1, 1]) * rng.lognormvariate(0, 40) for _ in range(200)],
        "narrow": [1 + rng.random() * 1e-9 for _ in range(201)],
        "tied": [7.0] * 90 + [float(value) for value in range(10)],
        "extreme": [-inf, -1e308, -0.0, 0.0, 5e-324, -5e-324, 1e308, inf],
        None: [1.0, 2.0, 3.0, 10.0],
    }
    probs = {"low": Fraction(1, 100), "middle": Fraction(1, 2), "top": Fraction(1)}
    records = [
        (key, value) for key, values in groups.items() for value in [*values, None, nan]
    ]
    counts_df = value_counts(
        frame([*records, ("void", nan)], "key string, x double"), ["x"], ["key"]
    )
    expected = [
        (
            key,
            len(values),
            *[sorted(values)[ceil(len(values) * p) - 1] for p in probs.values()],
        )
        for key, values in groups.items()
    ]
    assert set(quantiles(counts_df, ["key"], probs).collect()) == set(expected)


def test_approximate_medians_respect_weights(frame):
    rng = random.Random(5)
    values = [rng.expovariate(1) for _ in range(20_000)]
    rows = [(value, 1 + int(value) ** 2) for value in values] + [(0.01, 9_000)]
    df = frame([*rows, (None, 5), (nan, 5)], "x double, copies bigint")
    [result] = approximate_medians(df, ["x"], col("copies")).collect()
    expanded_values = [value for value, weight in rows for _ in range(weight)]
    assert result.value_count == len(expanded_values)
    assert_near_rank(result.median, expanded_values, share=0.5, slack=0.005)
