"""Raking (iterative proportional fitting): weight a sample to match a population's margins.

A cell's weight is the product of one factor for each of its values. Fitting updates only these
factors, so each step is a single aggregation over the same checkpointed cells.
"""

from collections.abc import Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, zeroifnull

from purser.operators.frequencies import value_counts
from purser.operators.reshape import nested_literal
from purser.sources.scratch import checkpoint_summary

# All factors are sent to every task, so margins with more values than this are rejected.
MAX_FACTORS = 1_000_000


def rake(
    cells: DataFrame,
    columns: Sequence[str],
    sample_col: str,
    population_col: str,
    sweeps: int,
) -> DataFrame:
    """Add the `weight` of each sampled unit to a contingency table; unsampled cells are dropped.

    `sample_col` and `population_col` hold each cell's counts. Each sweep iterates over the columns
    in order, scaling the weights of each value (including null) to sum to its population total.
    """
    cells = checkpoint_summary(cells)
    string_cols = {name: col(name).cast("string") for name in columns}
    margins = value_counts(
        cells.withColumns(string_cols), columns, weight=population_col
    )
    margins = margins.take(MAX_FACTORS + 1)
    if len(margins) > MAX_FACTORS:
        raise ValueError(
            f"{', '.join(columns)} have more than {MAX_FACTORS} values to weight by"
        )
    targets = {
        name: {row.value: row.occurrences for row in margins if row.column_name == name}
        for name in columns
    }

    # Factors are indexed by position in the column's sorted categories, with null at index 0.
    categories = {
        name: [None, *sorted(targets[name].keys() - {None})] for name in columns
    }
    index_cols = {
        f"_{name}": zeroifnull(
            array_position(
                nested_literal(values[1:], "array<string>"), string_cols[name]
            )
        )
        for name, values in categories.items()
    }
    sampled = checkpoint_summary(
        cells.filter(col(sample_col) > 0).withColumns(index_cols)
    )
    factors: dict[str, Column] = dict.fromkeys(columns, lit(1.0))
    for name in list(columns) * sweeps:
        weighted_count = col(sample_col) * prod(
            factors[other] for other in columns if other != name
        )
        fitted = [1.0] * len(categories[name])
        for index, weighted_total in (
            sampled.groupBy(f"_{name}").agg(F.sum(weighted_count)).collect()
        ):
            fitted[index] = targets[name][categories[name][index]] / weighted_total
        factors[name] = get(
            nested_literal(fitted, "array<double>"), col(f"_{name}").cast("int")
        )
    return sampled.withColumn("weight", prod(factors.values())).drop(*index_cols)
