"""Median and mode imputation of missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, when

from purser.functions.cells import parse_number
from purser.operators.frequencies import mode_of, value_counts
from purser.operators.quantiles import medians

FillValues = dict[str, float | str]

# Fallback fill values for columns that are entirely missing.
DEFAULT_NUMBER = 0.0
DEFAULT_TEXT = "Unknown"


def compute_fill_values(
    counts: DataFrame, median: Sequence[str], mode: Sequence[str]
) -> FillValues:
    """Compute each column's exact lower median or mode from `value_counts` of its string values.

    Non-numeric strings are excluded from medians. Modes are collected by an observation on the
    median query, so the counts are computed only once.
    """
    column = col("column_name")
    value = col("value")
    observation = Observation()
    if mode:
        mode_exprs = [mode_of(when(column == name, value)).alias(name) for name in mode]
        counts = counts.observe(observation, *mode_exprs)
    numeric = counts.filter(~column.isin(*mode)).withColumn(
        "value", parse_number(value, "double")
    )
    stats = dict(medians(numeric, ["column_name"]).collect()) | (
        observation.get if mode else {}
    )
    defaults = dict.fromkeys(median, DEFAULT_NUMBER) | dict.fromkeys(mode, DEFAULT_TEXT)
    return defaults | {
        name: stats[name] for name in defaults if stats.get(name) is not None
    }


def impute(
    df: DataFrame, median: Sequence[str] = (), mode: Sequence[str] = ()
) -> DataFrame:
    """Fill numeric nulls and NaNs with the column median, and string nulls with the column mode."""
    columns = [*median, *mode]
    string_df = df.select(*[col(name).cast("string") for name in columns])
    return df.fillna(
        compute_fill_values(value_counts(string_df, columns), median, mode)
    )
