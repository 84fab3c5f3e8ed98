"""Cleaning: normalize nulls, cast numeric columns, impute missing values and deduplicate by ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, when

from purser.functions.cells import is_missing, parse_number
from purser.functions.ordering import nulls_last, with_sort_field
from purser.operators.cleaning import canonicalize, cast_columns, normalize_nulls
from purser.operators.frequencies import value_counts
from purser.operators.imputation import FillValues, compute_fill_values
from purser.operators.labels import COPIES
from purser.operators.reshape import union_allow_missing
from purser.plans.manifest.merging import (
    ManifestInputs,
    load_input,
    load_inputs,
    merge_with_counts,
)
from purser.schema import CELLS, COLUMNS, ID, NUMBER_TYPES

MEDIAN_IMPUTED_COLUMNS = ("age", "fare")
MODE_IMPUTED_COLUMNS = ("cabin", "embarked")
IMPUTED_COLUMNS = MEDIAN_IMPUTED_COLUMNS + MODE_IMPUTED_COLUMNS

SOURCES = ("labelled", "unlabelled")


def fit_fill_values(
    counts: DataFrame, columns: Sequence[str] = IMPUTED_COLUMNS
) -> FillValues:
    """Compute the median of age and fare and the mode of cabin and port from raw value counts.

    Using counts means each distinct string is validated and parsed once, not once per row.
    """
    median_columns = [name for name in MEDIAN_IMPUTED_COLUMNS if name in columns]
    mode_columns = [name for name in MODE_IMPUTED_COLUMNS if name in columns]
    return compute_fill_values(
        counts.filter(~is_missing(col("value"))), median_columns, mode_columns
    )


def fit_manifest_fill_values(
    inputs: ManifestInputs, columns: Sequence[str] = IMPUTED_COLUMNS
) -> FillValues:
    """Compute fill values for the merged manifest without materializing its rows."""
    return fit_fill_values(
        value_counts(merge_with_counts(inputs), columns, weight=COPIES), columns
    )


def parse_raw_values(df: DataFrame) -> DataFrame:
    """Cast numeric columns and convert missing or unparseable values to null."""
    string_columns = [name for name in CELLS if name not in NUMBER_TYPES]
    return cast_columns(normalize_nulls(df, string_columns), NUMBER_TYPES)


def impute_and_standardize(typed: DataFrame, fills: FillValues | None) -> DataFrame:
    """Impute nulls in `parse_raw_values` output if `fills` is given, and standardize sex and port."""
    imputed = typed.fillna(fills) if fills else typed
    return canonicalize(imputed, lower=["sex"], upper=["embarked"])


def clean_values(df: DataFrame, fills: FillValues | None = None) -> DataFrame:
    """Apply row-level cleaning to a batch or stream; without `fills`, missing values stay null."""
    return impute_and_standardize(parse_raw_values(df), fills)


def clean_and_deduplicate(merged: DataFrame, fills: FillValues | None) -> DataFrame:
    """Clean values and deduplicate by ID, treating all null IDs as one key.

    Keeps the minimum row ordered by cleaned values, nulls last, so the result is independent of
    input order and partitioning. Partial aggregation emits one row per ID per task, even for hot keys.
    """
    min_record = F.min(nulls_last(CELLS)).alias("entry")
    deduplicated = clean_values(merged, fills).groupBy(ID).agg(min_record)
    return deduplicated.select(ID, *[f"entry.{name}" for name in CELLS])


def merge_and_clean(
    inputs: ManifestInputs, fills: FillValues | None, through: str = CELLS[-1]
) -> DataFrame:
    """Merge, clean and deduplicate the inputs, flagging rows `is_labelled`, `is_unlabelled` or both.

    Returns the same rows as `clean_and_deduplicate(merge(inputs), fills)`. An ID's minimum
    backfilled row is its minimum unlabelled row combined with its minimum label, so a single
    aggregation replaces the join and the deduplication and avoids fan-out from duplicate labels.

    Columns after `through` are neither read nor returned. They only break ties between rows that
    match on all earlier columns, so pruning them does not affect the remaining columns.
    """
    columns = _columns_up_to(through)
    sort_key = nulls_last(columns)
    records = clean_values(
        _union_with_source(inputs.labelled, inputs.unlabelled), fills
    ).select(
        ID,
        *[when(col("source") == source, sort_key).alias(source) for source in SOURCES],
    )
    labels = inputs.labels.filter(col(ID).isNotNull()).select(
        ID, parse_number(col("survived"), NUMBER_TYPES["survived"]).alias("label")
    )
    min_exprs = [F.min(name).alias(name) for name in (*SOURCES, "label")]
    source_flags = {f"is_{source}": col(source).isNotNull() for source in SOURCES}
    backfilled = with_sort_field(col("unlabelled"), "survived", col("label"))
    return (
        union_allow_missing(records, labels)
        .groupBy(ID)
        .agg(*min_exprs)
        .withColumns(source_flags | {"entry": least("labelled", backfilled)})
        .filter("is_labelled OR is_unlabelled")
        .select(ID, *[f"entry.{name}" for name in columns], *source_flags)
    )


def load_cleaned_passengers(
    spark: SparkSession, data_dir: str, through: str = CELLS[-1]
) -> DataFrame:
    """Load the inputs from `data_dir`, fit fill values and apply `merge_and_clean`."""
    inputs = load_inputs(spark, data_dir)
    imputed_columns = [
        name for name in IMPUTED_COLUMNS if name in _columns_up_to(through)
    ]
    return merge_and_clean(
        inputs,
        fit_manifest_fill_values(inputs, imputed_columns) if imputed_columns else None,
        through,
    )


def clean_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged manifest after type casting, imputation and deduplication by ID.

    The `purser.jobs.stages.clean` job applies the same logic to stored data and writes the result.
    """
    return load_cleaned_passengers(spark, data_dir).select(*COLUMNS)


def load_raw_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and union both raw passenger tables, adding a `source` column."""
    return _union_with_source(
        *[load_input(spark, data_dir, source) for source in SOURCES]
    )


def typed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both passenger tables with typed columns, without imputation or deduplication."""
    return clean_values(load_raw_passengers(spark, data_dir))


def _columns_up_to(last_column: str) -> tuple[str, ...]:
    return CELLS[: CELLS.index(last_column) + 1]


def _union_with_source(*tables: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.select(lit(source).alias("source"), "*")
        for source, df in zip(SOURCES, tables)
    ]
    return union_allow_missing(*tagged_dfs)
