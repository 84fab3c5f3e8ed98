"""Column profiling for the manifest: missing values, parse failures and value frequencies."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, greatest, lit, when

from purser.functions.cells import is_missing, is_invalid_number
from purser.functions.features import join_matching_names
from purser.operators.frequencies import mode_of, value_counts
from purser.operators.joins import lookup, with_group_aggregates
from purser.operators.reshape import fill_missing_keys, union_tables
from purser.plans.manifest.cleaning import IMPUTED_COLUMNS, typed_passengers
from purser.plans.manifest.merging import INPUT_TABLES, load_input, load_inputs
from purser.plans.quality.identity import count_rows_per_id
from purser.schema import ID, INPUT_COLUMNS, NUMBER_TYPES
from purser.sources.scratch import checkpoint

CATEGORICAL_COLUMNS = ("sex", "ticket", "cabin", "embarked")


def failing_columns() -> Column:
    """Return the names of a raw row's unparseable numeric columns; empty if there are none."""
    return join_matching_names(
        {
            name: is_invalid_number(col(name), dtype)
            for name, dtype in NUMBER_TYPES.items()
        }
    )


def is_unparseable(column_name: Column, raw_value: Column) -> Column:
    """Check whether a raw value fails to parse as its column's numeric type."""
    is_invalid = lit(False)
    for number_type in dict.fromkeys(NUMBER_TYPES.values()):
        columns = [name for name, dtype in NUMBER_TYPES.items() if dtype == number_type]
        is_invalid |= column_name.isin(columns) & is_invalid_number(
            raw_value, number_type
        )
    return is_invalid


def rejected_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values in the merged manifest's numeric columns that would fail a strict cast.

    Parse failures are rare, so they are found in the inputs first and their counts are scaled by
    the merge's join fan-out. The `purser.jobs.stages.quarantine` job quarantines the affected rows.
    """
    inputs = load_inputs(spark, data_dir)
    labelled_failures, unlabelled_failures, label_failures = map(
        _count_parse_failures_by_id, inputs
    )
    rejected = checkpoint(union_tables(unlabelled_failures, label_failures))
    id_counts = count_rows_per_id(
        passengers=inputs.unlabelled, labels=inputs.labels, rejected=rejected
    )
    # The left join emits a label once per matching passenger row, and a passenger max(labels, 1) times.
    is_label = col("column_name") == "survived"
    fan_out = when(is_label, col("passengers")).otherwise(greatest("labels", lit(1)))
    backfilled_failures = (
        lookup(rejected, id_counts.filter("rejected > 0"), [ID])
        .withColumn("cells", col("cells") * fan_out)
        .filter("cells > 0")
    )
    return (
        union_tables(labelled_failures, backfilled_failures)
        .groupBy("column_name", "raw_value")
        .agg(F.sum("cells").alias("cells"), F.min(ID).alias("first_passenger_id"))
    )


def _count_parse_failures_by_id(table: DataFrame) -> DataFrame:
    numeric_columns = [name for name in NUMBER_TYPES if name in table.columns]
    return (
        table.unpivot(ID, numeric_columns, "column_name", "raw_value")
        .filter(is_unparseable(col("column_name"), col("raw_value")))
        .groupBy(ID, "column_name", "raw_value")
        .agg(count("*").alias("cells"))
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw string column: nulls, missing-value markers, distinct values and lengths."""
    count_dfs, expected_keys = [], []
    for kind, table in INPUT_TABLES.items():
        columns = [name for name in INPUT_COLUMNS[kind] if name != ID]
        counts = value_counts(load_input(spark, data_dir, kind), columns)
        count_dfs.append(counts.withColumn("table_name", lit(table)))
        expected_keys += [(table, name) for name in columns]

    value = col("value")
    occurrences = col("occurrences")
    length = when(~is_missing(value), F.length(value))
    count_metrics = {
        "total_rows": F.sum(occurrences),
        "null_cells": F.sum(when(value.isNull(), occurrences)),
        "marker_cells": F.sum(when(value.isNotNull() & is_missing(value), occurrences)),
        "distinct_values": count(length),
    }
    keys = ["table_name", "column_name"]
    metrics = count_metrics | {"min_length": F.min(length), "max_length": F.max(length)}
    profile = (
        union_tables(*count_dfs)
        .groupBy(*keys)
        .agg(*[expr.alias(name) for name, expr in metrics.items()])
    )
    return fill_missing_keys(profile, keys, expected_keys, zeros=list(count_metrics))


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and shares for sex, ticket, cabin and port, flagging each column's mode."""
    counts = value_counts(
        typed_passengers(spark, data_dir), CATEGORICAL_COLUMNS
    ).dropna(subset="value")
    aggregates = {"total": F.sum("occurrences"), "mode": mode_of(col("value"))}
    with_totals = with_group_aggregates(
        checkpoint(counts), ["column_name"], **aggregates
    )
    return with_totals.select(
        *counts.columns,
        (col("occurrences") / col("total")).alias("share"),
        (col("value") == col("mode")).alias("is_mode"),
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and survival rate of each null pattern in the imputed columns, by source."""
    null_flags = {f"{name}_missing": col(name).isNull() for name in IMPUTED_COLUMNS}
    patterns = (
        typed_passengers(spark, data_dir)
        .withColumns(null_flags)
        .groupBy("source", *null_flags)
        .agg(count("*").alias("row_count"), avg("survived").alias("rate"))
    )
    # Window partitions stay small: each source has at most 16 patterns.
    source_row_count = F.sum("row_count").over(Window.partitionBy("source"))
    return patterns.select(
        "source",
        *null_flags,
        "row_count",
        (col("row_count") / source_row_count).alias("share"),
        (col("rate") * 100).alias("survival_rate_percent"),
    )
