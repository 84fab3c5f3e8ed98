"""Merging: join survival labels to unlabelled passengers and union with labelled passengers."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from purser.functions.cells import parse_number
from purser.operators.joins import lookup
from purser.operators.labels import COPIES, join_labels, with_label_copies
from purser.operators.reshape import align_columns, union_tables
from purser.schema import CELLS, ID, INPUT_COLUMNS, UNLABELLED_COLUMNS
from purser.sources.parallel import run_concurrently
from purser.sources.tables import load

INPUT_TABLES = {
    "labelled": "passengers_labelled",
    "unlabelled": "passengers_unlabelled",
    "labels": "survival_labels",
}

# Report column name for each input's row count.
ROW_COUNT_COLUMNS = {
    "labelled": "labelled_rows",
    "unlabelled": "unlabelled_rows",
    "labels": "label_rows",
}


class ManifestInputs(NamedTuple):
    """The three manifest inputs, each with a bigint ID and string value columns."""

    labelled: DataFrame
    unlabelled: DataFrame
    labels: DataFrame


def parse_id() -> Column:
    """Parse the ID column as bigint, returning null for invalid values."""
    return parse_number(col(ID).cast("string"), "bigint")


def parse_outcome() -> Column:
    """Parse the raw `survived` column as 0 or 1, returning null for any other value."""
    outcome = parse_number(col("survived"), "int")
    return when(outcome.isin(0, 1), outcome)


def with_raw_types(df: DataFrame) -> DataFrame:
    """Cast the ID to bigint (null if unparseable) and the value columns to string."""
    dtypes = dict(df.dtypes)
    non_string_columns = [
        name for name in CELLS if dtypes.get(name, "string") != "string"
    ]
    casts = {name: col(name).cast("string") for name in non_string_columns}
    if dtypes[ID] != "bigint":
        casts[ID] = parse_id()
    return df.withColumns(casts) if casts else df


def conform_input(df: DataFrame, kind: str) -> DataFrame:
    """Conform a DataFrame to the input schema for `kind`; raise if a required column is missing."""
    return with_raw_types(align_columns(df, INPUT_COLUMNS[kind], f"the {kind} input"))


def load_input(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Load one input table from `data_dir` and conform it to its schema."""
    return conform_input(load(spark, data_dir, INPUT_TABLES[kind]), kind)


def load_inputs(spark: SparkSession, data_dir: str) -> ManifestInputs:
    """Load all three input tables from `data_dir` concurrently."""
    loaders = [
        partial(load_input, spark, data_dir, kind) for kind in ManifestInputs._fields
    ]
    return ManifestInputs(*run_concurrently(spark, *loaders))


def merge(inputs: ManifestInputs, *, mark_source: bool = False) -> DataFrame:
    """Left join unlabelled rows to labels on ID and union the result with the labelled rows.

    An unlabelled row appears once per matching label, or once if there is none. Raw strings are
    preserved. `mark_source` adds `label_source` to distinguish observed from backfilled outcomes.
    """
    observed = inputs.labelled
    backfilled = join_labels(inputs.unlabelled, inputs.labels, ID)
    if mark_source:
        observed = observed.withColumn("label_source", lit("observed"))
        backfilled = backfilled.withColumn("label_source", lit("backfilled"))
    return union_tables(observed, backfilled)


def merge_with_counts(inputs: ManifestInputs) -> DataFrame:
    """Return the merged rows without `survived`, weighted by `copies` instead of duplicated."""
    unlabelled = with_label_copies(inputs.unlabelled, inputs.labels, ID)
    return union_tables(
        unlabelled, inputs.labelled.withColumn(COPIES, lit(1).cast("bigint"))
    )


def merge_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all passengers into one manifest, backfilling outcomes for unlabelled rows.

    The `purser.jobs.stages.merge` job applies the same logic to any three paths and writes the result.
    """
    return merge(load_inputs(spark, data_dir))


def attach_labels_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a validated outcome and a label status to each unlabelled row.

    `label_status` is absent (no label row), invalid (no label is 0 or 1), conflict (both 0 and 1
    occur) or ok. Unlike in `merge`, duplicate labels never cause join fan-out.
    """
    outcome = parse_outcome()
    label_stats = (
        load_input(spark, data_dir, "labels")
        .filter(col(ID).isNotNull())
        .groupBy(ID)
        .agg(
            count("*").alias("labels"),
            F.min(outcome).alias("low"),
            F.max(outcome).alias("high"),
        )
    )
    is_consistent = col("low") == col("high")
    status = (
        when(col("labels").isNull(), "absent")
        .when(col("low").isNull(), "invalid")
        .when(is_consistent, "ok")
        .otherwise("conflict")
    )
    return lookup(load_input(spark, data_dir, "unlabelled"), label_stats, [ID]).select(
        *UNLABELLED_COLUMNS,
        when(is_consistent, col("low")).alias("survived"),
        coalesce("labels", lit(0)).alias("label_rows"),
        status.alias("label_status"),
    )
