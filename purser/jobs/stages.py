"""The five stages of the manifest pipeline, each a separate job, plus two side outputs.

Passenger rows are stored as CSV with a header, or as Parquet if the folder name ends in .parquet.
`single_line` declares that CSV input has one record per line, so large files are read in parallel.
`show` prints the first rows of a stage's output.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from purser.jobs import paths
from purser.operators.cleaning import cast_columns
from purser.operators.frequencies import RowCounter, row_counts, value_counts
from purser.operators.imputation import FillValues
from purser.plans.deliveries.prepared import PreparedTable
from purser.plans.manifest import cleaning, features, merging, previews, report
from purser.plans.manifest.charts import CHARTS, write_charts
from purser.plans.manifest.merging import ManifestInputs, conform_input
from purser.plans.quality.cells import failing_columns, is_unparseable
from purser.schema import CLEANED_SCHEMA, NUMBER_TYPES, PROCESSED_SCHEMA
from purser.sources.csv_files import write_named_tables
from purser.sources.deliveries import FolderDeliveries
from purser.sources.folders import join_path, require_no_overlap
from purser.sources.parallel import run_concurrently
from purser.sources.scratch import checkpoint_summary, written
from purser.sources.tables import (
    is_external_csv,
    is_parquet,
    read_table,
    read_typed,
    write_table,
)

Report = dict[str, Any]

PREVIEW_ROWS = 20


class UnreadableCellsError(ValueError):
    """Raised when strict cleaning finds non-missing numeric cells that cannot be parsed."""


def read_inputs(
    spark: SparkSession,
    labelled: str,
    unlabelled: str,
    labels: str,
    *,
    single_line: bool = False,
) -> ManifestInputs:
    """Read the three inputs from Parquet or CSV with a header, matching columns by name.

    The jobs scan the inputs several times. CSV is not columnar, so it is parsed once and
    materialized as a scratch table.
    """

    def read_input(kind: str, path: str) -> DataFrame:
        df = conform_input(read_table(spark, path, multiline=not single_line), kind)
        return df if is_parquet(spark, path) else written(df, kind)

    sources = zip(ManifestInputs._fields, (labelled, unlabelled, labels))
    return ManifestInputs(
        *run_concurrently(spark, *[partial(read_input, *source) for source in sources])
    )


def count_input_rows(
    inputs: ManifestInputs, counters: Sequence[RowCounter] = ()
) -> Report:
    """Count the rows of each input. Pass `counters` from an earlier scan to avoid rescanning."""
    return row_counts(dict(zip(merging.ROW_COUNT_COLUMNS.values(), inputs)), counters)


def build_imputation_report(fill_values: FillValues) -> Report:
    """Return the fill values keyed by their report field names."""
    medians = {
        f"{name}_median": fill_values[name] for name in cleaning.MEDIAN_IMPUTED_COLUMNS
    }
    return medians | {
        f"{name}_fill": fill_values[name] for name in cleaning.MODE_IMPUTED_COLUMNS
    }


def merge(
    spark: SparkSession,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = paths.MERGED,
    *,
    mark_source: bool = False,
    single_line: bool = False,
    show: bool = False,
) -> Report:
    """Join unlabelled passengers to their labels and union them with the labelled passengers."""
    require_no_overlap(spark, output, labelled, unlabelled, labels)
    inputs = read_inputs(spark, labelled, unlabelled, labels, single_line=single_line)
    merged_df = merging.merge(inputs, mark_source=mark_source)
    merged_count = write_table(merged_df, output)
    if show:
        _show_preview(
            read_typed(spark, output, merged_df.schema), previews.merged_preview
        )
    return count_input_rows(inputs) | {"merged_rows": merged_count}


def clean(
    spark: SparkSession,
    merged: str = paths.MERGED,
    output: str = paths.CLEANED,
    *,
    strict: bool = False,
    single_line: bool = False,
    show: bool = False,
) -> Report:
    """Cast columns, impute missing values and deduplicate to one row per passenger.

    With `strict`, an unparseable number fails the job before anything is written.
    """
    require_no_overlap(spark, output, merged)
    merged_df = _read_merged(spark, merged, single_line)
    column = col("column_name")
    occurrences = col("occurrences")
    observation = Observation()
    counts_df = value_counts(
        merged_df, (*NUMBER_TYPES, *cleaning.MODE_IMPUTED_COLUMNS)
    ).observe(
        observation,
        F.sum(when(column == "age", occurrences)).alias("raw_rows"),
        F.sum(when(is_unparseable(column, col("value")), occurrences)).alias(
            "unreadable_cells"
        ),
    )
    fill_values = cleaning.fit_fill_values(counts_df)
    metrics = {name: count or 0 for name, count in observation.get.items()}
    if strict and (invalid_count := metrics["unreadable_cells"]):
        raise UnreadableCellsError(
            f"{merged} has {invalid_count} unreadable number cells"
        )
    cleaned_count = write_table(
        cleaning.clean_and_deduplicate(merged_df, fill_values), output
    )
    if show:
        _show_preview(
            read_typed(spark, output, CLEANED_SCHEMA), previews.cleaned_preview
        )
    return (
        metrics | {"cleaned_rows": cleaned_count} | build_imputation_report(fill_values)
    )


def process(
    spark: SparkSession,
    cleaned: str = paths.CLEANED,
    output: str = paths.PROCESSED,
    *,
    single_line: bool = False,
    show: bool = False,
) -> Report:
    """Derive family size, a travelling-alone flag, title, age group, fare group and deck.

    For external CSV input, malformed records and files with missing columns are skipped.
    """
    require_no_overlap(spark, output, cleaned)
    df, rejection_report = _read_passengers(spark, cleaned, CLEANED_SCHEMA, single_line)
    observation = Observation()
    df = df.observe(observation, F.count("*").alias("rows"))
    processed_count = write_table(features.with_features(df), output)
    if show:
        _show_preview(
            read_typed(spark, output, PROCESSED_SCHEMA), previews.processed_preview
        )
    return {
        "input_rows": observation.get["rows"],
        "processed_rows": processed_count,
    } | rejection_report


def stats(
    spark: SparkSession,
    processed: str = paths.PROCESSED,
    output: str = paths.STATS,
    *,
    single_line: bool = False,
    show: bool = False,
) -> Report:
    """Write the seven report tables.

    For external CSV input, malformed records and files with missing columns are skipped.
    """
    for name in report.REPORT_TABLES:
        require_no_overlap(spark, join_path(output, name), processed)
    df, rejection_report = _read_passengers(
        spark, processed, report.REPORT_INPUT_SCHEMA, single_line
    )
    report_df = checkpoint_summary(report.build_report(df))
    survival_by_sex_df = report_df.filter(col("stat_table") == "survival_by_sex")
    input_count, table_counts = run_concurrently(
        spark,
        lambda: survival_by_sex_df.agg(F.sum("total_passengers")).first()[0] or 0,
        lambda: report.write_report(report_df, output),
    )
    if show:
        for name, preview_df in previews.report_previews(report_df).items():
            print(name)
            previews.show(preview_df)
    return {"input_rows": input_count, "table_rows": table_counts} | rejection_report


def charts(
    spark: SparkSession, stats: str = paths.STATS, output: str = paths.CHARTS
) -> Report:
    """Write the data for the six bar charts from the stored report tables."""
    for chart in CHARTS:
        require_no_overlap(
            spark, join_path(output, chart.name), join_path(stats, chart.table)
        )
    tables = report.read_report(
        spark, stats, dict.fromkeys(chart.table for chart in CHARTS)
    )
    return {"bars": write_charts(tables, output)}


def export(
    spark: SparkSession, processed: str = paths.PROCESSED, output: str = paths.EXPORT
) -> Report:
    """Export the processed passengers sorted by id, and show the first twenty."""
    require_no_overlap(spark, output, processed)
    export_df = features.build_preview(read_typed(spark, processed, PROCESSED_SCHEMA))
    exported_count = write_table(export_df, output)
    export_df.show(PREVIEW_ROWS, truncate=False)
    return {"exported_rows": exported_count}


def quarantine(
    spark: SparkSession, merged: str = paths.MERGED, output: str = paths.VALIDATED
) -> Report:
    """Quarantine rows with unparseable numbers unchanged, and cast numeric columns in the rest."""
    df = _read_merged(spark, merged).withColumn("failing_columns", failing_columns())
    is_valid = col("failing_columns") == ""
    typed_df = cast_columns(df.filter(is_valid).drop("failing_columns"), NUMBER_TYPES)
    outputs = {"typed": typed_df, "quarantine": df.filter(~is_valid)}
    for name in outputs:
        require_no_overlap(spark, join_path(output, name), merged)
    return {
        f"{name}_rows": count
        for name, count in write_named_tables(outputs, output).items()
    }


def _read_merged(
    spark: SparkSession, path: str, single_line: bool = False
) -> DataFrame:
    return conform_input(read_table(spark, path, multiline=not single_line), "labelled")


def _read_passengers(
    spark: SparkSession, path: str, schema: StructType, single_line: bool
) -> tuple[DataFrame, Report]:
    """Return typed passengers from an earlier stage or external CSV, plus a rejection report."""
    if not is_external_csv(spark, path):
        return read_typed(spark, path, schema, multiline=not single_line), {}
    deliveries = FolderDeliveries(spark, {path: [path]}, multiline=not single_line)
    table = PreparedTable(deliveries, schema, ignore_underscores=True)
    if table.complete_files.isEmpty():
        raise ValueError(
            f"no file at {path} has all of the columns {', '.join(schema.names)}"
        )
    return table.passengers(), table.set_aside()


def _show_preview(
    df: DataFrame, build_preview: Callable[[DataFrame], DataFrame]
) -> None:
    df.printSchema()
    previews.show(build_preview(df))
