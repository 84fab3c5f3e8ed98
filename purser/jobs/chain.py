"""End-to-end manifest pipeline, run as resumable stages or in a single session."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from purser.jobs import paths, stages
from purser.jobs.stages import Report
from purser.operators.frequencies import RowCounter
from purser.operators.reshape import literal_table
from purser.plans.deliveries.records import (
    DELIVERIES_TABLE,
    accepted_inputs,
    load_deliveries,
    rejected_files,
)
from purser.plans.manifest.charts import CHARTS, write_charts
from purser.plans.manifest.cleaning import fit_manifest_fill_values, merge_and_clean
from purser.plans.manifest.features import with_features
from purser.plans.manifest.merging import ManifestInputs, load_inputs, merge
from purser.plans.manifest.report import (
    REPORT_TABLES,
    read_report,
    build_report,
    write_report,
)
from purser.schema import COLUMNS
from purser.sources.csv_files import write_csv, write_named_tables
from purser.sources.deliveries import Deliveries, FolderDeliveries
from purser.sources.folders import (
    join_path,
    fingerprint_files,
    is_write_complete,
    read_metadata,
    require_no_overlap,
    write_metadata,
)
from purser.sources.parallel import run_concurrently
from purser.sources.scratch import cached, checkpoint_summary, scratch_folder
from purser.sources.tables import table_path

# Stages in execution order, mapped to their subdirectories under the pipeline's output directory.
STAGE_FOLDERS = {
    "merge": ("merged", "set_aside"),
    "clean": ("cleaned",),
    "process": ("processed",),
    "stats": tuple(f"stats/{name}" for name in REPORT_TABLES),
    "charts": tuple(f"charts/{chart.name}" for chart in CHARTS),
}

RUN_COLUMNS = (
    "labelled_rows bigint, unlabelled_rows bigint, label_rows bigint, merged_rows bigint, "
    "cleaned_rows bigint, processed_rows bigint, stat_rows bigint, "
    "age_median double, fare_median double, cabin_fill string, embarked_fill string"
)


class StagedPipeline:
    """Resumable pipeline from input files to charts; each stage reads the previous one's output.

    A completed stage writes a receipt (completion marker) with the upstream run ID. On restart,
    a stage is reused if its receipt matches the current upstream run, and rerun otherwise.
    The first stage's receipt records `files_version`, which must change whenever the files do.
    """

    def __init__(
        self, spark: SparkSession, files: Deliveries, files_version: str, output: str
    ):
        self._spark, self._output = spark, output
        self._files = files
        self._files_version = files_version

    def run(self, only: str | None = None) -> dict[str, Report]:
        """Run incomplete or stale stages, or rerun `only` one stage. Return per-stage reports."""
        if only is not None and only not in STAGE_FOLDERS:
            raise ValueError(
                f"no stage {only!r}: choose from {', '.join(STAGE_FOLDERS)}"
            )
        upstream_version = self._files_version
        reports = {}
        for stage in STAGE_FOLDERS:
            receipt = (
                None if stage == only else self._valid_receipt(stage, upstream_version)
            )
            reused = receipt is not None
            if not reused and only not in (None, stage):
                raise ValueError(
                    f"stage {only!r} needs stage {stage!r} to be finished first"
                )
            receipt = receipt or self._redo(stage, upstream_version)
            reports[stage] = receipt["report"] | {"reused": reused}
            if stage == only:
                break
            upstream_version = receipt["run"]
        return reports

    def _valid_receipt(self, stage: str, upstream_version: str) -> dict | None:
        receipt = read_metadata(self._spark, self._receipt_path(stage)) or {}
        writes_complete = (
            is_write_complete(self._spark, self._path(name))
            for name in STAGE_FOLDERS[stage]
        )
        return (
            receipt
            if receipt.get("source") == upstream_version and all(writes_complete)
            else None
        )

    def _redo(self, stage: str, upstream_version: str) -> dict:
        # Invalidate the receipt first so an interrupted run's partial output is never reused.
        write_metadata(self._spark, self._receipt_path(stage), {})
        spark, path = self._spark, self._path
        runners = {
            "merge": self._merge,
            "clean": lambda: stages.clean(spark, path("merged"), path("cleaned")),
            "process": lambda: stages.process(
                spark, path("cleaned"), path("processed")
            ),
            "stats": lambda: stages.stats(spark, path("processed"), path("stats")),
            "charts": lambda: stages.charts(spark, path("stats"), path("charts")),
        }
        receipt = {
            "source": upstream_version,
            "run": uuid.uuid4().hex,
            "report": runners[stage](),
        }
        write_metadata(self._spark, self._receipt_path(stage), receipt)
        return receipt

    def _merge(self) -> Report:
        inputs = accepted_inputs(self._files)
        counts, merged_rows, rejected_file_count = run_concurrently(
            self._spark,
            lambda: stages.count_input_rows(inputs),
            lambda: write_csv(merge(inputs), self._path("merged")),
            lambda: write_csv(rejected_files(self._files), self._path("set_aside")),
        )
        return counts | {
            "merged_rows": merged_rows,
            "set_aside_files": rejected_file_count,
        }

    def _path(self, name: str) -> str:
        return join_path(self._output, name)

    def _receipt_path(self, stage: str) -> str:
        return self._path(f"receipts/{stage}.json")


def run_in_one_session(inputs: ManifestInputs, output: str) -> Report:
    """Write all pipeline outputs without reading any of them back.

    Input rows are counted in the same pass that computes the fill values.
    """
    counters = [RowCounter(table) for table in inputs]
    fill_values = fit_manifest_fill_values(
        ManifestInputs(*[counter.table for counter in counters])
    )
    with cached(merge_and_clean(inputs, fill_values).select(*COLUMNS)) as cleaned:
        processed = with_features(cleaned)
        report_df = checkpoint_summary(build_report(processed))
        counts, merged_rows, passenger_rows, stat_rows, _ = run_concurrently(
            cleaned.sparkSession,
            lambda: stages.count_input_rows(inputs, counters),
            lambda: write_csv(merge(inputs), join_path(output, "merged")),
            lambda: write_named_tables(
                {"cleaned": cleaned, "processed": processed}, output
            ),
            lambda: write_report(report_df, join_path(output, "stats")),
            lambda: write_charts(report_df, join_path(output, "charts")),
        )
    output_counts = {
        "merged": merged_rows,
        **passenger_rows,
        "stat": sum(stat_rows.values()),
    }
    counts |= {f"{name}_rows": row_count for name, row_count in output_counts.items()}
    return counts | stages.build_imputation_report(fill_values)


def chain(
    spark: SparkSession,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = paths.OUTPUT,
    *,
    stage: str | None = None,
    single_line: bool = False,
) -> Report:
    """Run all incomplete stages, or a single stage, on the three CSV input directories."""
    sources = (labelled, unlabelled, labels)
    _validate_no_path_overlap(spark, output, *sources)
    folders = {kind: [path] for kind, path in zip(ManifestInputs._fields, sources)}
    files = FolderDeliveries(spark, folders, multiline=not single_line)
    return StagedPipeline(spark, files, fingerprint_files(spark, *sources), output).run(
        stage
    )


def run_all(
    spark: SparkSession,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = paths.OUTPUT,
    *,
    single_line: bool = False,
) -> Report:
    """Run the merge, clean, process, stats and charts stages in a single session."""
    _validate_no_path_overlap(spark, output, labelled, unlabelled, labels)
    inputs = stages.read_inputs(
        spark, labelled, unlabelled, labels, single_line=single_line
    )
    return run_in_one_session(inputs, output)


def manifest_files_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the staged pipeline on the input files and return its report tables."""
    output = scratch_folder(spark, "chain")
    files_version = fingerprint_files(
        spark, table_path(spark, data_dir, DELIVERIES_TABLE)
    )
    StagedPipeline(spark, load_deliveries(spark, data_dir), files_version, output).run()
    return read_report(spark, join_path(output, "stats"))


def single_session_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline in a single session and return its row counts and fill values."""
    report = run_in_one_session(
        load_inputs(spark, data_dir), scratch_folder(spark, "run")
    )
    schema = StructType.fromDDL(RUN_COLUMNS)
    return literal_table(spark, [tuple(report[name] for name in schema.names)], schema)


def _validate_no_path_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    for folders in STAGE_FOLDERS.values():
        for folder in folders:
            require_no_overlap(spark, join_path(output, folder), *inputs)
