"""Streaming ingestion of delivered CSV files."""

from collections import defaultdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from purser.operators.reshape import union_tables
from purser.plans.deliveries.records import (
    DELIVERIES_TABLE,
    records,
    rejected_files,
    with_header_validation,
)
from purser.plans.manifest.merging import parse_id
from purser.schema import ID, INPUT_COLUMNS
from purser.sources.batches import BatchLog
from purser.sources.deliveries import (
    DELIVERY_SCHEMA,
    Deliveries,
    FolderDeliveries,
    TableDeliveries,
    escape_glob_paths,
)
from purser.sources.folders import join_path
from purser.sources.parallel import run_concurrently
from purser.sources.scratch import cached, scratch_folder
from purser.streaming.runner import (
    list_batch_files,
    load_stream,
    start_foreach_batch,
    watch_files,
)


class ManifestIngest:
    """Ingests records into one table per input type and quarantines rejected files."""

    def __init__(self, spark: SparkSession, output: str):
        def create_log(name: str, *columns: str) -> BatchLog:
            return BatchLog(
                spark, join_path(output, name), StructType.fromDDL(", ".join(columns))
            )

        self._spark, self._output = spark, output
        self.records = {
            input_type: create_log(
                input_type, "file_id bigint", *[f"{name} string" for name in columns]
            )
            for input_type, columns in INPUT_COLUMNS.items()
        }
        self.quarantine = create_log("quarantine", DELIVERY_SCHEMA, "reason string")
        self._file_counts = create_log(
            "file_counts", "folder string, files bigint, rejected_files bigint"
        )

    def start(self, files: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start ingesting a stream that has one row per delivered file."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with cached(batch_df):
                self._store(TableDeliveries(batch_df), batch_id)

        return start_foreach_batch(files, "append", process_batch, self._output, every)

    def start_on_folders(
        self, root: str, every: str | None = None, *, multiline: bool = True
    ) -> StreamingQuery:
        """Start ingesting files from the subfolders of `root`, including empty files."""

        def process_batch(_: DataFrame, batch_id: int) -> None:
            paths = defaultdict(list)
            for path in escape_glob_paths(
                list_batch_files(self._spark, self._output, batch_id)
            ):
                paths[path.split("/")[-2].replace("\\", "")].append(path)
            if paths:
                self._store(
                    FolderDeliveries(self._spark, paths, multiline=multiline), batch_id
                )

        file_stream = watch_files(self._spark, join_path(root, "*"))
        return start_foreach_batch(
            file_stream, "append", process_batch, self._output, every
        )

    def read(self) -> DataFrame:
        """Count files, rejected files, records, null ids and distinct passengers per folder."""
        committed_batch_ids = self._file_counts.batches()
        id_dfs = [
            log.read(committed_batch_ids).select(
                lit(input_type).alias("folder"), parse_id().alias(ID)
            )
            for input_type, log in self.records.items()
        ]
        records_by_folder = union_tables(*id_dfs).groupBy("folder")
        record_counts = records_by_folder.agg(
            count("*").alias("records"),
            count_if(col(ID).isNull()).alias("records_without_id"),
            count_distinct(ID).alias("passengers"),
        )
        sum_exprs = [F.sum(name).alias(name) for name in ("files", "rejected_files")]
        file_counts = (
            self._file_counts.read(committed_batch_ids)
            .groupBy("folder")
            .agg(*sum_exprs)
        )
        return file_counts.join(record_counts, "folder", "left").fillna(0)

    def _store(self, deliveries: Deliveries, batch_id: int) -> None:
        self.quarantine.write(rejected_files(deliveries), batch_id)
        accepted = records(deliveries, only_accepted=True)
        writes = [
            partial(log.write, accepted.filter(col("folder") == input_type), batch_id)
            for input_type, log in self.records.items()
        ]
        run_concurrently(accepted.sparkSession, *writes)
        # The counts are written last, so they also serve as the batch's commit marker.
        files_by_folder = with_header_validation(deliveries.files).groupBy("folder")
        file_counts = files_by_folder.agg(
            count("*").alias("files"),
            count_if(~col("accepted")).alias("rejected_files"),
        )
        self._file_counts.write(file_counts, batch_id)


def stream_manifest_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available files and return the ingestion counts per folder."""
    ingest = ManifestIngest(spark, scratch_folder(spark, "ingest"))
    ingest.start(load_stream(spark, data_dir, DELIVERIES_TABLE)).awaitTermination()
    return ingest.read()
