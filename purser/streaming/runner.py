"""Helpers for reading tables as streams and starting streaming queries.

Every streaming job keeps its tables and its checkpoint in one output folder. Restarting with the
same folder resumes the job: Spark replays an uncommitted batch with the same batch id, and writes
are idempotent because the output tables overwrite a replayed batch.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from purser.sources.csv_files import (
    detect_line_ending,
    reader_options,
    validate_line_ending,
)
from purser.sources.folders import join_path, exists, is_file
from purser.sources.tables import is_parquet, table_path

# Limit the size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 256 << 30
FILES_PER_BATCH = 100_000

# There is no watermark, so state is unbounded; RocksDB keeps it on disk instead of on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet files, or CSV files with headers, as a stream.

    The format, schema and line ending are inferred from the existing files. A CSV file with a
    different layout fails the query.
    """
    if is_parquet(spark, path):
        schema = spark.read.parquet(path).schema
        return _load_file_stream(
            spark, spark.readStream.format("parquet").schema(schema), path
        )
    line_ending = detect_line_ending(spark, path)
    options = reader_options(line_end=line_ending)
    schema = spark.read.options(**options).csv(path).schema
    reader = spark.readStream.format("csv").options(**options).schema(schema)
    return validate_line_ending(_load_file_stream(spark, reader, path), line_ending)


def watch_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return a stream that triggers a batch on new files; list them with `list_batch_files`."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").option(
        "maxFilesPerTrigger", FILES_PER_BATCH
    )
    return reader.schema(schema).load(pattern).select("path")


def list_batch_files(spark: SparkSession, output: str, batch_id: int) -> list[str]:
    """Return the URIs of the files in one batch of `watch_files`.

    Empty files produce no rows in the stream, so the URIs are read from the query's checkpoint.
    """
    log_path = join_path(output, "checkpoint", "sources", "0", str(batch_id))
    log_path = log_path if exists(spark, log_path) else f"{log_path}.compact"
    entries = spark.read.json(log_path, "path string, batchId bigint").filter(
        col("batchId") == batch_id
    )
    return [entry.path for entry in entries.collect()]


def stream_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet or plain text files as a stream with a `line` column."""
    if is_parquet(spark, path):
        return read_stream(spark, path)
    return _load_file_stream(spark, spark.readStream.format("text"), path).toDF("line")


def load_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table in `data_dir` as a stream."""
    return read_stream(spark, table_path(spark, data_dir, table_name))


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, no matter how late the duplicates arrive.

    Streaming `dropDuplicates` shuffles without a map-side combine. To avoid skew from hot keys, a
    first pass salts the key with the input partition id, leaving one row per key and partition.
    """
    salted = stream.withColumn("_origin", spark_partition_id())
    return salted.dropDuplicates([key, "_origin"]).drop("_origin").dropDuplicates([key])


def start(
    spark: SparkSession, writer: DataStreamWriter, output: str, every: str | None
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "1 minute"), or `availableNow` if unset."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", join_path(output, "checkpoint")
    ).trigger(**trigger)
    with _use_default_settings(spark, STATE_SETTINGS):
        return writer.start()


def start_foreach_batch(
    stream: DataFrame,
    output_mode: str,
    process_batch: Callable[[DataFrame, int], None],
    output: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each micro-batch and its id."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return start(stream.sparkSession, writer, output, every)


def _load_file_stream(
    spark: SparkSession, reader: DataStreamReader, path: str
) -> DataFrame:
    if is_file(spark, path):
        # The file source requires a directory or a glob, so convert the file path to a glob.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).load(path)


@contextmanager
def _use_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs; a query copies them at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
