"""Scratch storage that survives executor loss.

All data is written under the shared directory set in `spark.checkpoint.dir`. Only local sessions
may leave it unset, in which case a temporary directory is used and removed on process exit.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from purser.session import advisory_partition_bytes
from purser.sources.folders import join_path, is_subpath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# A table is small if it has at most this many rows and fits within the advisory partition size.
SMALL_TABLE_ROWS = 200_000

_BYTES_PER_FIELD = 8
_NARROW_ROWS_PER_TASK = 1_000_000


class TableSize(NamedTuple):
    """A table's row count, estimated size in bytes, and whether it fits in a single task."""

    rows: int
    bytes: int
    is_small: bool


def shared_root(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared checkpoint directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        configured_dir and not is_subpath(spark, current_dir, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir or _local_root(spark))
    return sc.getCheckpointDir()


def _local_root(spark: SparkSession) -> str:
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="purser-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path in shared storage."""
    return join_path(shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    return checkpoint(df.observe(observation, *metric_cols)), observation.get


def checkpoint_with_size(df: DataFrame) -> tuple[DataFrame, TableSize]:
    """Checkpoint a DataFrame and measure it so that callers can choose a plan by size."""
    return _store_and_measure(df, checkpoint)


def materialize_with_size(df: DataFrame, purpose: str) -> tuple[DataFrame, TableSize]:
    """Materialize a DataFrame as Parquet and measure its size.

    Use this for iterative joins. A checkpoint inherits the optimizer's size estimate, and repeated
    joins multiply those estimates until they are too large to compute.
    """
    return _store_and_measure(df, partial(written, purpose=purpose))


def estimate_task_count(spark: SparkSession, size: TableSize) -> int:
    """Estimate the task count for a table of narrow rows, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, size.rows // _NARROW_ROWS_PER_TASK
    )


def checkpoint_summary(df: DataFrame) -> DataFrame:
    """Checkpoint a reused aggregate. If small, coalesce it to one partition to avoid shuffles."""
    checkpointed, size = checkpoint_with_size(df)
    return checkpointed.coalesce(1) if size.is_small else checkpointed


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage and read it back.

    Unlike a checkpoint, this supports column pruning and gives the optimizer an accurate size.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _store_and_measure(
    df: DataFrame, materialize: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, TableSize]:
    fixed_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    row_bytes = sum(map(_variable_bytes, df.schema), fixed_bytes)
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, count("*").alias("rows"), F.sum(row_bytes).alias("bytes")
        )
    )
    row_count = observation.get["rows"]
    total_bytes = observation.get["bytes"] or 0
    is_small = (
        row_count <= SMALL_TABLE_ROWS
        and total_bytes <= advisory_partition_bytes(df.sparkSession)
    )
    return materialized, TableSize(row_count, total_bytes, is_small)


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    return coalesce(octet_length(col(field.name).cast("string")), lit(0))
