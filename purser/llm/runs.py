"""Resumable execution of pipeline stages over a corpus.

Each stage attempt writes to a new directory, then writes a manifest recording that directory and
its input. A stage's output is reused as long as its manifest references the current output of the
upstream stage. Nothing is deleted, so output from earlier runs stays readable.
"""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from purser.sources import folders
from purser.sources.tables import load_repartitioned, table_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def run_stages(
    spark: SparkSession,
    stages: Sequence[Stage],
    data_dir: str,
    output_dir: str,
    *,
    other_tables: Sequence[str] = (),
) -> dict[str, dict]:
    """Run incomplete stages on `documents` and report every stage's `folder`, `rows` and `reused`.

    All stages rerun if any file changes in `documents` or in the `other_tables` they read. Changes
    to stage code are not detected and require a new output directory.
    """
    input_paths = [
        table_path(spark, data_dir, name) for name in ("documents", *other_tables)
    ]
    source_id = "; ".join(
        folders.fingerprint_files(spark, path) for path in input_paths
    )
    docs_df = load_repartitioned(spark, data_dir, "documents")
    report = {}
    for name, stage in stages:
        cached_manifest = _valid_receipt(spark, output_dir, name, source_id)
        manifest = cached_manifest or _store(
            stage(spark, docs_df, data_dir), output_dir, name, source_id
        )
        source_id = manifest["attempt"]
        stage_dir = folders.join_path(output_dir, manifest["attempt"])
        report[name] = {
            "folder": stage_dir,
            "rows": manifest["rows"],
            "reused": bool(cached_manifest),
        }
        docs_df = spark.read.parquet(stage_dir)
    return report


def _valid_receipt(
    spark: SparkSession, output_dir: str, stage_name: str, source_id: str
) -> dict | None:
    manifest = folders.read_metadata(
        spark, folders.join_path(output_dir, f"{stage_name}.json")
    )
    if manifest is None or manifest["source"] != source_id:
        return None
    is_complete = folders.is_write_complete(
        spark, folders.join_path(output_dir, manifest["attempt"])
    )
    return manifest if is_complete else None


def _store(df: DataFrame, output_dir: str, stage_name: str, source_id: str) -> dict:
    attempt_id = f"{stage_name}-{uuid.uuid4().hex}"
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **folders.SUCCESS_MARKER_OPTIONS
    )
    writer.parquet(folders.join_path(output_dir, attempt_id))
    manifest = {
        "source": source_id,
        "attempt": attempt_id,
        "rows": observation.get["rows"],
    }
    folders.write_metadata(
        df.sparkSession, folders.join_path(output_dir, f"{stage_name}.json"), manifest
    )
    return manifest
