"""Path and JSON metadata helpers for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"

# Writer options that force the success marker even if the cluster has it disabled.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def join_path(base: str, *parts: str) -> str:
    """Join path components onto a base directory."""
    return "/".join([base.rstrip("/"), *parts])


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether a path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the success marker of a completed Spark write."""
    return exists(spark, join_path(folder, SUCCESS_MARKER))


def is_subpath(spark: SparkSession, path: str, folder: str) -> bool:
    """Return whether `path` is at or under `folder`, comparing fully qualified paths."""

    def qualify(raw_path: str) -> str:
        fs, hadoop_path = _resolve_hadoop_path(spark, raw_path)
        return join_path(fs.makeQualified(hadoop_path).toString(), "")

    return qualify(path).startswith(qualify(folder))


def require_no_overlap(spark: SparkSession, output: str, *inputs: str) -> None:
    """Raise ValueError if overwriting the output directory would delete an input."""
    for path in inputs:
        if is_subpath(spark, path, output):
            raise ValueError(f"the output {output} would replace the input {path}")


def fingerprint_files(spark: SparkSession, *paths: str) -> str:
    """Return a fingerprint that changes when a file at the paths is added, removed or rewritten."""
    files = spark.read.format("binaryFile").load(list(paths))
    file_hash = xxhash64("path", "length", "modificationTime")
    # The scan skips empty files, so they only affect the file count.
    return f"{len(files._jdf.inputFiles())} files, digest {files.agg(bit_xor(file_hash)).first()[0]}"


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List each file's `uri` using Spark's file index, since a scan would skip empty files."""
    uris = spark.read.format("binaryFile").load(list(paths))._jdf.inputFiles()
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uri_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(uris)
    return DataFrame(
        spark._jsparkSession.createDataset(uri_seq, encoder).toDF(), spark
    ).toDF("uri")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def has_glob_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or []) > 0


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes at a path or glob pattern, including subdirectories."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    statuses = fs.globStatus(hadoop_path) or []
    return sum(
        fs.getContentSummary(status.getPath()).getLength() for status in statuses
    )


@contextmanager
def temporary_child(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary directory under `parent` and delete it recursively on exit."""
    temp_dir = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    """Write a small JSON object to a single file, overwriting any existing contents."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(json.dumps(metadata, indent=2).encode())
    finally:
        stream.close()


def read_metadata(spark: SparkSession, path: str) -> dict[str, Any] | None:
    """Read a JSON object, returning None if the file is missing or only partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()
