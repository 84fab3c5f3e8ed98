"""Tests for scratch storage, batch tables and metadata files."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.types import StructType

from purser.sources import batches, folders, tables
from purser.sources.batches import BatchLog, KeyedTable
from purser.sources.csv_files import write_csv
from purser.sources.scratch import (
    CHECKPOINT_SETTING,
    checkpoint_with_size,
    shared_root,
    written,
)
from tests.compare import assert_same_rows, read_csv_records

SCHEMA = "key int, value string"


def make_unconfigured_session(master):
    """Return a stub session with no shared checkpoint directory configured."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.fixture
def unreliable(spark):
    """Return 30,000 rows from tasks that each fail after the last row of their first attempt."""

    def fail_first_attempt(record_batches):
        yield from record_batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError

    return spark.range(30_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    shared_dir = spark.conf.get(CHECKPOINT_SETTING)
    assert shared_dir in shared_root(spark)
    assert {
        shared_dir in path for path in written(spark.range(3), "test").inputFiles()
    } == {True}


def test_shared_dir_is_optional_only_in_local_mode():
    assert Path(
        shared_root(make_unconfigured_session("local[2]")).removeprefix("file://")
    ).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_root(make_unconfigured_session("yarn"))


def test_task_retries_do_not_inflate_row_counts(unreliable, tmp_path):
    checkpointed_df, size = checkpoint_with_size(unreliable)
    assert size.rows == checkpointed_df.count() == 30_000
    assert (
        write_csv(unreliable, str(tmp_path))
        == len(read_csv_records(tmp_path))
        == 30_000
    )


def test_checkpoint_size_measures_strings_in_bytes(frame):
    _, size = checkpoint_with_size(frame([(1, "é" * 1000), (2, None)], SCHEMA))
    assert size.rows == 2 and 2000 < size.bytes < 2100


def test_batch_log_overwrites_same_batch_id(spark, frame, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert_same_rows(log.read(), [])
    for batch_id, value in [(9, "a"), (10, "b"), (10, "c")]:
        log.write(frame([(batch_id, value)], SCHEMA), batch_id)
    assert_same_rows(log.read(), [(9, "a"), (10, "c")])
    assert_same_rows(log.latest(), [(10, "c")])


def test_keyed_table_upsert_matches_dict_update(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "CHANGES_PER_SNAPSHOT", 3)
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL(SCHEMA), "key")
    expected = {}
    for changes in [{1: "a", 2: "b"}, {2: None}, {3: "c"}, {}, {1: "d"}]:
        table.upsert(frame(changes.items(), SCHEMA), table.next_batch())
        expected |= changes
        assert_same_rows(table.read(), expected.items())
    assert [path.name for path in (tmp_path / "snapshots").iterdir()] == ["batch=2"]


def test_temporary_dir_cleanup_preserves_parent(spark, tmp_path):
    (tmp_path / "other").touch()
    with folders.temporary_child(spark, str(tmp_path), "work") as temp_dir:
        spark.range(3).write.parquet(f"{temp_dir}/rows")
    assert [path.name for path in tmp_path.iterdir()] == ["other"]


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    # Simulate a partial write with deliberately truncated JSON.
    (tmp_path / "half.json").write_text('{"age": 2')
    assert folders.read_metadata(spark, str(tmp_path / "half.json")) is None
    folders.write_metadata(spark, str(tmp_path / "half.json"), {"cabin": " ö"})
    assert folders.read_metadata(spark, str(tmp_path / "half.json")) == {"cabin": " ö"}


def test_fingerprint_changes_when_files_change(spark, tmp_path):
    fingerprints = []
    for name, text in [("a.csv", "1"), ("a.csv", "12"), ("b.csv", "1"), ("c.csv", "")]:
        (tmp_path / name).write_text(text)
        fingerprints.append(folders.fingerprint_files(spark, str(tmp_path)))
    assert len(set(fingerprints)) == len(fingerprints)
    assert folders.fingerprint_files(spark, str(tmp_path)) == fingerprints[-1]


@pytest.mark.parametrize("files_per_core, is_dealt_out", [(0, True), (1, False)])
def test_repartitions_only_when_scan_leaves_cores_idle(
    spark, tmp_path, monkeypatch, files_per_core, is_dealt_out
):
    monkeypatch.setattr(tables, "_UNSPLIT_BYTES_PER_CORE", 0)
    num_files = max(files_per_core * spark.sparkContext.defaultParallelism, 1)
    spark.range(10_000, numPartitions=num_files).write.parquet(
        str(tmp_path / "numbers")
    )
    df = tables.load(spark, str(tmp_path), "numbers")
    assert (tables.spread(df, str(tmp_path / "numbers")) is not df) == is_dealt_out
