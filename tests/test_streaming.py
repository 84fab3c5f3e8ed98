"""Tests that streaming matches batch results regardless of micro-batch boundaries or restarts."""

import random
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import pmod, xxhash64

from purser.jobs import streams
from purser.schema import ID, LABEL_COLUMNS, UNLABELLED_COLUMNS
from purser.sources import batches
from purser.sources.batches import BatchLog, bucket_for_key
from purser.streaming.backfill import LabelBackfill
from purser.streaming.ingest import ManifestIngest
from purser.streaming.runner import read_stream
from purser.streaming.updates import (
    CurrentSurvival,
    DailyUpdateQuality,
    ProcessedUpdates,
)
from purser.streaming.words import (
    StreamingWordCounts,
    StreamingWordLengths,
    stream_word_count,
)
from tests.compare import assert_matches_statement, assert_same_rows, statement_rows
from tests.tables import (
    make_edge_case_tables,
    format_csv,
    passenger,
    update,
    write_manifest_files,
    write_table,
)

NUM_BATCHES = 3


def get_batch_rows(table: str, batch_index: int) -> list[dict]:
    rows = make_edge_case_tables()[table]
    return random.Random(12).sample(rows, len(rows))[batch_index::NUM_BATCHES]


def write_input_batch(root: Path, table: str, batch_index: int) -> str:
    write_table(
        root / table / f"{batch_index}.parquet",
        table,
        get_batch_rows(table, batch_index),
    )
    return str(root / table)


def remove_last_commit(output: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    last_commit = max(
        (output / "checkpoint" / "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


def run_batches_with_replay(output: Path, run_batch) -> None:
    """Call `run_batch` for each batch index. Fail the second midway, retry it, then replay it."""
    original_write = BatchLog.write
    call_counter = count()

    def write_once_and_fail(log, df, batch_id):
        if next(call_counter) == 0:
            original_write(log, df, batch_id)
        raise InterruptedError

    run_batch(0)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchLog, "write", write_once_and_fail)
        run_batch(1)
    run_batch(1)
    remove_last_commit(output)
    run_batch(2)


@pytest.mark.parametrize(
    "name, table, job, kept",
    [
        (
            "current_survival",
            "passenger_updates",
            streams.follow_survival,
            CurrentSurvival,
        ),
        (
            "daily_update_quality",
            "passenger_updates",
            streams.follow_quality,
            DailyUpdateQuality,
        ),
        ("word_count", "book_lines", streams.follow_word_counts, StreamingWordCounts),
        (
            "word_length_stats",
            "book_lines",
            streams.follow_word_lengths,
            StreamingWordLengths,
        ),
    ],
)
def test_aggregates_recover_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, name, table, job, kept
):
    monkeypatch.setattr(batches, "CHANGES_PER_SNAPSHOT", 2)
    output = tmp_path / "output"
    run_batches_with_replay(
        output, lambda i: job(spark, write_input_batch(tmp_path, table, i), str(output))
    )
    assert_matches_statement(
        kept(spark, str(output)).read(), f"stream_{name}", awkward_dir
    )


@pytest.mark.parametrize("bundle_size", [2, 16])
def test_label_backfill_recovers_after_restart(
    spark, awkward_dir, tmp_path, monkeypatch, bundle_size
):
    monkeypatch.setattr(batches, "BATCHES_PER_BUNDLE", bundle_size)

    def run_batch(batch_index):
        inputs = [
            write_input_batch(tmp_path, t, batch_index)
            for t in ("passengers_unlabelled", "survival_labels")
        ]
        streams.follow_labels(spark, *inputs, str(output))

    output = tmp_path / "output"
    run_batches_with_replay(output, run_batch)
    result_df = LabelBackfill(spark, str(output)).read()
    assert_matches_statement(result_df, "stream_label_backfill", awkward_dir)


def test_late_label_replaces_unlabelled_row(spark, tmp_path):
    def ingest_batch(file_name, passengers, labels):
        input_dirs = tmp_path / "passengers", tmp_path / "labels"
        contents = format_csv(UNLABELLED_COLUMNS, passengers), format_csv(
            LABEL_COLUMNS, labels
        )
        for input_dir, content in zip(input_dirs, contents):
            input_dir.mkdir(exist_ok=True)
            (input_dir / file_name).write_text(content)
        streams.follow_labels(spark, *map(str, input_dirs), str(tmp_path / "output"))
        return (
            LabelBackfill(spark, str(tmp_path / "output")).read().select(ID, "survived")
        )

    assert_same_rows(
        ingest_batch("1.csv", [passenger(1)], [passenger(2, survived="0")]), [(1, None)]
    )
    backfilled_df = ingest_batch("2.csv", [passenger(2)], [passenger(1, survived="1")])
    assert_same_rows(backfilled_df, [(1, "1"), (2, "0")])


def test_stream_fails_on_csv_with_mixed_line_endings(spark, tmp_path):
    (tmp_path / "passengers.csv").write_text(
        format_csv(UNLABELLED_COLUMNS, [passenger(1)])
    )
    (tmp_path / "labels.csv").write_bytes(b"PassengerId,Survived\n1,1\r\n")
    paths = [
        str(tmp_path / name) for name in ("passengers.csv", "labels.csv", "output")
    ]
    with pytest.raises(StreamingQueryException, match="mixes LF and CRLF"):
        streams.follow_labels(spark, *paths)


@contextmanager
def other_buckets_unreadable(spark, output: Path, passenger_id: int):
    """Temporarily corrupt the Parquet files in every bucket except the one for `passenger_id`."""
    bucket_df = spark.range(passenger_id, passenger_id + 1).select(
        bucket_for_key(spark, str(output), "id")
    )
    target_bucket = f"bucket={bucket_df.first()[0]}"
    files = output.rglob("bucket=*/*.parquet")
    backups = {
        path: path.read_bytes() for path in files if path.parent.name != target_bucket
    }
    assert len(backups) >= 7
    for path in backups:
        path.write_bytes(b"not Parquet at all")
    yield
    for path, content in backups.items():
        path.write_bytes(content)


def test_small_update_batch_reads_only_affected_bucket(spark, tmp_path):
    def ingest_batch(file_name, updates):
        write_table(tmp_path / "updates" / file_name, "passenger_updates", updates)
        streams.follow_survival(spark, str(tmp_path / "updates"), str(output))

    output = tmp_path / "output"
    ingest_batch("1.parquet", [update(key, key, 1) for key in range(100)])
    with other_buckets_unreadable(spark, output, 5):
        ingest_batch("2.parquet", [update(100, 5, 2, sex="female", survived="1")])
    expected = [
        ("male", 3, 99, 0, 0.0, 30.0, 8.0),
        ("female", 3, 1, 1, 100.0, 30.0, 8.0),
    ]
    assert_same_rows(CurrentSurvival(spark, str(output)).read(), expected)


def test_update_batch_writes_one_file_per_bucket(spark, tmp_path):
    session = spark.newSession()
    output = tmp_path / "output"
    for batch_id, num_partitions in enumerate([4, 3]):
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        updates = [update(100 * batch_id + key, key, 1) for key in range(100)]
        write_table(
            tmp_path / "updates" / f"{batch_id}.parquet", "passenger_updates", updates
        )
        streams.follow_survival(session, str(tmp_path / "updates"), str(output))
        files = output.glob(f"passengers/changes/batch={batch_id}/bucket=*/*.parquet")
        assert sorted(path.parent.name for path in files) == [
            f"bucket={n}" for n in range(4)
        ]


def test_existing_output_dir_keeps_original_bucket_count(spark, tmp_path):
    (tmp_path / "buckets.json").write_text('{"buckets": 5}')
    bucket = bucket_for_key(spark, str(tmp_path), "id", as_shuffled=True)
    assert spark.range(100).filter(bucket != pmod(xxhash64("id"), 5)).isEmpty()


def test_malformed_and_duplicate_updates_count_each_passenger_once(spark, tmp_path):
    first_batch = [
        update(1, 1, 2),
        update(1, 1, 2),
        update(2, None, 2),
        update(3, -2, None),
    ]
    last_batch = [
        update(1, 1, 2),
        update(4, 1, None, age="70"),
        update(5, -2, 1, sex=None, fare="?"),
    ]
    for batch_id, updates in enumerate([first_batch, [], last_batch]):
        write_table(
            tmp_path / "updates" / f"{batch_id}.parquet", "passenger_updates", updates
        )
        streams.follow_survival(
            spark, str(tmp_path / "updates"), str(tmp_path / "output")
        )
    expected = [("male", 3, 1, 0, 0.0, 30.0, 8.0), (None, 3, 1, 0, 0.0, 30.0, None)]
    assert_same_rows(CurrentSurvival(spark, str(tmp_path / "output")).read(), expected)


def test_small_label_batch_reads_only_affected_bucket(spark, tmp_path):
    def ingest_batch(file_name, passengers, labels):
        write_table(
            tmp_path / "passengers" / file_name, "passengers_unlabelled", passengers
        )
        write_table(tmp_path / "labels" / file_name, "survival_labels", labels)
        streams.follow_labels(
            spark, f"{tmp_path}/passengers", f"{tmp_path}/labels", str(output)
        )

    output = tmp_path / "output"
    ingest_batch("1.parquet", map(passenger, range(100)), [])
    with other_buckets_unreadable(spark, output, 5):
        ingest_batch("2.parquet", [], [passenger(5, survived="1")])
    result_df = LabelBackfill(spark, str(output)).read().select(ID, "survived")
    assert_same_rows(
        result_df, [(key, "1" if key == 5 else None) for key in range(100)]
    )


def test_results_persist_when_success_markers_are_disabled(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    counts_df = stream_word_count(session, awkward_dir)
    assert_matches_statement(counts_df, "stream_word_count", awkward_dir)


def test_batch_reads_only_its_own_files_from_compacted_source_log(spark, tmp_path):
    session = spark.newSession()
    output = str(tmp_path / "output")
    session.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for name, body in {"1.csv": "PassengerId,Survived\n1,1", "2 [b].csv": ""}.items():
        write_manifest_files(
            tmp_path / "in", [{"folder": "labels", "file_name": name, "body": body}]
        )
        streams.follow_deliveries(session, str(tmp_path / "in"), output)
    assert_same_rows(ManifestIngest(spark, output).read(), [("labels", 2, 1, 1, 0, 1)])


def test_manifest_ingest_recovers_after_restart(spark, awkward_dir, tmp_path):
    def run_batch(batch_index):
        write_manifest_files(
            tmp_path / "delivered", get_batch_rows("manifest_files", batch_index)
        )
        streams.follow_deliveries(spark, str(tmp_path / "delivered"), str(output))

    output = tmp_path / "output"
    run_batches_with_replay(output, run_batch)
    ingest = ManifestIngest(spark, str(output))
    assert_matches_statement(ingest.read(), "stream_manifest_ingest", awkward_dir)
    validation_results = statement_rows("validate_manifest_files", awkward_dir)
    expected_reasons = [
        (file.folder, f"lacks {file.lacking}" if file.lacking else "unknown folder")
        for file in validation_results
        if not file.accepted
    ]
    assert_same_rows(
        ingest.quarantine.read().select("folder", "reason"), expected_reasons
    )


def test_updates_are_processed_exactly_once_with_initial_fill_values(
    spark, awkward_dir, input_paths, tmp_path
):
    output = tmp_path / "output"
    for batch_index in range(NUM_BATCHES):
        manifest_paths = ["gone"] * 3 if batch_index else input_paths
        updates_path = write_input_batch(tmp_path, "passenger_updates", batch_index)
        streams.follow_updates(spark, updates_path, *manifest_paths, str(output))
        if batch_index == 1:
            remove_last_commit(output)
    processed_df = ProcessedUpdates(spark, str(output)).read()
    assert_matches_statement(processed_df, "stream_process_updates", awkward_dir)


def test_running_query_publishes_after_each_micro_batch(spark, tmp_path):
    def write_input_file(file_number, line):
        write_table(
            tmp_path / "lines" / f"{file_number}.parquet",
            "book_lines",
            [{"line": line}],
        )

    write_input_file(1, "to be")
    counts = StreamingWordCounts(spark, str(tmp_path / "output"))
    query = counts.start(
        read_stream(spark, str(tmp_path / "lines")), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert dict(counts.read().collect()) == {"to": 1, "be": 1}
        write_input_file(2, "or not TO")
        query.processAllAvailable()
        assert dict(counts.read().collect()) == {"to": 2, "be": 1, "or": 1, "not": 1}
    finally:
        query.stop()
