import pytest
from pyspark.sql.types import StructType

from purser.sources import batches
from purser.sources.batches import BundledLog, bucketed_schema
from tests.compare import assert_same_rows


def make_bucket_rows(*batch_ids):
    return [(batch_id, bucket) for batch_id in batch_ids for bucket in (0, 1)]


@pytest.fixture
def log(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_BUNDLE", 2)
    return BundledLog(
        spark, str(tmp_path / "log"), bucketed_schema(StructType.fromDDL("id bigint"))
    )


@pytest.fixture
def write(frame, log):
    def write_batches(*batch_ids):
        for batch_id in batch_ids:
            log.write(
                frame(make_bucket_rows(batch_id), "id bigint, bucket int"), batch_id
            )

    return write_batches


def test_reads_full_history_from_compacted_files(log, write):
    assert log.read_through(-1).collect() == []
    write(0, 1, 2, 2, 3, 4, 5, 6, 6)
    for last_batch_id in range(7):
        assert_same_rows(
            log.read_through(last_batch_id), make_bucket_rows(*range(last_batch_id + 1))
        )
    assert len(log.read_through(6).inputFiles()) == 6


def test_incomplete_bundle_is_skipped_and_rebuilt(log, write, tmp_path):
    write(0, 1, 2)
    success_marker = tmp_path / "log-bundles" / "batch=1" / "_SUCCESS"
    success_marker.unlink()
    assert_same_rows(log.read_through(2), make_bucket_rows(0, 1, 2))
    write(2)
    assert success_marker.exists()
    assert_same_rows(log.read_through(2), make_bucket_rows(0, 1, 2))
