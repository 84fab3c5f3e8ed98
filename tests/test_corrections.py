"""Tests for upserting corrections into the passenger store and refreshing the report."""

import pytest

from purser.jobs import maintenance
from purser.plans.updates.corrections import PassengerStore
from purser.schema import ID
from purser.sources.batches import BatchLog
from tests.compare import assert_matches_statement, assert_same_rows, read_csv_records
from tests.tables import (
    make_edge_case_tables,
    format_csv,
    passenger,
    update,
    write_data_folder,
    write_table,
)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store of two men and one woman with a median age of 40, and return its path."""
    labelled = [
        passenger(1, age="40"),
        passenger(2, age="50", sex="female"),
        passenger(None),
    ]
    data_dir = write_data_folder(tmp_path / "data", passengers_labelled=labelled)
    table_names = "passengers_labelled", "passengers_unlabelled", "survival_labels"
    inputs = [f"{data_dir}/{name}.parquet" for name in table_names]
    store_dir = str(tmp_path / "store")
    assert maintenance.create_store(spark, *inputs, store_dir) == {"stored_rows": 3}
    return store_dir


@pytest.fixture
def upsert(spark, tmp_path_factory):
    def run_upsert(store, *updates):
        path = tmp_path_factory.mktemp("updates") / "log.parquet"
        write_table(path, "passenger_updates", updates)
        return maintenance.upsert(spark, str(path), store)

    return run_upsert


def test_upsert_replaces_entire_row_and_ignores_stale_updates(spark, store, upsert):
    first_batch = (
        update(10, 1, day=5, age=None, name=None),
        update(11, 3, day=None),
        update(12, None, 1),
    )
    assert upsert(store, *first_batch, first_batch[2]) == {
        "inserted": 1,
        "replaced": 1,
        "untouched": 2,
    }
    stale_updates = (
        update(13, 1, day=4),
        update(9, 1, day=5),
        update(14, 1, day=None),
        update(8, 3, None),
    )
    assert upsert(store, *stale_updates, *first_batch) == {
        "inserted": 0,
        "replaced": 0,
        "untouched": 4,
    }

    passenger_store = PassengerStore(spark, store)
    stored_df = passenger_store.read().selectExpr(
        ID, "update_id", "age", "name IS NULL"
    )
    expected = [(1, 10, 40.0, True), (2, None, 50.0, False), (3, 11, 30.0, False)]
    assert_same_rows(stored_df, [*expected, (None, None, 30.0, False)])
    assert_same_rows(passenger_store.set_aside().select("update_id"), [(12,)])


def test_interrupted_upsert_leaves_store_readable_and_can_be_retried(
    spark, store, upsert, tmp_path
):
    original_write = BatchLog.write

    def fail_before_commit(log, df, batch_id):
        original_write(log, df, batch_id)
        for success_marker in (tmp_path / "store" / "passengers" / "changes").glob(
            "*/_SUCCESS"
        ):
            success_marker.unlink()
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "write", fail_before_commit)
        upsert(store, update(10, 1, day=5))
    assert_same_rows(
        PassengerStore(spark, store).read().select("update_id"), [(None,)] * 3
    )
    assert upsert(store, update(10, 1, day=5)) == {
        "inserted": 0,
        "replaced": 1,
        "untouched": 2,
    }


def test_upsert_accepts_csv_updates_in_arbitrary_batches(
    spark, awkward_dir, input_paths, tmp_path
):
    store = str(tmp_path / "store")
    updates = make_edge_case_tables()["passenger_updates"]
    maintenance.create_store(spark, *input_paths, store)
    for batch_id in range(3):
        path = tmp_path / f"{batch_id}.csv"
        path.write_bytes(format_csv(list(updates[0]), updates[batch_id::3]).encode())
        maintenance.upsert(spark, str(path), store)
    stored_df = PassengerStore(spark, store).read()
    assert_matches_statement(stored_df, "upsert_passenger_updates", awkward_dir)


def test_refresh_removes_empty_groups_and_is_idempotent(spark, store, upsert, tmp_path):
    def refresh():
        report = maintenance.refresh(spark, store, str(tmp_path / "stats"))
        return report, {
            path.name: read_csv_records(path) for path in (tmp_path / "stats").iterdir()
        }

    _, before = refresh()
    upsert(store, update(10, 2, day=1, sex="male"))
    (first_report, after), (second_report, after_rerun) = refresh(), refresh()
    assert [row["sex"] for row in before["survival_by_sex"]] == ["female", "male"]
    assert [row["sex"] for row in after["survival_by_sex"]] == ["male"]
    assert (first_report["resized_groups"], second_report["resized_groups"]) == (2, 0)
    assert after_rerun == after


def test_refresh_raises_for_nonexistent_store(spark, tmp_path):
    with pytest.raises(ValueError, match="has not been created"):
        maintenance.refresh(spark, str(tmp_path / "nothing"), str(tmp_path / "stats"))
