"""Tests for passenger version history and point-in-time statistics."""

from datetime import date, datetime

import pytest

from purser.jobs import maintenance, stages
from purser.plans.manifest.merging import INPUT_TABLES
from purser.plans.updates.history import passenger_history, survival_timeline
from purser.schema import COLUMNS, ID
from tests.compare import assert_matches_statement, assert_same_rows, read_csv_records
from tests.tables import passenger, update, write_data_folder


@pytest.fixture
def corrected_dir(tmp_path):
    """Write one passenger with three updates (two sharing a timestamp) and one new passenger."""
    updates = [
        update(12, 1, day=5, survived="1"),
        update(11, 1, day=5, sex="female"),
        update(13, 1, day=2, sex="female", survived="1"),
        update(14, 2, day=None, survived=None),
        update(15, None, day=3),
    ]
    tables = {"passengers_labelled": [passenger(1)], "passenger_updates": updates * 2}
    return write_data_folder(tmp_path, **tables)


def test_version_validity_intervals_are_contiguous(spark, corrected_dir):
    history = passenger_history(spark, corrected_dir)
    march_2 = datetime(2025, 3, 2)
    march_5 = datetime(2025, 3, 5)
    assert_same_rows(
        history.select(ID, "update_id", "valid_from", "valid_to", "superseded_by"),
        [
            (1, None, None, march_2, 13),
            (1, 13, march_2, march_5, 11),
            (1, 11, march_5, march_5, 12),
            (1, 12, march_5, None, None),
            (2, 14, None, None, None),
        ],
    )


def test_current_versions_match_upsert_result(spark, awkward_dir):
    current = passenger_history(spark, awkward_dir).filter("superseded_by IS NULL")
    merged = current.select(*COLUMNS, "update_id")
    assert_matches_statement(merged, "upsert_passenger_updates", awkward_dir)


def test_timeline_moves_passenger_between_groups_on_update_date(spark, corrected_dir):
    assert_same_rows(
        survival_timeline(spark, corrected_dir),
        [
            ("male", 3, None, 2, 2, 0, 0.0),
            ("male", 3, date(2025, 3, 2), -1, 1, None, None),
            ("male", 3, date(2025, 3, 5), 1, 2, 1, 100.0),
            ("female", 3, date(2025, 3, 2), 1, 1, 1, 100.0),
            ("female", 3, date(2025, 3, 5), -1, 0, None, None),
        ],
    )


@pytest.mark.parametrize(
    "moment, sex", [("2025-03-01T23:59", "male"), ("2025-03-02", "female")]
)
def test_rewind_writes_cleaned_point_in_time_snapshot(
    spark, corrected_dir, tmp_path, moment, sex
):
    tables = "passenger_updates", *INPUT_TABLES.values()
    inputs = [f"{corrected_dir}/{name}.parquet" for name in tables]
    cleaned = str(tmp_path / "then")
    assert maintenance.rewind(spark, moment, *inputs, cleaned) == {"cleaned_rows": 2}
    stages.process(spark, cleaned, str(tmp_path / "processed"))
    sex_by_id = {
        row[ID]: row["sex"] for row in read_csv_records(tmp_path / "processed")
    }
    assert sex_by_id == {"1": sex, "2": "male"}
