"""Tests for counting a run's input rows without an extra scan."""

import pytest

from purser.jobs import stages
from purser.jobs.chain import single_session_run
from purser.operators.frequencies import RowCounter, row_counts
from purser.plans.manifest.merging import load_input
from tests.compare import get_executed_plan
from tests.tables import write_data_folder


def test_row_counter_preserves_column_pruning(spark, awkward_dir):
    counter = RowCounter(load_input(spark, awkward_dir, "labelled"))
    assert "ReadSchema: struct<age:string>" in get_executed_plan(
        counter.table.select("age")
    )


def test_recomputed_partitions_are_counted_once(spark):
    df = spark.range(10, numPartitions=3)
    counter = RowCounter(df)
    # Sorting computes its input twice: once to sample range partition bounds and once for the rows.
    counter.table.orderBy(-df.id).collect()
    assert counter.rows() is None
    assert row_counts({"numbers": df}, [counter]) == {"numbers": 10}
