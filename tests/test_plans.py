"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from purser.catalog import QUERIES
from purser.plans.manifest.cleaning import load_cleaned_passengers
from tests.compare import get_executed_plan


@pytest.fixture
def plan(spark, awkward_dir):
    return lambda name: get_executed_plan(QUERIES[name](spark, awkward_dir))


def get_shuffle_keys(plan):
    """Return the partitioning columns of each hash shuffle, from last shuffle to first."""
    keys = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    return [re.findall(r"(\w+)#", key) for key in keys]


def get_scanned_columns(plan):
    return set(
        re.findall(r"(\w+)#", ",".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )


def test_merge_clean_and_process_use_one_shuffle_and_no_joins(plan):
    physical_plan = plan("process_passengers")
    assert get_shuffle_keys(physical_plan) == [["passenger_id"]]
    assert "Join" not in physical_plan and "Python" not in physical_plan


def test_hot_keys_are_partially_aggregated_before_shuffle(plan):
    assert "partial_min" in plan("clean_passengers").split("Exchange")[-1]


def test_report_tables_share_one_additional_shuffle(plan):
    physical_plan = plan("survival_stats_tables")
    assert len(get_shuffle_keys(physical_plan)) == 2
    assert physical_plan.count("FileScan") == 3


@pytest.mark.parametrize("name", ["word_mean", "word_median", "text_word_report"])
def test_word_length_statistics_do_not_shuffle_by_word(plan, name):
    physical_plan = plan(name)
    assert ["word"] not in get_shuffle_keys(physical_plan)
    assert physical_plan.count("Generate") == 1 and "Python" not in physical_plan


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_words", {"line"}),
        ("id_reconciliation", {"passenger_id"}),
        ("sex_rule_evaluation", {"survived", "pclass", "sex"}),
        ("fare_percentiles_approx", {"pclass", "embarked", "fare"}),
    ],
)
def test_scan_prunes_unused_columns(plan, name, columns):
    assert get_scanned_columns(plan(name)) == columns


def test_clean_prunes_columns_after_last_requested_column(spark, awkward_dir):
    scanned = get_scanned_columns(
        get_executed_plan(load_cleaned_passengers(spark, awkward_dir, through="pclass"))
    )
    assert scanned == {"passenger_id", "survived", "pclass"}


def test_null_label_id_filter_is_pushed_down_to_scan(plan):
    assert "PushedFilters: [IsNotNull(passenger_id)]" in plan("merge_passengers")
