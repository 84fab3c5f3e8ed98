"""Tests for bigram counting with bounded partition sizes. All input lines are synthetic."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from purser.plans.words import collocations
from purser.plans.words.collocations import count_bigrams, word_pairs
from tests.compare import assert_same_rows, get_executed_plan

LINES_SCHEMA = "book_id bigint, line_no bigint, line string"


@pytest.fixture(params=[1, 2, 1024])
def any_stretch(request, monkeypatch):
    monkeypatch.setattr(collocations, "LINES_PER_STRETCH", request.param)


@pytest.mark.usefixtures("any_stretch")
def test_bigram_and_book_counts_are_independent_of_chunk_size(frame):
    lines = [(1, line_no, "A, b") for line_no in range(1020, 1030)] + [(2, 1, "a b")]
    expected = [("a", "b", 11, 2), ("b", "a", 9, 1)]
    assert_same_rows(count_bigrams(frame(lines, LINES_SCHEMA)), expected)


@pytest.mark.usefixtures("any_stretch")
def test_bigrams_handle_duplicates_empty_lines_and_null_keys(frame):
    duplicates = [(1, 1, "a b"), (1, 1, "a b"), (1, 2, "c"), (1, 2, "d")]
    empty_lines = [(1, 2, ""), (1, 3, None), (1, 4, "e"), (1, 5, " ! "), (1, 6, "f")]
    null_book_id = [(None, -1, "a"), (None, 0, "b")]
    null_line_no = [(2, None, "g h"), (2, 2**63 - 1, "i")]
    counts_df = count_bigrams(
        frame(duplicates + empty_lines + null_book_id + null_line_no, LINES_SCHEMA)
    )
    expected = [("a", "b", 3, 2), ("b", "d", 1, 1), ("g", "h", 1, 1), ("i", "g", 1, 1)]
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("lines, tasks", [(10, 8), (100, 11), (200, 21)])
def test_bigrams_shuffle_once_and_partitions_scale_with_text_size(
    frame, monkeypatch, lines, tasks
):
    monkeypatch.setattr(collocations, "TEXT_BYTES_PER_TASK", 50)
    plan = get_executed_plan(
        count_bigrams(frame([(1, n, "a b c") for n in range(lines)], LINES_SCHEMA))
    )
    shuffles = re.findall(
        r"- Exchange hashpartitioning\((.*?)\)", re.sub(r"#\d+L?", "", plan)
    )
    assert shuffles == [
        f"first_word, second_word, {tasks}",
        f"book_id, stretch, {tasks}",
    ]
    assert "partial_count" in plan.split("- Exchange ")[1]


def test_long_book_does_not_skew_partitions(frame, monkeypatch):
    monkeypatch.setattr(collocations, "LINES_PER_STRETCH", 10)
    bigrams_df = word_pairs(
        frame([(1, line_no, "a a") for line_no in range(2000)], LINES_SCHEMA), 8
    )
    partition_sizes = [
        size for _, size in bigrams_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3999 and max(partition_sizes) < 1000
