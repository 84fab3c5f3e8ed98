"""Tests that approximate queries stay within their documented error bounds."""

from collections import defaultdict

import pyarrow.parquet as pq

from purser.plans.fares.distribution import (
    PERCENTILES,
    fare_percentiles_approx,
    fill_medians_approx,
)
from purser.plans.manifest.cleaning import parse_raw_values
from purser.plans.manifest.merging import merge_passengers
from purser.plans.words.books import vocabulary_size_approx
from tests.compare import assert_near_rank, assert_same_rows, statement_rows


def test_approx_fill_medians_are_within_rank_tolerance(spark, data_dir):
    merged_rows = (
        parse_raw_values(merge_passengers(spark, data_dir))
        .select("age", "fare")
        .collect()
    )
    actual = fill_medians_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in actual) == ["age", "fare"]
    for name, value_count, median in actual:
        values = [row[name] for row in merged_rows if row[name] is not None]
        assert value_count == len(values)
        assert_near_rank(median, values or [0.0], share=0.5, slack=0.005)


def test_approx_fare_percentiles_are_within_rank_tolerance(spark, data_dir):
    fares = defaultdict(list)
    for row in statement_rows("typed_passengers", data_dir):
        if row.fare is not None:
            fares[row.pclass, row.embarked].append(row.fare)
    actual = fare_percentiles_approx(spark, data_dir).collect()
    expected = [
        (*group, p, len(values)) for group, values in fares.items() for p in PERCENTILES
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    for row in actual:
        assert_near_rank(
            row.fare, fares[row.pclass, row.embarked], row.percentile / 100, 0.001
        )


def test_approx_vocabulary_sizes_are_within_five_percent(spark, data_dir):
    book_ids = pq.read_table(f"{data_dir}/book_lines.parquet")["book_id"].to_pylist()
    words_by_book = {book_id: [] for book_id in [*book_ids, None]}
    for book_id, word in statement_rows("book_words", data_dir):
        words_by_book[book_id].append(word)
        words_by_book[None].append(word)
    actual = vocabulary_size_approx(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in actual],
        [(book_id, len(words)) for book_id, words in words_by_book.items()],
    )
    for row in actual:
        exact_count = len(set(words_by_book[row.book_id]))
        assert abs(row.distinct_words - exact_count) <= 0.05 * exact_count
