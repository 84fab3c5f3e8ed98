import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from purser.llm.packing import (
    assemble_sequences,
    tokenize_into_chunks,
    assign_chunks_to_sequences,
    plan_sequences,
    solve_subset_sum,
)
from tests.compare import assert_same_rows
from tests.llm.texts import make_edge_case_rows


def unpack_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def validate_and_group_sequences(assigned_df, capacity):
    """Return each sequence's chunks in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(assigned_df.collect(), key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for chunks in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in chunks), initial=0)
        assert [chunk.offset for chunk in chunks] == offsets
        assert {chunk.sequence_tokens for chunk in chunks} == {
            total
        } and total <= capacity
    return sequences


def test_subset_sum_is_optimal():
    rng = random.Random(0)
    for _ in range(300):
        available = {rng.randint(1, 40): rng.randint(0, 5) for _ in range(4)}
        capacity = rng.randint(0, 90)
        choices = product(*[range(count + 1) for count in available.values()])
        sums = (
            sum(n * length for n, length in zip(counts, available))
            for counts in choices
        )
        chosen = solve_subset_sum(available, capacity)
        assert chosen <= Counter(available)
        assert sum(chosen.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_plan_beats_first_fit_and_stays_small_for_large_corpus():
    # First-fit decreasing starts with 5 + 4 and needs three sequences.
    assert (
        sum(repeats for _, repeats in plan_sequences({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2
    )

    histogram = {length: 10**12 // length for length in range(1, 257)}
    plan = list(plan_sequences(histogram, 256))
    planned_counts = Counter()
    for pattern, repeats in plan:
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert planned_counts == histogram and len(plan) < 600


def test_every_token_is_in_exactly_one_chunk(
    documents, tokenizer, library_ids, either_size
):
    rows, capacity = make_edge_case_rows(), 96
    assigned_df = assign_chunks_to_sequences(
        tokenize_into_chunks(documents(rows), tokenizer, capacity, 1), capacity
    )
    sequences = validate_and_group_sequences(assigned_df, capacity)

    encoded = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    expected = [
        (doc_id, start, len(ids), ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]
    chunks = [chunk for sequence in sequences.values() for chunk in sequence]
    assert_same_rows(
        [(c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c.ids)) for c in chunks],
        expected,
    )
    assert len(sequences) <= sum(len(ids) for _, ids in encoded) / capacity + 2

    for row in assemble_sequences(assigned_df, capacity, pad_id=50_256).collect():
        ids = [
            i
            for chunk in sequences[row.sequence_id]
            for i in unpack_token_ids(chunk.ids)
        ]
        padding = 0 if len(ids).bit_count() == 1 else capacity - len(ids)
        assert unpack_token_ids(row.ids) == ids + [50_256] * padding


def test_power_of_two_length_is_not_padded(documents, tokenizer):
    def padded_length(text):
        assigned_df = assign_chunks_to_sequences(
            tokenize_into_chunks(documents([(1, text)]), tokenizer, 16, 1), 16
        )
        return len(unpack_token_ids(assemble_sequences(assigned_df, 16, 0).first().ids))

    assert (padded_length("one two three"), padded_length("one two")) == (4, 16)


def test_assignment_of_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 > 0, 7).otherwise(col("id") % 50 + 1).alias("length")
    chunks_df = spark.range(6_000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length
    )
    validate_and_group_sequences(assign_chunks_to_sequences(chunks_df, 64), 64)
    assert_same_rows(
        assign_chunks_to_sequences(chunks_df, 64),
        assign_chunks_to_sequences(chunks_df.repartition(5), 64),
    )


def test_handles_empty_input_and_rejects_oversized_chunks(documents, tokenizer):
    assert (
        assign_chunks_to_sequences(
            tokenize_into_chunks(documents([]), tokenizer, 8, 1), 8
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="1 to 2 tokens"):
        assign_chunks_to_sequences(
            tokenize_into_chunks(documents([(1, "a b c d")]), tokenizer, 8, 1), 2
        )
