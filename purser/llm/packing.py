"""Bin packing of documents into training sequences using the minimum bin slack heuristic.

A document is only split if it exceeds the sequence capacity. The packing plan is computed from the
histogram of chunk lengths, which has at most one entry per possible length regardless of corpus
size. Each chunk is then assigned to a slot by its rank among chunks of the same length.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    get,
    lit,
    pmod,
    repeat,
    row_number,
    struct,
    unhex,
    when,
    xxhash64,
)

from purser.llm.arrays import lengths_to_offsets, pack_int32, concat_ranges
from purser.llm.columns import create_model_table, sanitize_text
from purser.llm.sharing import broadcast, limit_text_batches
from purser.llm.tokenizing import TokenizerFile
from purser.operators.reshape import nested_literal
from purser.sources.scratch import written

_CHUNK_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)
_SLOT_SCHEMA = (
    "slot_length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint, sequence_tokens bigint"
)

# Equal-length chunks totalling t tokens are ranked in about sqrt(t / _GROUP_SCALE) groups, which
# keeps both the group size and the number of groups small.
_GROUP_SCALE = 256


def tokenize_into_chunks(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and materialise chunks of at most `capacity` ids.

    Returns `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian 32-bit integers).
    Null or empty text produces one chunk containing only `end_id`. Each row is a separate document,
    even with a null or duplicate id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    limit_text_batches(docs.sparkSession)
    tokenizer_bc = broadcast(docs.sparkSession, tokenizer)

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_bc.value.encoder()
        for batch in batches:
            for rows, ids, doc_tokens in encoder.encode_slices(batch["text"], end_id):
                chunk_counts = -(-doc_tokens // capacity)
                doc_indices = np.repeat(np.arange(len(doc_tokens)), chunk_counts)
                starts = capacity * concat_ranges(
                    np.zeros_like(chunk_counts), chunk_counts
                )
                lengths = np.minimum(doc_tokens[doc_indices] - starts, capacity)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": pack_int32(ids, lengths_to_offsets(lengths)),
                    }
                )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return written(texts.mapInArrow(chunk_partition, _CHUNK_SCHEMA), "pieces")


def assign_chunks_to_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add each chunk's `sequence_id`, `offset` and `sequence_tokens` (the sequence's token count).

    Each chunk must have a `length` from 1 to `capacity`. The input is read three times, so it
    should be materialised. Sequences are numbered from 0 and have no gaps. Equal-length chunks are
    ordered by `doc_id`, `start` and then content, so the result doesn't depend on partitioning.
    """
    histogram = dict(chunks.groupBy("length").count().take(capacity + 1))
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} tokens")
    slots = create_model_table(
        chunks.sparkSession, _iter_slots(histogram, capacity), _SLOT_SCHEMA
    )

    rank = col("rank")
    in_slot = (col("length") == col("slot_length")) & (rank >= col("first_rank"))
    assigned_chunks = _rank_chunks(chunks, histogram).join(
        F.broadcast(slots), in_slot & (rank < col("end_rank"))
    )
    return assigned_chunks.select(
        "piece.*",
        expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
        "sequence_tokens",
    )


def assemble_sequences(
    assigned_chunks: DataFrame, capacity: int, pad_id: int
) -> DataFrame:
    """Return one row per `sequence_id` with its `ids` and its chunks' `doc_ids` and `offsets`.

    A sequence is padded to `capacity` unless its length is a power of two.
    """
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    n_tokens = col("sequence_tokens")
    pad_length = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    pad_ids = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    return (
        assigned_chunks.groupBy("sequence_id", "sequence_tokens")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            concat(ids, pad_ids).alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns of chunk lengths, each with the number of sequences that use it.

    A pattern starts with the longest remaining chunk and fills the leftover capacity as tightly as
    possible. It is repeated until one of its lengths has too few chunks left, which at least halves
    that length's count, so the number of patterns is bounded by capacity rather than corpus size.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        available = {**remaining, longest: remaining[longest] - 1}
        pattern = Counter([longest]) + solve_subset_sum(available, capacity - longest)
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(available: Mapping[int, int], target: int) -> Counter:
    """Return the multiset of available lengths with the largest sum not exceeding `target`.

    Bit s of `reachable` is set if sum s is achievable. Each length's count is split into groups of
    1, 2, 4 and so on (binary decomposition). Backtracking through the earlier bitsets recovers the
    groups that make up the best sum.
    """
    reachable, mask, steps = 1, (2 << target) - 1, []
    for length, count in available.items():
        usable = min(count, target // length)
        group_size = 1
        while usable:
            group_size = min(group_size, usable)
            steps.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & mask
            usable = usable - group_size
            group_size = 2 * group_size
        if reachable >> target:
            break

    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += group_size
            remaining_sum -= length * group_size
    return selected


def _iter_slots(histogram: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot per pattern and length, mapping chunk ranks to sequences and offsets."""
    next_rank, sequence_id = Counter(), 0
    for pattern, repeats in plan_sequences(histogram, capacity):
        offset = 0
        n_tokens = sum(length * count for length, count in pattern.items())
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            yield length, first_rank, next_rank[
                length
            ], count, sequence_id, offset, n_tokens
            offset += length * count
        sequence_id += repeats


def _rank_chunks(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each chunk (`piece`) with its `length` and zero-based `rank` within that length."""
    token_totals = [
        length * histogram.get(length, 0)
        for length in range(max(histogram, default=0) + 1)
    ]
    group_counts = [
        math.ceil(math.sqrt(total / _GROUP_SCALE)) for total in token_totals
    ]
    n_groups = get(
        nested_literal(group_counts, "array<int>"), col("length").cast("int")
    )
    grouped = chunks.select(
        struct("*").alias("piece"),
        "length",
        pmod(xxhash64("doc_id", "start"), n_groups).alias("group"),
    )
    offset = F.sum("count").over(Window.partitionBy("length").orderBy("group")) - col(
        "count"
    )
    group_offsets = (
        grouped.groupBy("length", "group").count().withColumn("earlier", offset)
    )
    window = Window.partitionBy("length", "group").orderBy(
        "piece.doc_id", "piece.start", "piece"
    )
    numbered = grouped.withColumn("number", row_number().over(window))
    return numbered.join(
        group_offsets.hint("shuffle_hash"), ["length", "group"]
    ).select("piece", "length", (col("earlier") + col("number") - 1).alias("rank"))
