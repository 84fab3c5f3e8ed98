"""Near-duplicate detection with SimHash (Charikar, 2002) and a deletion-variant index.

For a maximum Hamming distance of k, each fingerprint is split into k // 2 + 1 segments, so two
matching fingerprints differ by at most one bit in some segment. Each segment value is indexed under
every variant with one bit replaced by a wildcard, and an equi-join on the variant produces
candidate pairs. These are then verified on the full fingerprints.

Exact duplicates share a fingerprint and are processed once. Fingerprints with the same segment
value are grouped into blocks of bounded size, the block comparisons for a hot key are spread across
many tasks, and each pair of blocks emits a spanning forest rather than all of its edges.

Tables that grow with the corpus use sort-merge joins. The planner estimates their size from the
compressed files and ignores that each block explodes into about twenty variants, so without hints
it would broadcast a hundred times more data than it estimates.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_count,
    bit_get,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sqrt,
    struct,
    xxhash64,
)

from purser.llm.columns import document_key, sanitize_text
from purser.llm.sharing import limit_text_batches
from purser.operators.components import connected_components
from purser.operators.joins import lookup, with_group_aggregates
from purser.operators.ranking import deduplicate
from purser.sources.scratch import checkpoint, checkpoint_with_size, written

BITS = 64
SEED = 42

# Join key: the segment, identified by its lowest bit, and its value.
_SEGMENT_KEY = ["low_bit", "value"]

# A segment value with more fingerprints than this is split into blocks of roughly this size.
_BLOCK_SIZE = 512

# Block pairs with at most this many fingerprint pairs are prefiltered in the join, which drops
# false positives before they reach Python.
_MAX_PREFILTER_PAIRS = 16

# Long texts are processed in chunks of about this many bytes to bound memory use.
_CHUNK_SIZE = 1 << 16
_WHITE_SPACE = re.compile(rb"\s|\Z")


def compute_fingerprint(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash of the full text as a signed integer.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, counting repeats, so a tie gives 0. Text shorter than one
    shingle is treated as a single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        hash_bytes = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        return pa.array(np.frombuffer(hash_bytes, "<i8"))

    return fingerprint(sanitize_text(text).cast("binary"))


def find_near_duplicate_groups(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, its component's smallest id.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Fingerprint 0 is
    not special-cased, so blank texts form one group. Each input row produces one output row.
    Sharing an id does not connect rows, and a group with only null ids has a null `component_id`.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints_df = _materialize_fingerprints(docs_df, col("doc_id"), shingle_words)
    groups_df = _group_fingerprints(fingerprints_df, max_distance)
    # Most rows are singletons whose component id is their own id, so only look up the rest.
    is_unique_root = (col("copies") == 1) & col("first_id").eqNullSafe(
        col("component_id")
    )
    joined_df = lookup(
        fingerprints_df,
        groups_df.filter(~is_unique_root),
        ["fingerprint"],
        rows_per_key="copies",
    )
    component_id = coalesce("component_id", "doc_id")
    return joined_df.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs_df: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, preserving all columns.

    The row with the smallest id is kept, with nulls first. Ties are broken by a hash of the text,
    then by a hash of the whole row.
    """
    groups_df = _group_fingerprints(
        _materialize_fingerprints(docs_df, document_key(), shingle_words), max_distance
    )
    canonical_df = groups_df.filter(col("first_id") == col("component_id"))
    # Cast both join keys to string so their types match exactly and the join reuses the shuffle.
    canonical_keys_df = canonical_df.select(col("first_id").cast("string").alias("key"))
    keyed_df = docs_df.select(
        document_key().cast("string").alias("key"), struct("*").alias("row")
    )
    deduped_df = deduplicate(keyed_df, ["key"], [xxhash64(col("row").cast("string"))])
    return deduped_df.join(canonical_keys_df.hint("merge"), "key", "left_semi").select(
        "row.*"
    )


def find_spanning_edges(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within `max_distance`.

    The input fingerprints must be distinct.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance lies between 0 and {BITS - 1} bits")
    segments_df = _explode_segments(fingerprints_df, max_distance)
    hot_keys_df, size = checkpoint_with_size(_find_hot_keys(segments_df))
    counted_df = lookup(
        segments_df, hot_keys_df, _SEGMENT_KEY, rows_per_key="holders", size=size
    )
    blocks_df = written(_build_blocks(counted_df), "segments")

    variants_df = blocks_df.withColumn(
        "wildcard", explode(sequence("low_bit", "high_bit"))
    ).select(
        "low_bit",
        "wildcard",
        expr("value & ~shiftleft(1L, wildcard)").alias("variant"),
        bit_get("value", "wildcard").alias("hidden_bit"),
        expr("value ^ shiftleft(1L, wildcard)").alias("partner"),
        "lane",
        "members",
    )
    partners_df = hot_keys_df.select(*_SEGMENT_KEY, "lanes").toDF(
        "low_bit", "partner", "partner_lanes"
    )
    variants_df = lookup(variants_df, partners_df, ["low_bit", "partner"], size=size)
    # Two distinct values share a variant if one has a 0 at the wildcard bit and the other a 1.
    zeros_df, ones_df = (variants_df.filter(col("hidden_bit") == bit) for bit in (0, 1))
    near_pairs_df = _join_candidate_blocks(
        zeros_df, ones_df, ["wildcard", "variant"], lit(True), max_distance
    )

    # Equal values share every variant, so self-join on the value to compare them only once.
    shared_df = blocks_df.filter((col("lanes") > 1) | (F.size("members") > 1))
    shared_df = shared_df.withColumnRenamed("lanes", "partner_lanes")
    is_ordered = col("left.block") <= col("right.block")
    equal_pairs_df = _join_candidate_blocks(
        shared_df, shared_df, _SEGMENT_KEY, is_ordered, max_distance
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _build_spanning_forest(
                    _find_edges(
                        left.values.to_numpy(), right.values.to_numpy(), max_distance
                    )
                )
                for left, right in zip(*batch.columns)
            ]
            yield pa.record_batch(
                list(_build_spanning_forest(np.hstack(forests))), ["node", "root"]
            )

    return near_pairs_df.union(equal_pairs_df).mapInArrow(
        verify, "node bigint, root bigint"
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingle_chunks(text, shingle_words):
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingle_chunks(text: bytes, size: int) -> Iterator[Iterable[bytes]]:
    start, words, is_short = 0, [], True
    while start < len(text):
        end = _WHITE_SPACE.search(text, start + _CHUNK_SIZE).end()
        words += text[start:end].lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*[words[offset:] for offset in range(size)]))
            words, is_short = words[len(words) - size + 1 :], False
        start = end
    if is_short and words:
        yield [b" ".join(words)]


def _materialize_fingerprints(
    docs_df: DataFrame, doc_id: Column, shingle_words: int
) -> DataFrame:
    limit_text_batches(docs_df.sparkSession)
    fingerprints_df = docs_df.select(doc_id, compute_fingerprint("text", shingle_words))
    return written(fingerprints_df.toDF("doc_id", "fingerprint"), "fingerprints")


def _group_fingerprints(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each `fingerprint` with its row count, smallest id and its component's smallest id."""
    counts_df = rows.groupBy("fingerprint").agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    distinct_df = written(counts_df, "distinct-fingerprints")
    edges_df = find_spanning_edges(distinct_df.select("fingerprint"), max_distance)
    labels_df = connected_components(edges_df).toDF("fingerprint", "label")
    connected_df = checkpoint(distinct_df.join(labels_df.hint("merge"), "fingerprint"))
    aggregated_df = with_group_aggregates(
        connected_df, ["label"], smallest=F.min("first_id")
    )
    min_ids_df = aggregated_df.select("fingerprint", "smallest")
    return distinct_df.join(min_ids_df.hint("merge"), "fingerprint", "left").select(
        *distinct_df.columns, coalesce("smallest", "first_id").alias("component_id")
    )


def _explode_segments(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    n_segments = max_distance // 2 + 1
    segments = [
        struct(
            lit(low).alias("low_bit"),
            lit(end - 1).alias("high_bit"),
            col("fingerprint").bitwiseAND(_bit_mask(low, end)).alias("value"),
        )
        for low, end in pairwise(
            BITS * index // n_segments for index in range(n_segments + 1)
        )
    ]
    return fingerprints_df.select("fingerprint", inline(array(*segments)))


def _find_hot_keys(values: DataFrame) -> DataFrame:
    """Find segment values with too many fingerprints for one block.

    Returns the number of fingerprints (`holders`), `blocks` and salt buckets (`lanes`) for each.
    """
    return (
        values.groupBy(*_SEGMENT_KEY)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > _BLOCK_SIZE)
        .withColumn("blocks", ceil(col("holders") / _BLOCK_SIZE))
        .withColumn("lanes", ceil(sqrt("blocks")))
    )


def _build_blocks(values: DataFrame) -> DataFrame:
    """Group each value's fingerprints into blocks of `members`, with a salt bucket (`lane`)."""
    block = pmod(xxhash64("fingerprint"), "blocks").alias("block")
    return (
        values.fillna(1, ["blocks", "lanes"])
        .groupBy(*_SEGMENT_KEY, "high_bit", "lanes", block)
        .agg(collect_list("fingerprint").alias("members"))
        .withColumn("lane", col("block") % col("lanes"))
    )


def _bit_mask(low_bit: int, end_bit: int) -> Column:
    all_bits = lit(-1).cast("bigint")
    return shiftleft(shiftrightunsigned(all_bits, BITS - end_bit + low_bit), low_bit)


def _join_candidate_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    join_keys: list[str],
    pair_filter: Column,
    max_distance: int,
) -> DataFrame:
    """Join blocks and return their members, skipping pairs that a cheap prefilter rules out.

    Each block is replicated to every salt bucket (`lane`) on the other side, so each pair of
    buckets gets its own join key.
    """
    other_salt = explode(sequence(lit(0), coalesce("partner_lanes", lit(1)) - 1))
    left_df = left_df.withColumn("other", other_salt).withColumn(
        "tile", expr("(lane << 32) + other")
    )
    right_df = right_df.withColumn("other", other_salt).withColumn(
        "tile", expr("(other << 32) + lane")
    )
    left_members = col("left.members")
    right_members = col("right.members")

    def has_match(fingerprint: Column) -> Column:
        return exists(
            right_members,
            lambda x: bit_count(fingerprint.bitwiseXOR(x)).between(1, max_distance),
        )

    may_match = (
        F.size(left_members) * F.size(right_members) > _MAX_PREFILTER_PAIRS
    ) | exists(left_members, has_match)
    key_conditions = [
        col(f"left.{key}") == col(f"right.{key}") for key in (*join_keys, "tile")
    ]
    join_condition = [*key_conditions, pair_filter, may_match]
    joined_df = left_df.alias("left").join(
        right_df.hint("merge").alias("right"), join_condition
    )
    return joined_df.select(left_members.alias("ours"), right_members.alias("theirs"))


def _find_edges(left: np.ndarray, right: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the fingerprint pairs within `max_distance` across two blocks, as a two-row array."""
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    left_indices, right_indices = np.nonzero(distances <= max_distance)
    return np.stack([left[left_indices], right[right_indices]])


def _build_spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce edges to a spanning forest that points each node to the smallest in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
