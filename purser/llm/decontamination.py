"""Detect benchmark contamination in training text using a positional inverted index.

The index is partitioned by document into segments of a few megabytes of text, so building it needs
no shuffle and every posting list is bounded by the segment size. It covers all terms and can be
reused across benchmarks. A search routes each benchmark window only to the segments that contain
its rarest term, and reads only the posting lists of the benchmark's terms.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from purser.llm.arrays import lengths_to_offsets, concat_ranges, text_slices
from purser.llm.columns import document_key, unique_column_name, sanitize_text
from purser.llm.postings import (
    BOUNDARY_TERM,
    Segment,
    build_postings,
    merge_overlaps,
    split_terms,
)
from purser.llm.sharing import limit_text_batches
from purser.operators.joins import lookup
from purser.session import broadcast_threshold_bytes
from purser.sources.folders import join_path, temporary_child
from purser.sources.scratch import checkpoint_with_size, shared_root, written

_SEGMENT_BYTES = 8 << 20

# Approximate maximum number of windows that a task searches for in one segment.
_WINDOWS_PER_BLOCK = 200_000

# Broadcast the benchmark vocabulary up to this size to avoid shuffling the index.
_BROADCAST_TERM_BYTES = 32 << 20

_POSTINGS_SCHEMA = (
    "segment bigint, term string, count bigint, positions binary, "
    "documents array<struct<doc_id: bigint, digest: bigint, n_words: bigint>>"
)
_PASSAGE_SCHEMA = "segment bigint, document bigint, item_id string, exact boolean, start bigint, end bigint"


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Index the full text of each document into a new Parquet table and return that table.

    Each row has a `segment`, a `term`, and the term's `count` and `positions` in that segment. The
    row for a segment's empty term also lists its `documents`. Words are runs of ASCII letters,
    digits and non-ASCII characters, with A-Z lowercased; null or empty text has no words. Each input
    row is a separate document, even with a null or duplicate ID. Other columns are ignored.
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            b[rows] for b in batches for rows in text_slices(b["text"], _SEGMENT_BYTES)
        )
        for segment_id, chunk in enumerate(
            chunks, start=TaskContext.get().partitionId() << 32
        ):
            terms, counts, positions, n_words = build_postings(chunk["text"])
            documents = chunk.drop_columns("text").append_column(
                "n_words", pa.array(n_words)
            )
            offsets = np.append(0, np.full(len(terms), len(chunk))).astype(np.int32)
            yield pa.record_batch(
                {
                    "segment": np.full(len(terms), segment_id),
                    "term": terms,
                    "count": counts,
                    "positions": positions,
                    "documents": pa.ListArray.from_arrays(
                        offsets, documents.to_struct_array()
                    ),
                }
            )

    limit_text_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        document_key()["digest"].alias("digest"),
        sanitize_text().alias("text"),
    )
    write_options = {"compression": "zstd", "parquet.enable.dictionary": False}
    texts.mapInArrow(index_partition, _POSTINGS_SCHEMA).write.options(
        **write_options
    ).parquet(folder)
    return docs.sparkSession.read.schema(_POSTINGS_SCHEMA).parquet(folder)


def find_passages(
    index: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Return the document spans that match windows of a benchmark item.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter.
    Items without words produce no windows, and duplicate items count once. A window matches either
    exactly or with up to `slop` intervening words. Returns `doc_id`, `item_id` (as a string),
    `exact`, and the word positions `start` and `end` (zero-based, end exclusive). Overlapping
    matches are merged.
    """
    passages = _search_passages(index, benchmark, window_words, slop)
    joined = passages.join(_get_indexed_documents(index), ["segment", "document"])
    return joined.select("doc_id", "item_id", "exact", "start", "end")


def summarize_contamination(
    index: DataFrame, benchmark: DataFrame, *, window_words: int = 10, slop: int = 0
) -> DataFrame:
    """Aggregate matching passages (see `find_passages`) into one row per indexed document.

    Returns `doc_id`, the text `digest`, `n_words`, `n_hit` (words in exact matches), the sorted
    `item_ids` of exact matches, and `n_near` (words in any match). Items with a null ID contribute
    to the counts but are omitted from `item_ids`. An empty index produces no rows, and an empty
    benchmark produces no matches.
    """
    span = struct("start", "end")
    is_exact = col("exact")
    match_stats = (
        _search_passages(index, benchmark, window_words, slop)
        .groupBy("segment", "document")
        .agg(
            _count_covered_positions(collect_set(when(is_exact, span))).alias("n_hit"),
            array_sort(collect_set(when(is_exact, col("item_id")))).alias("item_ids"),
            _count_covered_positions(collect_set(span)).alias("n_near"),
        )
    )
    joined = _get_indexed_documents(index).join(
        match_stats, ["segment", "document"], "left"
    )
    return joined.select(
        "doc_id",
        "digest",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        coalesce("item_ids", array().cast("array<string>")).alias("item_ids"),
        zeroifnull("n_near").alias("n_near"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window_words: int = 10
) -> DataFrame:
    """Drop rows whose text contains an exact match of a benchmark window, keeping all columns."""
    spark = docs.sparkSession
    key_col = unique_column_name(docs, "key")
    with temporary_child(spark, shared_root(spark), "index") as temp_dir:
        index = build_index(docs, join_path(temp_dir, "postings"))
        matched = summarize_contamination(
            index, benchmark, window_words=window_words
        ).filter(col("n_hit") > 0)
        keys = matched.select(
            struct(col("doc_id").alias("id"), "digest").alias(key_col)
        ).distinct()
        contaminated_keys = written(keys, "contaminated")
    return docs.join(contaminated_keys, document_key() == col(key_col), "left_anti")


def _get_indexed_documents(index: DataFrame) -> DataFrame:
    boundary_rows = index.filter(col("term") == BOUNDARY_TERM)
    exploded = boundary_rows.select(
        "segment", posexplode("documents").alias("document", "fields")
    )
    return exploded.select("segment", col("document").cast("bigint"), "fields.*")


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct windows per `item_id` as `terms` arrays, each with a unique `window` ID."""
    if window_words < 1:
        raise ValueError("a window has at least one word")

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        max_bytes = _SEGMENT_BYTES // window_words
        for chunk in (
            b[rows] for b in batches for rows in text_slices(b["text"], max_bytes)
        ):
            words, row_indices = split_terms(chunk["text"])
            word_counts = np.bincount(row_indices, minlength=len(chunk))
            window_counts = np.maximum(word_counts - window_words + 1, word_counts > 0)
            item_indices = np.repeat(np.arange(len(chunk)), window_counts)
            lengths = np.minimum(word_counts, window_words)[item_indices]
            flat_terms = words.take(
                concat_ranges(
                    concat_ranges(lengths_to_offsets(word_counts)[:-1], window_counts),
                    lengths,
                )
            )
            offsets = lengths_to_offsets(lengths).astype(np.int32)
            terms = pa.ListArray.from_arrays(offsets, flat_terms.dictionary_decode())
            yield pa.record_batch(
                {"item_id": chunk["item_id"].take(item_indices), "terms": terms}
            )

    items = benchmark.select(
        col("item_id").cast("string"), sanitize_text().alias("text")
    )
    windows = items.mapInArrow(
        generate_windows, "item_id string, terms array<string>"
    ).distinct()
    return written(
        windows.withColumn("window", monotonically_increasing_id()), "windows"
    )


def _search_passages(
    index: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    if slop < 0:
        raise ValueError("the slop can't be negative")
    windows = _build_windows(benchmark, window_words)
    num_blocks = max(math.ceil(windows.count() / _WINDOWS_PER_BLOCK), 1)
    windows = windows.withColumn("block", pmod(xxhash64("item_id"), lit(num_blocks)))

    block_terms = windows.select(
        "block", explode(array_append("terms", BOUNDARY_TERM)).alias("term")
    )
    query_terms = block_terms.groupBy("term").agg(collect_set("block").alias("blocks"))
    posting_lists = written(
        _lookup_postings(index.drop("documents"), query_terms), "benchmark-postings"
    )

    # A term missing from the index ranks as the rarest, so its windows are routed to no segment.
    frequencies = posting_lists.groupBy("term").agg(F.sum("count").alias("frequency"))
    rarest_terms = (
        lookup(
            windows.select("window", explode("terms").alias("term")),
            frequencies,
            ["term"],
        )
        .groupBy("window")
        .agg(F.min(struct("frequency", "term"))["term"].alias("term"))
    )
    term_segments = posting_lists.select(col("segment").alias("probed"), "term")
    probes = windows.join(rarest_terms, "window").join(term_segments, "term")

    def search_segment(key: tuple, postings: pa.Table, queries: pa.Table) -> pa.Table:
        spans = np.empty((5, 0), np.int64)
        items = (
            queries["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        if len(queries):
            terms, gaps = (
                postings[name].combine_chunks() for name in ("term", "positions")
            )
            phrases = queries["terms"].combine_chunks()
            item_indices = items.indices.to_numpy()
            lengths = phrases.value_lengths().to_numpy()
            for rows, documents, starts, ends in Segment(terms, gaps).search(
                phrases, slop
            ):
                matches = [
                    documents,
                    item_indices[rows],
                    ends - starts == lengths[rows],
                    starts,
                    ends,
                ]
                spans = merge_overlaps(np.hstack([spans, np.stack(matches)]))
        return pa.table(
            {
                "segment": np.full(spans.shape[1], key[0].as_py()),
                "document": spans[0],
                "item_id": items.dictionary.take(spans[1]),
                "exact": spans[2] == 1,
                "start": spans[3],
                "end": spans[4],
            }
        )

    postings = posting_lists.select(
        "segment", explode("blocks").alias("block"), "term", "positions"
    )
    queries = probes.select(col("probed").alias("segment"), "block", "item_id", "terms")
    cogrouped = postings.groupBy("segment", "block").cogroup(
        queries.groupBy("segment", "block")
    )
    return cogrouped.applyInArrow(search_segment, _PASSAGE_SCHEMA)


def _lookup_postings(index: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the index rows for `terms`. Terms have one row per segment, so there are no hot keys."""
    checkpointed, size = checkpoint_with_size(terms)
    can_broadcast = size.bytes <= max(
        broadcast_threshold_bytes(index.sparkSession), _BROADCAST_TERM_BYTES
    )
    return index.join(
        broadcast(checkpointed) if can_broadcast else checkpointed, "term"
    )


def _count_covered_positions(spans: Column) -> Column:
    """Count the positions covered by at least one span."""
    zero = lit(0).cast("bigint")

    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        total = acc["total"] + max_end - greatest(acc["reach"], span["start"])
        return struct(total.alias("total"), max_end.alias("reach"))

    initial_state = struct(zero.alias("total"), zero.alias("reach"))
    return aggregate(array_sort(spans), initial_state, add_span)["total"]
