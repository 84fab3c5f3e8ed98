"""Document likelihood scoring with a subword unigram model.

A document is a sequence of words followed by an end-of-document token. Subword pieces never cross
word boundaries, so the document lattice factorises into per-word lattices and each distinct word
is scored once. Scores for the most frequent words are broadcast for a map-side lookup. This removes
the hot keys from the join, which then only shuffles occurrences of rarer words. Long words are
keyed by their hash in both the broadcast and the join, so neither depends on word length.
"""

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    sha2,
    when,
    zeroifnull,
)

from purser.llm.arrays import (
    lengths_to_offsets,
    lookup_indices,
    split_words,
    text_slices,
)
from purser.llm.columns import sanitize_text
from purser.llm.lattice import Segmenter, Vocabulary
from purser.llm.sharing import broadcast, limit_text_batches
from purser.sources.scratch import written

# Additive smoothing constant for the baseline word-count model.
SMOOTHING = 0.5

# Longer words are keyed by their SHA-256, prefixed with a space to avoid collisions with real
# words. Together with the number of frequent words, this bounds the broadcast size.
_SHORT_WORD_BYTES = 64
_SLICE_BYTES = 8 << 20

_SUM_COLUMNS = ("n_known", "log_counts", "log_prob")
_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_words bigint, rare_words array<string>, "
    "n_known double, log_counts double, log_prob double"
)


class _CorpusTotals(NamedTuple):
    """Training corpus statistics. Token counts include end-of-document tokens."""

    documents: int
    tokens: int
    distinct_tokens: int


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    *,
    adaptation_passes: int = 1,
    frequent_words: int = 200_000,
) -> DataFrame:
    """Score the full text of every document, training on rows where `held_out` is not true.

    Text is split on ASCII whitespace, with A-Z lower-cased. The pieces in `vocabulary` are fixed;
    each adaptation pass re-estimates their scores from their expected counts over all training
    words, and 0 passes leaves the scores unchanged. `frequent_words` only affects the query plan.

    Returns `doc_id`, `held_out`, `n_tokens` (words plus the end token), `n_known` (tokens seen in
    training), `train_tokens`, `base_score` (log10 probability from smoothed word counts) and
    `score` (log10 probability over all segmentations). Null or empty text is scored as just the end
    token. Each row is counted and scored separately, even with a null or duplicate id. Other
    columns are ignored, and empty input returns no rows.
    """
    limit_text_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        held_out.eqNullSafe(True).alias("held_out"),
        sanitize_text().alias("text"),
    )
    word_counts = written(_count_words(texts), "word-counts")
    totals = _compute_totals(texts, word_counts)
    for _ in range(adaptation_passes):
        vocabulary = _adapt_vocabulary(vocabulary, word_counts)
    word_scores = written(_score_words(word_counts, vocabulary), "word-scores")
    doc_sums = _sum_document_scores(texts, word_scores, frequent_words)

    n_end_tokens = totals.documents
    n_tokens = col("n_words") + 1
    base_total = totals.tokens + SMOOTHING * (totals.distinct_tokens + 1)
    base_score = col("log_counts") + math.log10(n_end_tokens + SMOOTHING)
    end_prob = (n_end_tokens + 1) / (totals.tokens + 2)
    score = (
        col("log_prob")
        + col("n_words") * math.log10(1 - end_prob)
        + math.log10(end_prob)
    )
    return doc_sums.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (col("n_known").cast("bigint") + int(n_end_tokens > 0)).alias("n_known"),
        lit(totals.tokens).cast("bigint").alias("train_tokens"),
        (base_score - n_tokens * math.log10(base_total)).alias("base_score"),
        score.alias("score"),
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Count each `word` across all documents (`uses`) and across training documents (`count`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                words, doc_indices = split_words(batch["text"][rows])
                codes = words.indices.to_numpy()
                n_distinct = len(words.dictionary)
                totals = np.bincount(codes, minlength=n_distinct)
                counts = np.bincount(
                    codes[is_train[rows][doc_indices]], minlength=n_distinct
                )
                yield pa.record_batch(
                    {"word": words.dictionary, "uses": totals, "count": counts}
                )

    partial = texts.drop("doc_id").mapInArrow(
        count_partition, "word string, uses bigint, count bigint"
    )
    return partial.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _compute_totals(texts: DataFrame, word_counts: DataFrame) -> _CorpusTotals:
    n_docs = texts.filter(~col("held_out")).count()
    n_words, n_distinct = word_counts.agg(
        F.sum("count"), count_if(col("count") > 0)
    ).first()
    return _CorpusTotals(n_docs, (n_words or 0) + n_docs, n_distinct + (n_docs > 0))


def _adapt_vocabulary(vocabulary: Vocabulary, word_counts: DataFrame) -> Vocabulary:
    """Run one EM step, using the current scores as a prior worth one pseudo-count per piece."""
    vocab_bc = broadcast(word_counts.sparkSession, vocabulary)
    vocab_size = len(vocabulary.pieces)

    def e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = Segmenter(vocab_bc.value)
        counts = np.zeros(vocab_size)
        for batch in batches:
            counts += segmenter.expected_counts(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    train_df = word_counts.filter(col("count") > 0).select("word", "count")
    expected = (
        train_df.mapInArrow(e_step, "piece bigint, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    piece_ids, piece_counts = expected.toArrow().columns
    weights = vocab_size * np.exp(vocabulary.log_probs)
    weights[piece_ids.to_numpy()] += piece_counts.to_numpy()
    return Vocabulary(vocabulary.pieces, np.log(weights / weights.sum()))


def _score_words(word_counts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each word's join key (`word`), `uses` and per-occurrence contribution to each sum."""
    vocab_bc = broadcast(word_counts.sparkSession, vocabulary)

    @arrow_udf("double")
    def log_prob(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocab_bc.value)
        for batch in batches:
            yield pa.array(segmenter.log_probs(batch) / math.log(10))

    is_short = octet_length("word") <= _SHORT_WORD_BYTES
    join_key = when(is_short, col("word")).otherwise(
        concat(lit(" "), sha2("word", 256))
    )
    return word_counts.select(
        join_key.alias("word"),
        "uses",
        (col("count") > 0).cast("double").alias("n_known"),
        log10(col("count") + SMOOTHING).alias("log_counts"),
        log_prob("word").alias("log_prob"),
    )


def _keys(words: pa.Array) -> pa.Array:
    """Compute each word's join key, matching the keys produced by `_score_words`."""
    is_long = pc.greater(pc.binary_length(words), _SHORT_WORD_BYTES)
    digests = [
        f" {hashlib.sha256(word.as_buffer()).hexdigest()}"
        for word in words.filter(is_long)
    ]
    return pc.replace_with_mask(words, is_long, pa.array(digests, words.type))


def _sum_document_scores(
    texts: DataFrame, word_scores: DataFrame, frequent_words: int
) -> DataFrame:
    frequent = word_scores.filter(
        col("uses") >= _find_frequency_cutoff(word_scores, frequent_words)
    )
    lookup_bc = broadcast(texts.sparkSession, frequent.drop("uses").toArrow())

    def score_frequent_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequent_keys = lookup_bc.value["word"].combine_chunks()
        # Rare words get index -1, which selects the appended zero.
        scores = {
            name: np.append(lookup_bc.value[name].to_numpy(), 0)
            for name in _SUM_COLUMNS
        }
        for batch in batches:
            for rows in text_slices(batch["text"], _SLICE_BYTES):
                docs = batch[rows]
                words, doc_indices = split_words(docs["text"])
                keys = _keys(words.dictionary)
                codes = words.indices.to_numpy()
                indices = lookup_indices(frequent_keys, keys)[codes]
                is_rare = indices < 0
                rare_offsets = lengths_to_offsets(
                    np.bincount(doc_indices[is_rare], minlength=len(docs))
                )
                rare_keys = keys.take(codes[is_rare])
                yield pa.record_batch(
                    {
                        "doc_id": docs["doc_id"],
                        "held_out": docs["held_out"],
                        "n_words": np.bincount(doc_indices, minlength=len(docs)),
                        "rare_words": pa.ListArray.from_arrays(
                            rare_offsets.astype(np.int32), rare_keys
                        ),
                        **{
                            name: np.bincount(
                                doc_indices, values[indices], len(docs)
                            ).astype(float)
                            for name, values in scores.items()
                        },
                    }
                )

    partial_scores = texts.mapInArrow(score_frequent_words, _PARTIAL_SCORES_SCHEMA)
    indexed = written(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_sums = (
        indexed.select("row", explode("rare_words").alias("word"))
        .join(word_scores.hint("shuffle_hash"), "word")
        .groupBy("row")
        .agg(*[F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS])
    )
    sums = [
        (col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in _SUM_COLUMNS
    ]
    return indexed.join(rare_sums, "row", "left").select(
        "doc_id", "held_out", "n_words", *sums
    )


def _find_frequency_cutoff(words: DataFrame, limit: int) -> int:
    """Return the lowest `uses` threshold that selects at most `limit` words.

    N occurrences yield at most about sqrt(2 N) distinct frequencies; only the highest are needed.
    """
    histogram = words.groupBy("uses").count().orderBy(desc("uses")).take(limit + 1)
    for frequency, n_words in histogram:
        limit -= n_words
        if limit < 0:
            return frequency + 1
    return 0
