"""Queries that run each operator with production parameters on a data directory's full tables."""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from purser.llm.decontamination import build_index, summarize_contamination
from purser.llm.language import fit_language_model, predict_language
from purser.llm.lattice import Vocabulary
from purser.llm.licenses import examples as license_examples
from purser.llm.licenses.model import fit_license_model
from purser.llm.licenses.scan import scan_licenses
from purser.llm.likelihood import score_documents
from purser.llm.neighbours import build_graph_index, find_nearest_neighbours
from purser.llm.packing import tokenize_into_chunks, assign_chunks_to_sequences
from purser.llm.pii import examples as pii_examples
from purser.llm.pii.candidates import GENERATORS
from purser.llm.pii.model import fit_span_model
from purser.llm.pii.redaction import detect_pii_spans
from purser.llm.simhash import find_near_duplicate_groups
from purser.llm.token_counts import count_tokens
from purser.llm.token_store import read_token_store, write_token_store
from purser.llm.tokenizing import TokenizerFile
from purser.sources.scratch import scratch_folder
from purser.sources.tables import load, load_repartitioned

TOKENIZER = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"

# Config key for the directory that caches token counts across runs.
TOKEN_CACHE_SETTING = "spark.purser.tokenCountCache"

TOKEN_LIMIT = 1_024
STORED_END_ID = 2
PACKED_END_ID = 1
SEQUENCE_TOKENS = 2_048
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
WINDOW_WORDS = 10
WINDOW_SLOP = 2
NEIGHBOURS = 20
QUERY_EVERY = 20


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the matching paragraphs."""
    model = fit_license_model(license_examples.generate_labelled_examples(spark))
    scanned_df = scan_licenses(_documents(spark, data_dir), model)
    return scanned_df.select(
        "doc_id",
        "license",
        array_join("families", ",").alias("families"),
        size("findings").cast("bigint").alias("n_findings"),
        to_json("findings").alias("findings"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs_df = _documents(spark, data_dir).withColumn("held_out", _is_in_fold(2, of=4))
    model = fit_language_model(docs_df.filter(~col("held_out")))
    predictions_df = docs_df.select(
        "doc_id", "held_out", predict_language(spark, model).alias("language")
    )
    return predictions_df.select("doc_id", "held_out", "language.*")


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out one of five folds from training."""
    vocabulary = Vocabulary.from_file(TokenizerFile.read(SUBWORD_VOCABULARY))
    return score_documents(
        _documents(spark, data_dir), vocabulary, _is_in_fold(1, of=5)
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, using a new cache unless the session configures one."""
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or scratch_folder(
        spark, "token-counts"
    )
    counts_df = count_tokens(
        _documents(spark, data_dir), TokenizerFile.read(TOKENIZER), cache_dir
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and read back each document's offset, length and checksum."""

    @arrow_udf("bigint")
    def checksum(id_lists: pa.Array) -> pa.Array:
        checksums = (
            zlib.crc32(ids.values.to_numpy().astype("<u4")) for ids in id_lists
        )
        return pa.array(checksums, pa.int64())

    store_dir = scratch_folder(spark, "token-store")
    docs_df = load(spark, data_dir, "documents")
    write_token_store(
        docs_df, TokenizerFile.read(TOKENIZER), store_dir, end_id=STORED_END_ID
    )
    stored_df = read_token_store(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", checksum("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document chunk with its checksum and position in a training sequence."""
    tokenizer = TokenizerFile.read(TOKENIZER)
    chunks_df = tokenize_into_chunks(
        _documents(spark, data_dir), tokenizer, SEQUENCE_TOKENS, PACKED_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    checksums_df = chunks_df.select("doc_id", "start", "length", checksum, "doc_tokens")
    return assign_chunks_to_sequences(checksums_df, SEQUENCE_TOKENS)


def graph_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product of every 20th embedding, excluding itself."""
    vectors_df = load(spark, data_dir, "embeddings")
    index = build_graph_index(vectors_df, scratch_folder(spark, "graph-index"))
    return find_nearest_neighbours(
        index, vectors_df.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the rule-based matches."""

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("bigint").alias(f"n_{kind}")

    model = fit_span_model(pii_examples.labelled_examples(spark))
    spans_df = _documents(spark, data_dir).select(
        "doc_id", detect_pii_spans(model).alias("spans")
    )
    return spans_df.select(
        "doc_id",
        *[count_spans(generator.kind) for generator in GENERATORS if generator.rule],
        sha2(format_spans(F.filter("spans", lambda span: span["by_rule"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        _documents(spark, data_dir),
        shingle_words=SHINGLE_WORDS,
        max_distance=MAX_BIT_DISTANCE,
    )
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages and summarize matched items."""
    index = build_index(_documents(spark, data_dir), scratch_folder(spark, "postings"))
    benchmark_df = load(spark, data_dir, "benchmark")
    return summarize_contamination(
        index, benchmark_df, window_words=WINDOW_WORDS, slop=WINDOW_SLOP
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


QUERIES = {
    query.__name__: query
    for query in (
        license_scan,
        language_id,
        lattice_scores,
        token_counts,
        stored_token_ids,
        packed_pieces,
        graph_neighbours,
        personal_data,
        simhash_groups,
        benchmark_overlap,
    )
}


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_repartitioned(spark, data_dir, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
