"""Word statistics per book, and per language for a document collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode_outer,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
)

from purser.functions.words import unicode_words
from purser.operators.joins import lookup
from purser.operators.ranking import top_n
from purser.operators.text import vocabulary_stats, word_counts
from purser.plans.words.corpus import CORPUS_TABLE, load_corpus
from purser.sources.scratch import checkpoint, checkpoint_observed
from purser.sources.tables import load, load_repartitioned, read_lines, table_path

TOP_WORDS_PER_BOOK = 10

# HyperLogLog sketches with 2**14 registers: 8 KiB at most, and a standard error of 0.8%.
SKETCH_BITS = 14


def _count_words_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_counts(load_corpus(spark, data_dir), "line", unicode_words, ["book_id"])


def _with_word_stats(groups: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """Join word statistics onto a table with one row per key, keeping keys that have no words."""
    stats = vocabulary_stats(counts, [key]).withColumnRenamed(key, "_key")
    joined = groups.join(stats, col(key).eqNullSafe(col("_key")), "left")
    return joined.drop("_key").fillna(0, ["words", "distinct_words"])


def word_stats_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line and word counts, vocabulary size and word-length statistics per book."""
    lines = read_lines(spark, table_path(spark, data_dir, CORPUS_TABLE))
    books = lines.groupBy("book_id").agg(count("*").alias("line_count"))
    return _with_word_stats(books, _count_words_by_book(spark, data_dir), "book_id")


def document_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document and word counts, vocabulary size and word-length statistics per language."""
    documents = load(spark, data_dir, "documents")
    languages = documents.groupBy("lang").agg(count("*").alias("document_count"))
    counts = word_counts(
        load_repartitioned(spark, data_dir, "documents"),
        "text",
        unicode_words,
        ["lang"],
    )
    return _with_word_stats(languages, counts, "lang")


def top_words_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's ten most frequent words, with their lift relative to the corpus."""
    counts, metrics = checkpoint_observed(
        _count_words_by_book(spark, data_dir), total=F.sum("count")
    )
    book_totals = counts.groupBy("book_id").agg(F.sum("count").alias("book_count"))
    corpus_counts = counts.groupBy("word").agg(F.sum("count").alias("corpus_count"))
    top_words = top_n(
        counts, [desc("count"), "word"], TOP_WORDS_PER_BOOK, by=["book_id"]
    )
    lift = (col("count") / col("book_count")) / (
        col("corpus_count") / lit(metrics["total"])
    )
    return lookup(
        checkpoint(top_words.join(book_totals, "book_id")), corpus_counts, ["word"]
    ).select("book_id", "position", "word", "count", "corpus_count", lift.alias("lift"))


def vocabulary_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size of each book and of the whole corpus (null `book_id`).

    Only sketches are shuffled, and the corpus sketch is the union of the per-book sketches.
    """
    word = explode_outer(unicode_words(col("line"))).alias("word")
    book_sketches = checkpoint(
        load_corpus(spark, data_dir)
        .select("book_id", word)
        .groupBy("book_id")
        .agg(
            count("word").alias("words"),
            hll_sketch_agg("word", SKETCH_BITS).alias("sketch"),
        )
    )
    corpus_sketch = book_sketches.agg(
        coalesce(F.sum("words"), lit(0)).alias("words"),
        hll_union_agg("sketch").alias("sketch"),
    )
    return book_sketches.unionByName(corpus_sketch, allowMissingColumns=True).select(
        "book_id", "words", hll_sketch_estimate("sketch").alias("distinct_words")
    )
