"""Vocabulary growth and per-book keyword extraction for the corpus."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    desc,
    explode,
    lit,
    log,
    size,
    try_divide,
    when,
)

from purser.functions.words import unicode_words
from purser.operators.joins import lookup
from purser.operators.ranking import top_n, with_running_totals
from purser.operators.text import word_counts
from purser.plans.words.corpus import load_corpus
from purser.sources.scratch import checkpoint_observed

KEYWORDS_PER_BOOK = 10


def growth(lines: DataFrame) -> DataFrame:
    """Count `words` and `new_words` (not in any earlier book) per book, with running totals.

    A null sentinel is appended to each line's words and used as the group for the book's total word
    count. This way the text is scanned once, and each task shuffles a word only once regardless of
    how many of its books contain it.
    """
    word = col("word")
    tokens = lines.select("book_id", unicode_words(col("line")).alias("words")).select(
        "book_id",
        size("words").alias("line_words"),
        explode(array_append("words", lit(None).cast("string"))).alias("word"),
    )
    book_counts = (
        tokens.groupBy(word, when(word.isNull(), col("book_id")))
        .agg(F.min("book_id").alias("book_id"), F.sum("line_words").alias("words"))
        .groupBy("book_id")
        .agg(
            F.sum(when(word.isNull(), col("words"))).alias("words"),
            count(word).alias("new_words"),
        )
    )
    return with_running_totals(book_counts, ["book_id"], ["words", "new_words"]).select(
        *book_counts.columns,
        col("running_words").alias("words_so_far"),
        col("running_new_words").alias("vocabulary_so_far"),
    )


def extract_keywords(counts: DataFrame, per_book: int = KEYWORDS_PER_BOOK) -> DataFrame:
    """Return each book's most overrepresented words, given per-book word counts.

    `keyness` is the log-likelihood of Rayson and Garside, "Comparing corpora using frequency
    profiling", 2000. Unlike a relative frequency ratio, it does not favour words that occur once.
    """
    counts, metrics = checkpoint_observed(counts, total=F.sum("count"))
    enriched = counts
    for key, total_col in {"book_id": "book_count", "word": "corpus_count"}.items():
        totals = counts.groupBy(key).agg(
            F.sum("count").alias(total_col), count("*").alias("rows")
        )
        enriched = lookup(enriched, totals, [key], "inner", rows_per_key="rows").drop(
            "rows"
        )

    observed = col("count")
    corpus_count = col("corpus_count")
    expected = corpus_count.cast("double") * col("book_count") / lit(metrics["total"])
    keyness = 2 * (
        _log_likelihood_term(observed, expected)
        + _log_likelihood_term(corpus_count - observed, corpus_count - expected)
    )
    overrepresented = enriched.filter(observed > expected).withColumn(
        "keyness", keyness
    )
    return top_n(
        overrepresented, [desc("keyness"), "word"], per_book, by=["book_id"]
    ).select("book_id", "position", "word", "count", "corpus_count", "keyness")


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative vocabulary size over books in ID order.

    The curve helps estimate the size of a persisted word count table and of streaming state.
    """
    return growth(load_corpus(spark, data_dir))


def book_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's top ten words by keyness; the most frequent words are common to all."""
    return extract_keywords(
        word_counts(load_corpus(spark, data_dir), "line", unicode_words, ["book_id"])
    )


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
        0.0
    )
