"""Corpus-level word statistics for plain text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    explode,
    format_string,
    lit,
    when,
)

from purser.functions.words import TOKENIZERS, ascii_words, unicode_words
from purser.operators.ranking import top_n, with_running_totals
from purser.operators.text import (
    length_stats,
    vocabulary_lengths,
    word_counts,
    word_lengths,
)
from purser.sources.tables import read_lines, spread, table_path

CORPUS_TABLE = "book_lines"
TOP_WORDS = 30

# A word is frequent if it accounts for at least one in this many tokens.
FREQUENCY_THRESHOLD_DENOMINATOR = 1_000

# The label and number format for each metric in the text report.
REPORT_LINES = {
    "word_mean": ("WordMean", "%.4f"),
    "word_median": ("WordMedian", "%.1f"),
    "word_sd": ("WordSD", "%.4f"),
}


def load_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of all books."""
    path = table_path(spark, data_dir, CORPUS_TABLE)
    return spread(read_lines(spark, path), path)


def word_report(lines: DataFrame) -> DataFrame:
    """Return one row with word-length mean, median and standard deviation, plus a text report."""

    def format_metric(metric: str) -> Column:
        label, number_format = REPORT_LINES[metric]
        text = format_string(f"{label}: {number_format}", metric)
        return when(col(metric).isNull(), f"{label}: null").otherwise(text)

    return (
        length_stats(word_lengths(lines, "line", unicode_words))
        .withColumn(
            "word_median", coalesce(col("word_median").cast("double"), lit(0.0))
        )
        .select(
            *REPORT_LINES,
            concat_ws("\n", *map(format_metric, REPORT_LINES)).alias("report"),
        )
    )


def text_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the corpus's word-length mean, median and standard deviation, plus a text report.

    The `purser.jobs.words.word_report` job writes the report and also accepts plain text files.
    """
    return word_report(load_corpus(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the thirty most frequent words, tokenized as runs of ASCII letters."""
    counts = word_counts(load_corpus(spark, data_dir), "line", ascii_words)
    return top_n(counts, [desc("count"), "word"], TOP_WORDS).select(
        "position", "word", "count"
    )


def text_word_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all words by descending frequency, with their cumulative coverage of the corpus."""
    counts = word_counts(load_corpus(spark, data_dir), "line", unicode_words)
    ranked = with_running_totals(
        counts.withColumn("words", lit(1)), [desc("count"), "word"], ["words", "count"]
    )
    return ranked.select(
        "word",
        "count",
        col("running_words").alias("position"),
        (col("running_count") / col("total_count")).alias("coverage"),
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that each account for at least 0.1% of the corpus.

    Despite the name, the counts are exact: tokenizing costs more than counting, and after map-side
    aggregation each task shuffles only its distinct words, so a sketch would save little.
    """
    counts = word_counts(load_corpus(spark, data_dir), "line", unicode_words)
    # The total reuses the same shuffle as the counts, so the text is scanned once.
    total = counts.agg(F.sum("count")).scalar().alias("total_words")
    with_total = counts.select("word", col("count").alias("estimated_count"), total)
    return with_total.filter(
        col("estimated_count") * FREQUENCY_THRESHOLD_DENOMINATOR >= col("total_words")
    )


def _words_by_tokenizer(lines: DataFrame) -> DataFrame:
    """Return one row per `tokenizer` and `word` occurrence, in a single pass over the text."""
    token_arrays = [
        tokenizer(col("line")).alias(name) for name, tokenizer in TOKENIZERS.items()
    ]
    return (
        lines.select(*token_arrays)
        .unpivot([], list(TOKENIZERS), "tokenizer", "words")
        .select("tokenizer", explode("words").alias("word"))
    )


def word_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full word-length distribution for each tokenizer."""
    counts = (
        _words_by_tokenizer(load_corpus(spark, data_dir))
        .groupBy("tokenizer", "word")
        .count()
    )
    # Window partitions stay small: one row per word length, not per word.
    window = Window.partitionBy("tokenizer")
    occurrences = F.sum("occurrences")
    cumulative_share = occurrences.over(
        window.orderBy("word_length")
    ) / occurrences.over(window)
    return vocabulary_lengths(counts, ["tokenizer"]).withColumn(
        "cumulative_share", cumulative_share
    )


def tokenizer_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words whose counts differ between the Unicode and ASCII tokenizers."""
    counts = [
        count_if(col("tokenizer") == name).alias(f"{name}_count") for name in TOKENIZERS
    ]
    return (
        _words_by_tokenizer(load_corpus(spark, data_dir))
        .groupBy("word")
        .agg(*counts)
        .withColumn("difference", col("unicode_count") - col("ascii_count"))
        .filter("difference != 0")
    )
