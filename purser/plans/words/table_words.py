"""Word statistics across all columns of a table, where a word is a run of ASCII letters.

The jobs in `purser.jobs.words` run the four word queries on any table and write their results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit

from purser.functions.words import ascii_words
from purser.operators.reshape import fill_missing_keys
from purser.operators.text import (
    length_stats,
    row_to_line,
    vocabulary_stats,
    word_counts,
    word_lengths,
)
from purser.plans.deliveries.records import read_manifest_files
from purser.schema import COLUMNS
from purser.sources.tables import load_repartitioned

WORD_TABLE = "passengers_unlabelled"
ALL_COLUMNS = "all"


def count_words(df: DataFrame) -> DataFrame:
    """Count the occurrences of each word across all columns."""
    return word_counts(row_to_line(df), "line", ascii_words)


def describe_words(df: DataFrame) -> DataFrame:
    """Return one row with the mean, lower median and sample standard deviation of word length."""
    stats = length_stats(word_lengths(row_to_line(df), "line", ascii_words))
    return stats.withColumnRenamed("word_sd", "word_standard_deviation")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the unlabelled passengers table."""
    return count_words(load_repartitioned(spark, data_dir, WORD_TABLE))


def word_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean word length in the unlabelled passengers table."""
    return describe_words(load_repartitioned(spark, data_dir, WORD_TABLE)).select(
        "word_mean"
    )


def word_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median word length in the unlabelled passengers table."""
    return describe_words(load_repartitioned(spark, data_dir, WORD_TABLE)).select(
        "word_median"
    )


def word_standard_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of word length in the unlabelled passengers table."""
    df = load_repartitioned(spark, data_dir, WORD_TABLE)
    return describe_words(df).select("word_standard_deviation")


def manifest_word_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word statistics for the delivered manifest files, per column and overall."""
    unpivoted = read_manifest_files(spark, data_dir).unpivot(
        [], list(COLUMNS), "column_name", "cell"
    )
    counts = (
        word_counts(unpivoted, "cell", ascii_words, ["column_name"])
        .withColumn("column_name", explode(array("column_name", lit(ALL_COLUMNS))))
        .groupBy("column_name", "word")
        .agg(F.sum("count").alias("count"))
    )
    expected_keys = [(name,) for name in (*COLUMNS, ALL_COLUMNS)]
    stats = vocabulary_stats(counts, ["column_name"])
    return fill_missing_keys(
        stats, ["column_name"], expected_keys, zeros=["words", "distinct_words"]
    )
