"""Streaming word counts and word-length statistics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    posexplode_outer,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from purser.functions.words import ascii_words, unicode_words
from purser.operators.reshape import literal_table
from purser.operators.text import length_stats, word_counts
from purser.plans.words.corpus import CORPUS_TABLE
from purser.sources.batches import BatchLog, KeyedTable
from purser.sources.folders import join_path
from purser.sources.scratch import scratch_folder
from purser.sources.tables import spread, table_path
from purser.streaming.runner import start_foreach_batch, stream_lines


class StreamingWordCounts:
    """Maintains a table of word counts. Each batch upserts only the counts that changed."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        schema = StructType.fromDDL("word string, count bigint")
        self._counts = KeyedTable(spark, join_path(output, "counts"), schema, "word")

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream with a `line` column."""
        counts = word_counts(lines, "line", ascii_words)
        return start_foreach_batch(
            counts, "update", self._counts.upsert, self._output, every
        )

    def read(self) -> DataFrame:
        """Return the current count of every word."""
        return self._counts.read()


class StreamingWordLengths:
    """Word-length statistics, published after each batch. The state is one row per length."""

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        schema = StructType.fromDDL(
            "line_count bigint, words bigint, word_mean double, word_median int, word_sd double"
        )
        self._figures = BatchLog(spark, join_path(output, "figures"), schema)

    def start(self, lines: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming a stream with a `line` column."""
        # Count each line once: at position 0, or at the null row emitted for a line with no words.
        words = lines.select(
            posexplode_outer(unicode_words(col("line"))).alias("pos", "word")
        )
        histogram = words.groupBy(length("word").alias("word_length")).agg(
            count("word").alias("occurrences"),
            count_if(coalesce("pos", lit(0)) == 0).alias("line_count"),
        )
        return start_foreach_batch(
            histogram, "complete", self._publish, self._output, every
        )

    def read(self) -> DataFrame:
        """Return the latest statistics as exactly one row."""
        if self._figures.batches():
            return self._figures.latest()
        return literal_table(self._figures.spark, [(0, 0)], self._figures.schema)

    def _publish(self, histogram: DataFrame, batch_id: int) -> None:
        self._figures.write(length_stats(histogram, sums=["line_count"]), batch_id)


def _corpus_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(spark, data_dir, CORPUS_TABLE)
    return spread(stream_lines(spark, path), path)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire corpus and return the word counts."""
    counts = StreamingWordCounts(spark, scratch_folder(spark, "word-counts"))
    counts.start(_corpus_stream(spark, data_dir)).awaitTermination()
    return counts.read()


def stream_word_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the entire corpus and return the word-length statistics."""
    lengths = StreamingWordLengths(spark, scratch_folder(spark, "word-lengths"))
    lengths.start(_corpus_stream(spark, data_dir)).awaitTermination()
    return lengths.read()
