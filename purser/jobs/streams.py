"""Streaming jobs. Each processes available data and exits, unless `every` (e.g. "1 minute") is set."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from purser.jobs import paths
from purser.jobs.stages import Report, read_inputs
from purser.streaming.backfill import LabelBackfill
from purser.streaming.ingest import ManifestIngest
from purser.streaming.runner import read_stream, stream_lines
from purser.streaming.updates import (
    CurrentSurvival,
    DailyUpdateQuality,
    ProcessedUpdates,
)
from purser.streaming.words import StreamingWordCounts, StreamingWordLengths


def follow_deliveries(
    spark: SparkSession,
    deliveries: str = paths.RAW_INPUT,
    output: str = f"{paths.STREAMS}/ingest",
    *,
    every: str | None = None,
    single_line: bool = False,
) -> Report:
    """Ingest CSV files as they arrive in the labelled, unlabelled and labels subfolders."""
    ingest = ManifestIngest(spark, output)
    return _await_query(
        ingest.start_on_folders(deliveries, every, multiline=not single_line)
    )


def follow_labels(
    spark: SparkSession,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = f"{paths.STREAMS}/backfill",
    *,
    every: str | None = None,
) -> Report:
    """Join passengers to their labels as files arrive from either source."""
    streams = read_stream(spark, unlabelled), read_stream(spark, labels)
    return _await_query(LabelBackfill(spark, output).start(*streams, every))


def follow_updates(
    spark: SparkSession,
    updates: str = paths.UPDATES,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = f"{paths.STREAMS}/updates",
    *,
    every: str | None = None,
) -> Report:
    """Clean incoming updates with the manifest's fill values and derive their features."""
    query = ProcessedUpdates(spark, output).start(
        read_stream(spark, updates),
        lambda: read_inputs(spark, labelled, unlabelled, labels),
        every,
    )
    return _await_query(query)


def follow_survival(
    spark: SparkSession,
    updates: str = paths.UPDATES,
    output: str = f"{paths.STREAMS}/survival",
    *,
    every: str | None = None,
) -> Report:
    """Publish survival statistics by sex and class, using each passenger's latest update."""
    return _await_query(
        CurrentSurvival(spark, output).start(read_stream(spark, updates), every)
    )


def follow_quality(
    spark: SparkSession,
    updates: str = paths.UPDATES,
    output: str = f"{paths.STREAMS}/quality",
    *,
    every: str | None = None,
) -> Report:
    """Maintain the daily data quality table for the update feed."""
    return _await_query(
        DailyUpdateQuality(spark, output).start(read_stream(spark, updates), every)
    )


def follow_word_counts(
    spark: SparkSession,
    text: str = paths.TEXT,
    output: str = f"{paths.STREAMS}/word_counts",
    *,
    every: str | None = None,
) -> Report:
    """Keep word counts up to date as text arrives."""
    return _await_query(
        StreamingWordCounts(spark, output).start(stream_lines(spark, text), every)
    )


def follow_word_lengths(
    spark: SparkSession,
    text: str = paths.TEXT,
    output: str = f"{paths.STREAMS}/word_lengths",
    *,
    every: str | None = None,
) -> Report:
    """Publish word-length statistics as text arrives."""
    return _await_query(
        StreamingWordLengths(spark, output).start(stream_lines(spark, text), every)
    )


def _await_query(query: StreamingQuery) -> Report:
    query.awaitTermination()
    progress = query.lastProgress
    return {
        "query_id": str(query.id),
        "last_batch": progress.batchId if progress else None,
    }
