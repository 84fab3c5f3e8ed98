"""Word statistics jobs: four for the cells of any table, and one report for plain text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from purser.jobs import paths
from purser.jobs.stages import Report
from purser.plans.words import corpus
from purser.plans.words.table_words import count_words, describe_words
from purser.sources import folders
from purser.sources.csv_files import write_csv
from purser.sources.deliveries import FolderDeliveries
from purser.sources.scratch import checkpoint
from purser.sources.tables import is_parquet, read_lines, spread, write_lines

PREVIEW_ROWS = 30


def word_count(
    spark: SparkSession,
    table: str = paths.UNLABELLED,
    output: str = f"{paths.WORDS}/count",
    *,
    single_line: bool = False,
) -> Report:
    """Count the words in a table's cells, and show the thirty most frequent."""
    folders.require_no_overlap(spark, output, table)
    cells_df = _read_cells(spark, table, single_line)
    counts_df = checkpoint(count_words(cells_df)).orderBy(desc("count"), "word")
    distinct_count = write_csv(counts_df, output)
    counts_df.show(PREVIEW_ROWS, truncate=False)
    return {"distinct_words": distinct_count}


def word_mean(
    spark: SparkSession,
    table: str = paths.UNLABELLED,
    output: str = f"{paths.WORDS}/mean",
    *,
    single_line: bool = False,
) -> Report:
    """Compute the mean word length in a table's cells."""
    return _write_metric(spark, table, output, single_line, "word_mean")


def word_median(
    spark: SparkSession,
    table: str = paths.UNLABELLED,
    output: str = f"{paths.WORDS}/median",
    *,
    single_line: bool = False,
) -> Report:
    """Compute the median word length in a table's cells."""
    return _write_metric(spark, table, output, single_line, "word_median")


def word_standard_deviation(
    spark: SparkSession,
    table: str = paths.UNLABELLED,
    output: str = f"{paths.WORDS}/standard_deviation",
    *,
    single_line: bool = False,
) -> Report:
    """Compute the sample standard deviation of word length in a table's cells."""
    return _write_metric(spark, table, output, single_line, "word_standard_deviation")


def word_report(
    spark: SparkSession, text: str = paths.TEXT, output: str = f"{paths.WORDS}/report"
) -> Report:
    """Write and print a word-length report for plain text. Fail if the output already exists."""
    if folders.exists(spark, output):
        raise FileExistsError(f"{output} exists already")
    metrics_df = checkpoint(corpus.word_report(spread(read_lines(spark, text), text)))
    write_lines(metrics_df.select("report"), output)
    report = metrics_df.first().asDict()
    print(report.pop("report"))
    return report


def _read_cells(spark: SparkSession, path: str, single_line: bool) -> DataFrame:
    if is_parquet(spark, path):
        return spread(spark.read.parquet(path), path)
    # Commas and quotes are just word delimiters, so records need no field parsing or header.
    deliveries = FolderDeliveries(spark, {path: [path]}, multiline=not single_line)
    return spread(deliveries.with_records(deliveries.files).select("record"), path)


def _write_metric(
    spark: SparkSession, table: str, output: str, single_line: bool, metric: str
) -> Report:
    folders.require_no_overlap(spark, output, table)
    metric_df = checkpoint(
        describe_words(_read_cells(spark, table, single_line)).select(metric)
    )
    write_csv(metric_df, output)
    return metric_df.first().asDict()
