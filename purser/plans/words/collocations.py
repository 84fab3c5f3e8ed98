"""Frequent bigrams (collocations) in the corpus."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    col,
    count_if,
    dense_rank,
    explode,
    floor,
    inline,
    lead,
    lit,
    nullif,
    octet_length,
    size,
    split,
    stack,
    substring_index,
    try_add,
    when,
)

from purser.functions.words import unicode_words
from purser.operators.joins import lookup
from purser.plans.words.corpus import CORPUS_TABLE
from purser.session import shuffle_partitions
from purser.sources.scratch import written
from purser.sources.tables import load_repartitioned

MIN_OCCURRENCES = 5

# Books are split into chunks of this many line numbers, so that a long book spans many tasks.
LINES_PER_STRETCH = 1024

# Most bigrams are rare, so their counts take tens of times as much memory as the text itself.
TEXT_BYTES_PER_TASK = 2 << 20

_BIGRAM_COLUMNS = ("first_word", "second_word")
_CHUNK_KEYS = ("book_id", "stretch")


def word_pairs(lines: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Extract each book's bigrams, both within a line and across consecutive lines.

    Lines are partitioned by book and chunk (`stretch`) and their bigrams keep that partitioning, so
    a long book never lands in a single task. Cross-line bigrams are matched by line number; the
    last line of each chunk is replicated to the next chunk for that purpose only.
    """
    line_no = col("line_no")
    next_line_no = try_add("line_no", lit(1))
    chunk = floor(line_no / LINES_PER_STRETCH)
    next_line_chunk = floor(next_line_no / LINES_PER_STRETCH)
    # A space-delimited string is much smaller to shuffle than an array of words.
    text = array_join(unicode_words(col("line")), " ")
    tokenized = (
        lines.select("book_id", "line_no", text.alias("text"))
        .withColumn("stretch", explode(array_distinct(array(chunk, next_line_chunk))))
        .repartition(
            num_partitions or shuffle_partitions(lines.sparkSession), *_CHUNK_KEYS
        )
        .withColumn("text", nullif("text", lit("")))
        .withColumn("words", split("text", " "))
    )
    next_words = F.slice("words", 2, size("words"))
    line_bigrams = when(
        col("stretch").eqNullSafe(chunk), arrays_zip("words", next_words)
    )
    within_line = tokenized.select(
        *_CHUNK_KEYS, inline(line_bigrams).alias(*_BIGRAM_COLUMNS)
    )

    line_start = line_no, lit(None), substring_index("text", " ", 1)
    line_end = next_line_no, substring_index("text", " ", -1), lit(None)
    boundaries = tokenized.select(
        *_CHUNK_KEYS,
        stack(lit(2), *line_start, *line_end).alias("seam", *_BIGRAM_COLUMNS),
    )
    cross_line = boundaries.groupBy(*_CHUNK_KEYS, "seam").agg(
        *[F.max(name).alias(name) for name in _BIGRAM_COLUMNS]
    )
    return within_line.union(cross_line.drop("seam")).dropna(subset=_BIGRAM_COLUMNS)


def count_bigrams(lines: DataFrame) -> DataFrame:
    """Return each bigram's `count` and the number of `books` that contain it.

    The partition count scales with the text size to bound memory per task. Bigrams are
    pre-aggregated per chunk and shuffled once, so a hot key contributes only one row per chunk.
    """
    text_bytes = lines.agg(F.sum(octet_length("line"))).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(lines.sparkSession), text_bytes // TEXT_BYTES_PER_TASK + 1
    )
    chunk_counts = (
        word_pairs(lines, num_partitions)
        .groupBy(*_CHUNK_KEYS, *_BIGRAM_COLUMNS)
        .count()
    )

    # Most bigrams have one row, so a sort uses far less memory than grouping by book and by bigram.
    window = Window.partitionBy(*_BIGRAM_COLUMNS).orderBy("book_id")
    running_totals = chunk_counts.repartition(num_partitions, *_BIGRAM_COLUMNS).select(
        *_BIGRAM_COLUMNS,
        F.sum("count")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("total"),
        dense_rank().over(window).cast("bigint").alias("books"),
        lead("count").over(window).isNull().alias("is_last"),
    )
    return running_totals.filter("is_last").select(
        *_BIGRAM_COLUMNS, col("total").alias("count"), "books"
    )


def word_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that occur at least five times, with their lift (observed / expected)."""
    bigrams = written(
        count_bigrams(load_repartitioned(spark, data_dir, CORPUS_TABLE)), "word-pairs"
    )
    total = bigrams.agg(F.sum("count")).first()[0] or 0

    is_frequent = col("count") >= MIN_OCCURRENCES
    collocations = bigrams.filter(is_frequent)
    for word in _BIGRAM_COLUMNS:
        marginals = bigrams.groupBy(word).agg(
            F.sum("count").alias(f"{word}_count"),
            count_if(is_frequent).alias(f"{word}_pairs"),
        )
        relevant_marginals = marginals.filter(col(f"{word}_pairs") > 0)
        collocations = lookup(
            collocations, relevant_marginals, [word], rows_per_key=f"{word}_pairs"
        )
    lift = col("count") / col("first_word_count") * total / col("second_word_count")
    return collocations.select(*_BIGRAM_COLUMNS, "count", "books", lift.alias("lift"))
