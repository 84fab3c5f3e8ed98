"""Word counts and word-length statistics over any text column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    sqrt,
    try_divide,
    when,
)

from purser.functions.words import Tokenizer
from purser.operators.ranking import with_windowed_totals


def row_to_line(df: DataFrame) -> DataFrame:
    """Concatenate each row's values into a space-separated `line`, skipping nulls."""
    columns = [f"cell_{index}" for index in range(len(df.columns))]
    line = concat_ws(" ", *[col(name).cast("string") for name in columns])
    return df.toDF(*columns).select(line.alias("line"))


def tokens(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Tokenize a text column into one row per `word` occurrence, keeping the `by` columns."""
    return df.select(*by, explode(tokenizer(col(text_col))).alias("word"))


def word_counts(
    df: DataFrame, text_col: str, tokenizer: Tokenizer, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `count` of each `word`. Partial aggregation prevents skew from frequent words."""
    return tokens(df, text_col, tokenizer, by).groupBy(*by, "word").count()


def word_lengths(df: DataFrame, text_col: str, tokenizer: Tokenizer) -> DataFrame:
    """Count the `occurrences` of each `word_length`. Only lengths are shuffled, not words."""
    by_length = tokens(df, text_col, tokenizer).groupBy(
        F.length("word").alias("word_length")
    )
    return by_length.agg(count("*").alias("occurrences"))


def vocabulary_lengths(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate word counts into `occurrences` and `distinct_words` per `word_length`."""
    return counts.groupBy(*by, F.length("word").alias("word_length")).agg(
        F.sum("count").alias("occurrences"), count("*").alias("distinct_words")
    )


def length_stats(
    histogram: DataFrame, by: Sequence[str] = (), sums: Sequence[str] = ()
) -> DataFrame:
    """Compute `words`, `word_mean`, exact lower `word_median` and `word_sd` from a length histogram.

    The `sums` columns are also summed. The window is safe at any scale: a text needs about
    k * k / 2 characters to have k distinct word lengths.
    """
    length = col("word_length")
    occurrences = col("occurrences")
    with_char_counts = histogram.withColumn("characters", length * occurrences)
    ranked = with_windowed_totals(
        with_char_counts, [length], ["occurrences", "characters"], by
    )

    mean = try_divide("total_characters", "total_occurrences")
    in_upper_half = 2 * col("running_occurrences") >= col("total_occurrences")
    word_count = coalesce(F.sum(occurrences), lit(0))
    sum_of_squares = F.sum(occurrences * F.pow(length - mean, 2))
    return ranked.groupBy(*by).agg(
        word_count.alias("words"),
        *[coalesce(F.sum(name), lit(0)).alias(name) for name in sums],
        F.max(mean).alias("word_mean"),
        F.min(when(in_upper_half, length)).alias("word_median"),
        sqrt(try_divide(sum_of_squares, word_count - 1)).alias("word_sd"),
    )


def vocabulary_stats(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the `length_stats` metrics and the number of `distinct_words` from word counts."""
    return length_stats(vocabulary_lengths(counts, by), by, ["distinct_words"])
