"""Fuzzy matching within edit distance 2, using blocking to avoid comparing all pairs in a group.

Each reference string is split into five segments. Two edits affect at most two of them, so the
string is indexed by one blocking key for each way of removing two segments. Query strings generate
the same keys for every length and shift that two edits allow, and pairs sharing a key are verified.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    floor,
    left,
    levenshtein,
    lit,
    right,
    substr,
    xxhash64,
)

MAX_EDIT_DISTANCE = 2
_NUM_SEGMENTS = 5


def fuzzy_join(
    query_df: DataFrame, reference_df: DataFrame, text_col: str, by: Sequence[str]
) -> DataFrame:
    """Pair each query string with every `match` in its group and their Levenshtein `distance`.

    Nulls never match, and both inputs are deduplicated. `query_df` should be the smaller side.
    """
    text = col(text_col)
    variants = (
        query_df.select(*by, text_col)
        .dropna()
        .distinct()
        .withColumn(
            "_growth",
            explode(lit(list(range(-MAX_EDIT_DISTANCE, MAX_EDIT_DISTANCE + 1)))),
        )
        .withColumn("_shift", explode(lit([-1, 0, 1])))
    )
    probe_keys = _blocking_keys(text, F.length(text) + col("_growth"), col("_shift"))
    probes = variants.select(
        *by, text_col, explode(probe_keys).alias("_remainder")
    ).distinct()

    match = col("match")
    index_keys = _blocking_keys(match, F.length(match), lit(0))
    reference_texts = reference_df.select(*by, text.alias("match")).dropna().distinct()
    index = reference_texts.withColumn("_remainder", explode(index_keys))
    distance = levenshtein(text, match, MAX_EDIT_DISTANCE).alias("distance")
    candidates = probes.join(index, [*by, "_remainder"])
    return (
        candidates.select(*by, text_col, match, distance)
        .filter("distance >= 0")
        .distinct()
    )


def _blocking_keys(text: Column, length: Column, shift: Column) -> Column:
    """Hash the text before, between and after each pair of segments, assuming the given length."""
    bounds = [
        floor(length * segment / _NUM_SEGMENTS).cast("int")
        for segment in range(_NUM_SEGMENTS + 1)
    ]
    return array(
        *[
            xxhash64(
                length,
                lit(first * _NUM_SEGMENTS + second),
                left(text, bounds[first]),
                substr(
                    text,
                    bounds[first + 1] + shift + 1,
                    bounds[second] - bounds[first + 1],
                ),
                right(text, length - bounds[second + 1]),
            )
            for first, second in combinations(range(_NUM_SEGMENTS), 2)
        ]
    )
