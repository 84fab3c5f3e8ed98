"""Join labels to rows by key. Null keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from purser.operators.joins import skew_join, lookup

COPIES = "copies"


def join_labels(
    df: DataFrame,
    labels: DataFrame,
    key: str,
    how: str = "left",
    *,
    unique: bool = False,
) -> DataFrame:
    """Left or inner join `labels` on `key`, producing one row per matching label.

    If `unique` is set, raise ValueError when `labels` has duplicate keys.
    """
    if unique and (duplicate := _find_duplicate_keys(labels, key).first()):
        raise ValueError(f"{key} {duplicate[key]} has {duplicate[COPIES]} labels")
    return skew_join(df, labels, key, how)


def with_label_copies(df: DataFrame, labels: DataFrame, key: str) -> DataFrame:
    """Add `copies`, the number of rows that `join_labels` would produce for each input row.

    Only the counts of duplicate label keys are joined, so a key that is frequent on both sides
    costs the sum of its row counts rather than their product.
    """
    return lookup(df, _find_duplicate_keys(labels, key), [key]).fillna(1, [COPIES])


def _find_duplicate_keys(labels: DataFrame, key: str) -> DataFrame:
    key_counts = (
        labels.filter(col(key).isNotNull()).groupBy(key).agg(count("*").alias(COPIES))
    )
    return key_counts.filter(col(COPIES) > 1)
