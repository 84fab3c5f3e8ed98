"""Row counts, value counts and modes.

A value counts table has `value` and `occurrences` columns in addition to its grouping columns.
Operators count first because partial aggregation reduces a hot value to one row before the shuffle.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    grouping,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

# `monotonically_increasing_id` starts each partition at a multiple of this number.
_IDS_PER_PARTITION = 1 << 33


class RowCounter:
    """Observes the row count during the first query on `table`, which must scan every row."""

    def __init__(self, df: DataFrame):
        is_first_row = monotonically_increasing_id() % _IDS_PER_PARTITION == 0
        tagged = df.withColumn("_starts", when(is_first_row, spark_partition_id()))
        metrics = F.count("*").alias("rows"), collect_list("_starts").alias(
            "partitions"
        )
        self._seen = Observation()
        self.table = tagged.observe(self._seen, *metrics).drop("_starts")

    def rows(self) -> int | None:
        """Return the exact row count after the query finishes, or None if it is unknown.

        Spark reports no metrics for a plan branch that turns out to be empty, and it double-counts
        partitions that are recomputed after an executor is lost.
        """
        if self._seen._jo.getRow().length() == 0:
            return None
        stats = self._seen.get
        return (
            stats["rows"]
            if len(set(stats["partitions"])) == len(stats["partitions"])
            else None
        )


def row_counts(
    tables: Mapping[str, DataFrame], counters: Sequence[RowCounter] = ()
) -> dict[str, int]:
    """Return the row count of each named table, running at most one query.

    `counters` are matched to tables by position. A table is not scanned if its counter has a count.
    """
    counts = dict.fromkeys(tables) | {
        name: c.rows() for name, c in zip(tables, counters)
    }
    if uncounted := [name for name, count in counts.items() if count is None]:
        tagged_dfs = [
            tables[name].select(lit(name).alias("name")) for name in uncounted
        ]
        counts_df = reduce(DataFrame.union, tagged_dfs).groupBy("name").count()
        counts |= dict.fromkeys(uncounted, 0) | dict(counts_df.collect())
    return counts


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Count the values, including null, of several columns of the same type in a single pass.

    `column_name` identifies each value's source column. `weight` names an optional column of
    frequency weights.
    """
    id_cols = [*by, weight] if weight else list(by)
    occurrences = F.sum(weight) if weight else F.count("*")
    unpivoted = df.unpivot(id_cols, list(columns), "column_name", "value")
    return unpivoted.groupBy(*by, "column_name", "value").agg(
        occurrences.alias("occurrences")
    )


def aggregate_marginals(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each column separately in a single pass, using grouping sets.

    The columns keep their types. In each result row, `column_name` identifies the grouping column,
    `group_value` is its value as a string, and the remaining `columns` are null.
    """
    grouped = df.groupingSets([[*by, column] for column in columns], *by, *columns)
    name = coalesce(*[when(grouping(column) == 0, column) for column in columns])
    value = coalesce(*[col(column).cast("string") for column in columns])
    return grouped.agg(name.alias("column_name"), *aggregates).withColumn(
        "group_value", value
    )


def mode_of(value: Column) -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    candidate = struct(-col("occurrences"), value.alias("value"))
    return F.min(when(value.isNotNull(), candidate))["value"]
