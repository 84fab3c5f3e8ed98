"""Per-group and global ranking and window operations that avoid sending a large group to one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    when,
)

from purser.operators.joins import lookup
from purser.session import shuffle_partitions
from purser.sources.scratch import checkpoint, checkpoint_with_size

Order = Sequence[Column | str]

# `monotonically_increasing_id` stores the row number within its partition in this many low bits.
_ROW_BITS = 33


def top_n(df: DataFrame, order: Order, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first n rows of each group, or of the table, with a 1-based `position`.

    Spark limits each input partition to n rows per group before the shuffle (for n up to
    `spark.sql.optimizer.windowGroupLimitThreshold`, 1000 by default), so hot keys cause no skew.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= n)


def deduplicate(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Keep the first row per key in the given order. Null is treated as a regular key value.

    As in `top_n`, each input partition shuffles only one row per key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def sort_with_row_numbers(df: DataFrame, order: Order) -> DataFrame:
    """Sort a table and prepend a 1-based `position` column.

    Rows are numbered within their sorted partition and offset by the sizes of the preceding
    partitions. The result stays sorted, so output files are written in position order.
    """
    numbered = checkpoint(
        df.orderBy(*order).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(numbered.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    position = get(lit(list(offsets)), partition_id) + col("_id") % (1 << _ROW_BITS)
    return numbered.select(position.alias("position"), *df.columns)


def with_running_totals(
    df: DataFrame, order: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add `running_<column>`, the cumulative sum including the current row, and `total_<column>`.

    Sums are computed per `by` group, and the columns must not contain nulls. Small tables (by
    measured size) use a single window. Larger ones are range-partitioned; each partition is summed
    independently and offset by the totals of the preceding partitions.
    """
    checkpointed, size = checkpoint_with_size(df)
    if size.is_small:
        return with_windowed_totals(checkpointed.coalesce(1), order, columns, by)

    partitioned = _partition_by_range(checkpointed, [*by, *order])
    partition_keys = ["_range", *by]
    total_cols = [f"total_{name}" for name in columns]

    subtotals = partitioned.groupBy(*partition_keys).agg(
        count("*").alias("_rows"), *[F.sum(name).alias(name) for name in columns]
    )
    offsets = with_windowed_totals(subtotals, ["_range"], columns, by).select(
        *partition_keys,
        "_rows",
        *[
            (col(f"running_{name}") - col(name)).alias(f"_start_{name}")
            for name in columns
        ],
        *total_cols,
    )

    by_range = _one_range_per_task(partitioned)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = by_range.withColumns(
        {f"_own_{name}": F.sum(name).over(running_window) for name in columns}
    )
    running_cols = {
        f"running_{name}": col(f"_start_{name}") + col(f"_own_{name}")
        for name in columns
    }
    with_offsets = lookup(local_sums, offsets, partition_keys, rows_per_key="_rows")
    return with_offsets.withColumns(running_cols).select(
        *df.columns, *running_cols, *total_cols
    )


def with_windowed_totals(
    df: DataFrame, order: Order, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add the same columns as `with_running_totals` using a plain window. For small groups only."""
    group_window = Window.partitionBy(*by).orderBy(*order)
    running_window = group_window.rowsBetween(Window.unboundedPreceding, 0)
    total_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.select(
        "*",
        *[
            F.sum(name).over(running_window).alias(f"running_{name}")
            for name in columns
        ],
        *[F.sum(name).over(total_window).alias(f"total_{name}") for name in columns],
    )


def with_next_row(
    df: DataFrame, order: Order, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add `following`, a struct of `columns` from the group's next row, or null for the last row.

    `order` must have no ties within a group. Small tables (by measured size) use a single window.
    Larger ones are range-partitioned to spread a skewed group across tasks, and the last row of
    each partition gets its values from the first row of the next.
    """
    checkpointed, size = checkpoint_with_size(df)
    values = struct(*columns)
    group_key = struct(*by)
    if size.is_small:
        group_window = Window.partitionBy(*by).orderBy(*order)
        return checkpointed.withColumn("following", lead(values).over(group_window))

    partitioned = _partition_by_range(checkpointed, [*by, *order])
    # This unpartitioned window is safe because it processes only one row per range.
    boundary_window = Window.orderBy("_range")
    boundaries = deduplicate(partitioned, ["_range"], [*by, *order]).select(
        "_range",
        lead(group_key).over(boundary_window).alias("_group_beyond"),
        lead(values).over(boundary_window).alias("_beyond"),
    )
    local_window = Window.partitionBy("_range", *by).orderBy(*order)
    with_lead = _one_range_per_task(partitioned).withColumn(
        "_within", lead(values).over(local_window)
    )
    next_row = coalesce(
        "_within", when(group_key == col("_group_beyond"), col("_beyond"))
    )
    return lookup(with_lead, boundaries, ["_range"]).select(
        *df.columns, next_row.alias("following")
    )


def _partition_by_range(checkpointed: DataFrame, order: Order) -> DataFrame:
    """Range-partition the rows by `order` and add the partition ID as `_range`.

    Spark resamples range boundaries for every query, so the result is checkpointed before use.
    """
    partitioned = checkpointed.repartitionByRange(*order)
    return checkpoint(partitioned.withColumn("_range", spark_partition_id()))


def _one_range_per_task(df: DataFrame) -> DataFrame:
    """Repartition by range ID, since hashing would overload some tasks and leave others idle."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "_range")
