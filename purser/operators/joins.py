"""Skew-aware joins.

Hot keys are salted: their rows are distributed across many tasks, and the matching rows on the
other side are replicated for every salt.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    inline,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from purser.session import broadcast_threshold_bytes, shuffle_partitions
from purser.sources.scratch import TableSize, checkpoint_with_size

# Salts are hashed to shuffle partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 8

# A key is hot if it produces more than this many rows per salt, enough to justify replication.
HOT_ROWS_PER_SALT = 16

# Only the most frequent hot keys are salted. Any other key holds at most about 0.1% of the rows,
# and is left to Spark's adaptive skew join handling.
MAX_SALTED_KEYS = 1_000

# Above this many matches per row, even one input partition produces too much output for a task.
_FAN_OUT_PER_TASK = 4

# Number of tasks that merge the top-k sketches used to detect hot keys.
_SKETCH_GROUPS = 64


def skew_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Perform a many-to-many left or inner join that handles skew on either side.

    Null keys never match. One pass over the join keys finds those that produce many rows, and each
    is salted on the side where it is more frequent and replicated on the other.
    """
    _validate_join(left, right, [key], how)
    key_col = col(key)
    right = right.filter(key_col.isNotNull())
    left_freq, right_freq = _estimate_frequent_keys(left.select(key), right.select(key))
    output_counts = {
        k: (left_freq[k] or 1) * (right_freq[k] or 1) for k in left_freq | right_freq
    }
    hot_keys = _find_hot_keys(left.sparkSession, output_counts)
    if not hot_keys:
        return left.join(right, key, how)

    if fan_out_keys := {
        k for k in hot_keys if min(left_freq[k], right_freq[k]) > _FAN_OUT_PER_TASK
    }:
        left, right = (
            _repartition_selected(df, key_col.isin(fan_out_keys))
            for df in (left, right)
        )
    right_hot_keys = {k for k in hot_keys if right_freq[k] > left_freq[k]}
    salt_right = key_col.isNotNull() & key_col.isin(right_hot_keys)
    salt_left = key_col.isNull() | key_col.isin(hot_keys - right_hot_keys - {None})
    left = _with_salt(left, "_salt", spread=salt_left, copied=salt_right)
    right = _with_salt(right, "_salt", spread=salt_right, copied=salt_left)
    joined = left.join(right.withColumn("_found", lit(True)), [key, "_salt"], how)
    # A replicated left row always has a match, but maybe not for every salt. Drop unmatched copies.
    return joined.filter(col("_found") | ~salt_right).drop("_salt", "_found")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    rows_per_key: str | None = None,
    size: TableSize | None = None,
    is_even: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a lookup table with few rows per key, using null-safe equality.

    The table is checkpointed and measured, unless `size` is passed from an earlier checkpoint. If
    it fits within the session's broadcast threshold, it is broadcast to avoid shuffling `rows`.
    Otherwise both sides are shuffled, with hot keys salted.

    To skip the scan for hot keys, set `rows_per_key` to a table column that holds each key's row
    count, or set `is_even` to declare that there is no skew. `how` is "left" or "inner".
    """
    _validate_join(rows, table, keys, how)
    if size is None:
        table, size = checkpoint_with_size(table)
    table_keys = {key: f"_table_{key}" for key in keys}
    table = table.withColumnsRenamed(table_keys)
    conditions = [
        col(key).eqNullSafe(col(table_key)) for key, table_key in table_keys.items()
    ]
    if size.bytes <= broadcast_threshold_bytes(rows.sparkSession):
        return rows.join(broadcast(table), conditions, how).drop(*table_keys.values())

    row_hash = xxhash64(*keys)
    table_hash = xxhash64(*table_keys.values())
    if is_even:
        top_key_counts = {}
    elif rows_per_key is None:
        [top_key_counts] = _estimate_frequent_keys(rows.select(row_hash))
    else:
        sorted_counts = table.select(table_hash, rows_per_key).orderBy(
            desc(rows_per_key)
        )
        top_key_counts = dict(sorted_counts.take(MAX_SALTED_KEYS))
    if hot_keys := _find_hot_keys(rows.sparkSession, top_key_counts):
        rows = _with_salt(rows, "_salt", spread=row_hash.isin(hot_keys))
        table = _with_salt(
            table, "_table_salt", spread=lit(False), copied=table_hash.isin(hot_keys)
        )
        conditions.append(col("_salt") == col("_table_salt"))
    joined = rows.join(table.hint("merge"), conditions, how)
    return joined.drop("_salt", "_table_salt", *table_keys.values())


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    Uses partial aggregation and a join, because a window would shuffle each whole group to a single
    task. The input is read twice, so checkpoint it first if it is expensive to compute.
    """
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    groups = rows.groupBy(*keys).agg(F.count("*").alias("_group_rows"), *agg_exprs)
    return lookup(rows, groups, keys, "inner", rows_per_key="_group_rows").drop(
        "_group_rows"
    )


def _validate_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> None:
    if how not in ("left", "inner"):
        raise ValueError(f'the join is "left" or "inner", not {how!r}')
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise ValueError(f"key {key!r} has different types on the two sides")


def _salt_count(spark: SparkSession) -> int:
    return SALTS_PER_PARTITION * shuffle_partitions(spark)


def _find_hot_keys(spark: SparkSession, rows_per_key: Mapping) -> set:
    threshold = HOT_ROWS_PER_SALT * _salt_count(spark)
    return {key for key, count in rows_per_key.items() if count > threshold}


def _repartition_selected(df: DataFrame, condition: Column) -> DataFrame:
    """Round-robin repartition the rows matching `condition`, leaving the other rows in place."""
    repartitioned = df.filter(condition).repartition(
        shuffle_partitions(df.sparkSession)
    )
    return df.filter(~condition.eqNullSafe(True)).union(repartitioned)


def _with_salt(
    df: DataFrame, name: str, *, spread: Column, copied: Column | None = None
) -> DataFrame:
    """Add a salt column: one salt for `spread` rows, a copy per salt for `copied` rows, else 0."""
    num_salts = _salt_count(df.sparkSession)
    # Salting by partition ID also distributes exact duplicates and is stable across task retries.
    salted = df.withColumn(
        name, when(spread, spark_partition_id() % num_salts).otherwise(0)
    )
    if copied is None:
        return salted
    salts = when(copied, sequence(lit(0), lit(num_salts - 1))).otherwise(array(name))
    return salted.withColumn(name, explode(salts))


def _estimate_frequent_keys(*key_dfs: DataFrame) -> list[Counter]:
    """Estimate the row counts of the most frequent values in each single-column DataFrame.

    Only a fixed number of fixed-size sketches is collected to the driver.
    """
    tagged = [
        df.toDF("key").withColumn("side", lit(index))
        for index, df in enumerate(key_dfs)
    ]
    sketch = call_function(
        "approx_top_k", col("key"), lit(MAX_SALTED_KEYS), lit(MAX_SALTED_KEYS)
    )
    estimates = (
        reduce(DataFrame.union, tagged)
        .groupBy("side", spark_partition_id() % _SKETCH_GROUPS)
        .agg(sketch.alias("top"))
        .select("side", inline("top"))
    )
    key_counts = [Counter() for _ in key_dfs]
    for side, key, count in estimates.collect():
        key_counts[side][key] += count
    return [Counter(dict(counts.most_common(MAX_SALTED_KEYS))) for counts in key_counts]
