"""Column expressions and small tables shared by several operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    element_at,
    flatten,
    get,
    lit,
    make_valid_utf8,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from purser.operators.reshape import literal_table
from purser.sources.scratch import checkpoint

# Prefix scans are built in blocks of this size, since appending to an array copies it.
_BLOCK_SIZE = 256


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    text = col(column) if isinstance(column, str) else column
    return coalesce(make_valid_utf8(text.cast("string")), lit(""))


def document_key() -> Column:
    """Return a non-null key of id and text hash, which distinguishes documents sharing an id."""
    return struct(col("doc_id").alias("id"), xxhash64(sanitize_text()).alias("digest"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once however often an array function uses it."""
    return get(transform(array(value), func), 0)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with `combine`, starting from 0."""

    def append_next(acc: Column, value: Column) -> Column:
        return concat(acc, array(combine(element_at(acc, -1), value)))

    def scan_blocks(values: Column) -> Column:
        def append_block(acc: Column, offset: Column) -> Column:
            carry = element_at(element_at(acc, -1), -1)
            block = aggregate(
                F.slice(values, offset + 1, _BLOCK_SIZE), array(carry), append_next
            )
            return concat(acc, array(F.slice(block, 2, _BLOCK_SIZE)))

        block_offsets = sequence(lit(0), size(values), lit(_BLOCK_SIZE))
        blocks = aggregate(block_offsets, array(array(lit(0))), append_block)
        return F.slice(flatten(blocks), 2, size(values))

    return bind_once(values, scan_blocks)


def create_model_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Create a checkpointed literal table. Unlike `createDataFrame`, it starts no Python worker."""
    return checkpoint(literal_table(spark, rows, StructType.fromDDL(schema_ddl)))
