"""Helpers to align columns by name, union tables, and fill in missing summary rows."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import ArrayType, DataType, StructType


def align_columns(
    df: DataFrame, columns: Sequence[str], table_label: str = "the table"
) -> DataFrame:
    """Select columns by name, ignoring case and underscores. Raise ValueError if any is missing."""

    def normalize_name(name: str) -> str:
        return name.replace("_", "").lower()

    if df.columns == list(columns):
        return df
    source_names = {normalize_name(name): name for name in reversed(df.columns)}
    missing = [name for name in columns if normalize_name(name) not in source_names]
    if missing:
        raise ValueError(f"{table_label} lacks the columns {', '.join(missing)}")
    return df.select(*[source_names[normalize_name(name)] for name in columns]).toDF(
        *columns
    )


def union_tables(*tables: DataFrame, widen: bool = False) -> DataFrame:
    """Union the tables using the first table's columns, keeping duplicates.

    Types must match unless `widen` is set, since Spark would reconcile string and numeric columns
    with an implicit cast that only fails midway through the job.
    """
    types = dict(tables[0].dtypes)
    aligned = [align_columns(table, list(types)) for table in tables[1:]]
    mismatched = {
        name
        for table in aligned
        for name, dtype in table.dtypes
        if dtype != types[name]
    }
    if mismatched and not widen:
        raise ValueError(
            f"the tables disagree on the types of {', '.join(sorted(mismatched))}"
        )
    return reduce(DataFrame.union, aligned, tables[0])


def union_allow_missing(*tables: DataFrame) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def nested_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Build a nested literal that is a single query plan node regardless of its size."""
    return from_json(lit(json.dumps(value)), data_type)


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of constant rows inside the JVM."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, ArrayType(schema)))
    )


def fill_missing_keys(
    summary: DataFrame,
    keys: Sequence[str],
    expected_keys: Sequence[tuple],
    zeros: Sequence[str],
) -> DataFrame:
    """Return one row per expected key. Added rows have 0 in the `zeros` columns, null elsewhere."""
    expected_df = literal_table(
        summary.sparkSession, expected_keys, summary.select(*keys).schema
    )
    return expected_df.join(summary, list(keys), "left").fillna(0, list(zeros))
