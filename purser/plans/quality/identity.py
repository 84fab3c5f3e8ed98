"""Passenger ID reconciliation, duplicate detection and conflict resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from purser.functions.features import join_matching_names
from purser.operators.frequencies import aggregate_marginals, mode_of
from purser.operators.joins import lookup
from purser.operators.reshape import union_tables
from purser.plans.manifest.cleaning import clean_values, load_raw_passengers
from purser.plans.manifest.merging import ROW_COUNT_COLUMNS, load_inputs
from purser.schema import CELLS, COLUMNS, ID


def count_rows_per_id(**tables: DataFrame) -> DataFrame:
    """Count rows per non-null ID, with one count column named after each table."""
    id_dfs = [
        table.select(ID, lit(name).alias("table")) for name, table in tables.items()
    ]
    return (
        union_tables(*id_dfs)
        .filter(col(ID).isNotNull())
        .groupBy(ID)
        .agg(*[count_if(col("table") == name).alias(name) for name in tables])
    )


def id_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ID overlap across the three inputs and the expected row counts after merging."""
    labelled_count, unlabelled_count, label_count = map(col, ROW_COUNT_COLUMNS.values())
    return (
        count_rows_per_id(
            **dict(zip(ROW_COUNT_COLUMNS.values(), load_inputs(spark, data_dir)))
        )
        .groupBy(
            *[
                (col(column) > 0).alias(f"in_{kind}")
                for kind, column in ROW_COUNT_COLUMNS.items()
            ]
        )
        .agg(
            count("*").alias("ids"),
            *[F.sum(column).alias(column) for column in ROW_COUNT_COLUMNS.values()],
            F.sum(
                labelled_count + unlabelled_count * greatest(label_count, lit(1))
            ).alias("merged_rows"),
        )
    )


def _with_duplicate_counts(spark: SparkSession, data_dir: str, how: str) -> DataFrame:
    """Return typed rows with a non-null ID, joined to the `row_count` of each duplicate ID.

    Duplicates are detected from the ID column alone, so expensive steps only process their rows.
    """
    records = (
        load_raw_passengers(spark, data_dir)
        .filter(col(ID).isNotNull())
        .select(*COLUMNS)
    )
    duplicate_ids = (
        records.groupBy(ID).agg(count("*").alias("row_count")).filter("row_count > 1")
    )
    return clean_values(
        lookup(records, duplicate_ids, [ID], how, rows_per_key="row_count")
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate passenger IDs and the columns in which their records conflict."""
    distinct_records = _with_duplicate_counts(spark, data_dir, "inner").distinct()
    conflicts = join_matching_names(
        {name: F.min(name) != F.max(name) for name in CELLS}
    )
    return distinct_records.groupBy(ID, "row_count").agg(
        count("*").alias("versions"), conflicts.alias("conflicting_columns")
    )


def consolidate_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per passenger from the mode of each column across their records."""
    records = _with_duplicate_counts(spark, data_dir, "left")
    is_unique = col("row_count").isNull()
    counts = aggregate_marginals(
        records.filter(~is_unique),
        CELLS,
        [count("*").alias("occurrences")],
        [ID, "row_count"],
    )
    mode_exprs = [mode_of(col(name)).alias(name) for name in CELLS]
    consolidated = counts.groupBy(ID, "row_count").agg(*mode_exprs)
    return records.filter(is_unique).fillna(1, ["row_count"]).unionByName(consolidated)
