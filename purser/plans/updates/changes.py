"""A preview of the changes that corrections would make, for review before merging."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, when

from purser.operators.reshape import fill_missing_keys
from purser.plans.manifest.cleaning import (
    clean_values,
    fit_manifest_fill_values,
    merge_and_clean,
)
from purser.plans.manifest.merging import load_inputs
from purser.plans.updates.corrections import get_latest_updates, load_updates
from purser.schema import CELLS, ID


def column_changes(cleaned: DataFrame, corrected: DataFrame) -> DataFrame:
    """Count changes by column and change type for ids present in both cleaned passenger tables."""

    def classify_change(name: str) -> Column:
        old = col(f"old.{name}")
        new = col(f"new.{name}")
        change_type = (
            when(old.eqNullSafe(new), "unchanged")
            .when(old.isNull(), "added")
            .when(new.isNull(), "cleared")
            .otherwise("replaced")
        )
        return change_type.alias(name)

    change_types = ["unchanged", "replaced", "added", "cleared"]
    counts = (
        cleaned.alias("old")
        .join(corrected.alias("new"), ID)
        .select(*map(classify_change, CELLS))
        .unpivot([], list(CELLS), "column_name", "kind")
        .groupBy("column_name")
        .agg(
            *[
                count_if(col("kind") == change_type).alias(change_type)
                for change_type in change_types
            ]
        )
    )
    return fill_missing_keys(
        counts, ["column_name"], [(name,) for name in CELLS], zeros=change_types
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the values that the latest updates keep, replace, add or clear.

    Only existing passengers are compared. An update replaces the whole row, so omitting a value
    clears it.
    """
    inputs = load_inputs(spark, data_dir)
    fill_values = fit_manifest_fill_values(inputs)
    corrected = clean_values(
        get_latest_updates(load_updates(spark, data_dir)), fill_values
    )
    return column_changes(merge_and_clean(inputs, fill_values), corrected)
