"""Refresh the stored report tables after corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from purser.plans.manifest.features import with_features
from purser.plans.manifest.report import (
    MEASURE_TYPES,
    REPORT_KEY,
    REPORT_TABLES,
    read_report,
    build_report,
    write_report,
)
from purser.plans.updates.corrections import load_updates, create_passenger_store
from purser.sources.folders import join_path, is_write_complete
from purser.sources.scratch import checkpoint_summary, scratch_folder


def refresh_report(cleaned: DataFrame, folder: str) -> DataFrame:
    """Rebuild and write the report, then return it with each group's previous passenger count.

    Metrics are fully recomputed, in one pass over a few columns, because rounded means cannot be
    updated incrementally. A group with no remaining passengers is returned with a count of 0
    and removed from the stored report.
    """
    spark = cleaned.sparkSession
    combined = build_report(with_features(cleaned)).withColumn(
        "previous_passengers", lit(0).cast("bigint")
    )
    if existing_tables := [
        name
        for name in REPORT_TABLES
        if is_write_complete(spark, join_path(folder, name))
    ]:
        previous = read_report(spark, folder, existing_tables).select(
            *REPORT_KEY, col("total_passengers").alias("previous_passengers")
        )
        combined = combined.unionByName(previous, allowMissingColumns=True)

    metric_aggs = [
        F.max(name).alias(name) for name in (*MEASURE_TYPES, "previous_passengers")
    ]
    # Checkpoint so the old tables are fully read before they are overwritten.
    comparison = checkpoint_summary(combined.groupBy(*REPORT_KEY).agg(*metric_aggs))
    write_report(comparison.dropna(subset="total_passengers"), folder)
    return comparison.fillna(0, ["total_passengers"])


def refresh_survival_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven report tables after corrections, with old and new group sizes.

    The `purser.jobs.maintenance.refresh` job does this on persistent tables.
    """
    store = create_passenger_store(spark, data_dir)
    folder = scratch_folder(spark, "report")
    write_report(checkpoint_summary(build_report(with_features(store.read()))), folder)
    store.merge(load_updates(spark, data_dir))
    return refresh_report(store.read(), folder)
