"""Data for the report's six bar charts, ready for any plotting tool."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    struct,
    when,
)

from purser.operators.ranking import with_running_totals
from purser.plans.manifest.report import REPORT_TABLES, survival_stats_tables
from purser.sources.csv_files import write_named_tables
from purser.sources.scratch import checkpoint_summary


class Chart(NamedTuple):
    """Definition of a bar chart that plots one measure from a report table."""

    name: str
    table: str
    title: str
    xlabel: str
    ylabel: str = "Survival rate (%)"
    measure: str = "survival_rate_percent"


# The report's charts with their titles and axis labels.
CHARTS = (
    Chart("survival_by_sex", "survival_by_sex", "Survival Rate by Sex", "Sex"),
    Chart(
        "survival_by_pclass",
        "survival_by_pclass",
        "Survival Rate by Passenger Class",
        "Passenger class",
    ),
    Chart(
        "survival_by_embarked",
        "survival_by_embarked",
        "Survival Rate by Embarked Port",
        "Embarked",
    ),
    Chart(
        "survival_by_age_group",
        "survival_by_age_group",
        "Survival Rate by Age Group",
        "Age group",
    ),
    Chart(
        "family_size_distribution",
        "survival_by_family_size",
        "Passenger Count by Family Size",
        "Family size",
        ylabel="Passengers",
        measure="total_passengers",
    ),
    Chart(
        "fare_by_pclass",
        "fare_by_pclass",
        "Average Fare by Passenger Class",
        "Passenger class",
        ylabel="Average fare",
        measure="avg_fare",
    ),
)


def build_chart_data(
    report_df: DataFrame, charts: Sequence[Chart] = CHARTS
) -> DataFrame:
    """Return one row per bar, numbered by ascending group. Null groups become "None", null values 0."""

    def build_bar(chart: Chart) -> Column:
        is_numeric = REPORT_TABLES[chart.table].group_type != "string"
        fields = struct(
            lit(chart.name).alias("chart"),
            lit(chart.title).alias("title"),
            lit(chart.xlabel).alias("xlabel"),
            lit(chart.ylabel).alias("ylabel"),
            when(lit(is_numeric), col("group_value").try_cast("bigint")).alias(
                "number"
            ),
            coalesce(col(chart.measure).cast("double"), lit(0.0)).alias("value"),
        )
        return when(col("stat_table") == chart.table, fields)

    bars = report_df.select(
        "group_value",
        lit(1).alias("bars"),
        inline(array_compact(array(*map(build_bar, charts)))),
    )
    return with_running_totals(
        bars, ["number", "group_value"], ["bars"], ["chart"]
    ).select(
        "chart",
        "title",
        "xlabel",
        "ylabel",
        col("running_bars").cast("int").alias("pos"),
        coalesce("group_value", lit("None")).alias("label"),
        "value",
        format_string("%.2f", "value").alias("value_text"),
    )


def write_charts(
    report_df: DataFrame, folder: str, charts: Sequence[Chart] = CHARTS
) -> dict[str, int]:
    """Overwrite one CSV folder per chart and return each chart's bar count."""
    series = checkpoint_summary(build_chart_data(report_df, charts))
    by_chart = {
        c.name: series.filter(col("chart") == c.name).orderBy("pos") for c in charts
    }
    return write_named_tables(by_chart, folder)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the six report charts, including titles and bar positions.

    The `purser.jobs.stages.charts` job reads the saved report tables and writes each chart's data.
    """
    return build_chart_data(survival_stats_tables(spark, data_dir))
