"""Build, write and read the seven report tables.

The tables are computed together in long format, keyed by `stat_table` and `group_value`, and
written separately, each with its own typed grouping column.
"""

from collections.abc import Iterable
from dataclasses import replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, when
from pyspark.sql.types import StructType

from purser.operators.kpis import Kpis, kpi_suite
from purser.plans.manifest.features import process_passengers
from purser.schema import PROCESSED_SCHEMA
from purser.sources.csv_files import read_named_table, write_named_tables

SURVIVAL_KPIS = Kpis(
    flag="survived", total="total_passengers", rate="survival_rate_percent"
)
SURVIVAL_KPIS_WITH_MEANS = replace(SURVIVAL_KPIS, means=("age", "fare"))

MEASURE_TYPES = {
    "total_passengers": "bigint",
    "survived_count": "bigint",
    "survival_rate_percent": "double",
    "avg_age": "double",
    "avg_fare": "double",
}


class ReportTable(NamedTuple):
    """The grouping column and measures that define a report table."""

    group: str
    measures: tuple[str, ...] = tuple(MEASURE_TYPES)

    @property
    def group_type(self) -> str:
        """The SQL type of the grouping column."""
        return PROCESSED_SCHEMA[self.group].dataType.simpleString()

    @property
    def schema(self) -> str:
        """The schema of the stored table as a DDL string."""
        measure_fields = [f"{name} {MEASURE_TYPES[name]}" for name in self.measures]
        return ", ".join([f"{self.group} {self.group_type}", *measure_fields])


REPORT_TABLES = {
    "survival_by_sex": ReportTable("sex"),
    "survival_by_pclass": ReportTable("pclass"),
    "survival_by_embarked": ReportTable("embarked"),
    "survival_by_age_group": ReportTable("age_group"),
    "survival_by_family_size": ReportTable("family_size"),
    "survival_by_title": ReportTable("title"),
    "fare_by_pclass": ReportTable(
        "pclass", ("total_passengers", "avg_fare", "avg_age")
    ),
}
REPORT_GROUPS = tuple(dict.fromkeys(table.group for table in REPORT_TABLES.values()))
REPORT_KEY = ("stat_table", "group_value")
REPORT_INPUT_SCHEMA = StructType(
    [PROCESSED_SCHEMA[name] for name in (*REPORT_GROUPS, "survived", "age", "fare")]
)


def build_report(processed: DataFrame) -> DataFrame:
    """Compute all seven tables in one pass over the passengers, rounding to two decimals."""
    kpis = kpi_suite(
        processed, REPORT_GROUPS, replace(SURVIVAL_KPIS_WITH_MEANS, digits=2)
    )
    table_names = [
        when(col("column_name") == table.group, name)
        for name, table in REPORT_TABLES.items()
    ]
    report = kpis.withColumn("stat_table", explode(array_compact(array(*table_names))))

    def mask_measure(measure: str) -> Column:
        tables = [
            name for name, table in REPORT_TABLES.items() if measure in table.measures
        ]
        return when(col("stat_table").isin(tables), col(measure)).alias(measure)

    return report.select(*REPORT_KEY, *map(mask_measure, MEASURE_TYPES))


def select_report_table(report: DataFrame, name: str) -> DataFrame:
    """Select one table from the long-format report, with its typed grouping column and measures."""
    table = REPORT_TABLES[name]
    group_column = col("group_value").try_cast(table.group_type).alias(table.group)
    return report.filter(col("stat_table") == name).select(
        group_column, *table.measures
    )


def write_report(report: DataFrame, report_dir: str) -> dict[str, int]:
    """Overwrite one CSV directory per table, sorted by group, and return each table's row count.

    `report` is evaluated once per table, so materialize it with `checkpoint_summary` first.
    """
    sorted_tables = {
        name: select_report_table(report, name).orderBy(t.group)
        for name, t in REPORT_TABLES.items()
    }
    return write_named_tables(sorted_tables, report_dir)


def read_report(
    spark: SparkSession,
    report_dir: str,
    table_names: Iterable[str] = tuple(REPORT_TABLES),
) -> DataFrame:
    """Read the stored report tables into one long-format DataFrame."""

    def read_as_long_format(name: str) -> DataFrame:
        table = REPORT_TABLES[name]
        measures = [
            (
                col(measure)
                if measure in table.measures
                else lit(None).cast(dtype).alias(measure)
            )
            for measure, dtype in MEASURE_TYPES.items()
        ]
        return read_named_table(spark, report_dir, name, table.schema).select(
            lit(name).alias("stat_table"),
            col(table.group).cast("string").alias("group_value"),
            *measures,
        )

    return reduce(DataFrame.union, map(read_as_long_format, table_names))


def survival_stats_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival by sex, class, port, age group, family size and title, and fares by class.

    The `purser.jobs.stages.stats` job writes the same seven tables from the stored processed data.
    """
    return build_report(process_passengers(spark, data_dir))
