"""Externally prepared passenger tables, which enter the pipeline after the cleaning stage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_except, col, lit, size
from pyspark.sql.types import StringType, StructType

from purser.functions.csv_text import parse_header_names, is_well_quoted, split_fields
from purser.operators.cleaning import cast_columns, normalize_nulls
from purser.operators.frequencies import row_counts
from purser.plans.deliveries.records import DELIVERIES_TABLE
from purser.plans.manifest.cleaning import impute_and_standardize
from purser.plans.manifest.features import with_features
from purser.plans.manifest.report import build_report
from purser.schema import CELLS, CLEANED_SCHEMA
from purser.sources.deliveries import Deliveries, TableDeliveries
from purser.sources.tables import load_repartitioned


class PreparedTable:
    """Delivered files parsed into passenger records with a given schema.

    A header such as `FamilySize` maps to the column `family_size`. Files with missing columns are
    rejected, as are records with invalid quoting or a field count that differs from the header's.
    """

    def __init__(
        self, deliveries: Deliveries, schema: StructType, *, ignore_underscores: bool
    ):
        headers = {name: name.replace("_", "") for name in schema.names}
        actual_headers = parse_header_names(col("header"), ignore_underscores)
        is_complete = (
            size(array_except(lit(list(headers.values())), actual_headers)) == 0
        )
        self._schema = schema
        self._incomplete_files = deliveries.files.filter(~is_complete)
        self.complete_files = deliveries.files.filter(is_complete)

        with_field_counts = self.complete_files.withColumn(
            "width", size(split_fields(col("header")))
        )
        records = deliveries.with_cells(
            with_field_counts,
            headers,
            ignore_underscores=ignore_underscores,
            keep_empty=True,
        )
        is_valid = is_well_quoted(col("record")) & (size("fields") == col("width"))
        self._sound = records.filter(is_valid)
        self._malformed = records.filter(~is_valid)

    def passengers(self) -> DataFrame:
        """Return typed valid records. Missing and unparseable values are null and are not imputed."""
        string_cols = [
            field.name for field in self._schema if field.dataType == StringType()
        ]
        numeric_types = {
            f.name: f.dataType.simpleString()
            for f in self._schema
            if f.name not in string_cols
        }
        normalized = normalize_nulls(
            self._sound.select("cells.*"), [c for c in string_cols if c in CELLS]
        )
        return impute_and_standardize(
            cast_columns(normalized, numeric_types), fills=None
        )

    def set_aside(self) -> dict[str, int]:
        """Count the rejected files and the malformed records in the remaining files."""
        return row_counts(
            {
                "set_aside_files": self._incomplete_files,
                "set_aside_lines": self._malformed,
            }
        )


def external_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven report tables directly from the labelled files, reading one record per line.

    The `process` and `stats` jobs in `purser.jobs.stages` do this on a folder with `single_line`.
    """
    files = load_repartitioned(spark, data_dir, DELIVERIES_TABLE).filter(
        col("folder") == "labelled"
    )
    deliveries = TableDeliveries(files, multiline=False)
    table = PreparedTable(deliveries, CLEANED_SCHEMA, ignore_underscores=False)
    return build_report(with_features(table.passengers()))
