"""Column type inference for each delivered file."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, get, lit, trim, when

from purser.functions.cells import parse_number
from purser.plans.deliveries.records import read_manifest_files
from purser.schema import COLUMNS

# Ordered from narrowest to widest: each type accepts all values of the preceding types.
WIDENING_TYPES = ("int", "bigint", "double", "string")


def infer_manifest_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the narrowest type per file and column, to reveal schema drift caused by dirty data."""
    cell = col("cell")
    integer_value = col("whole")
    type_checks = {
        "int": integer_value.between(-(2**31), 2**31 - 1),
        "bigint": integer_value.isNotNull(),
        "double": parse_number(cell, "double").isNotNull() | (trim(cell) == "NaN"),
        "string": cell.isNotNull(),
    }
    type_index = coalesce(
        *[when(type_checks[dtype], index) for index, dtype in enumerate(WIDENING_TYPES)]
    )
    widest_type = get(lit(list(WIDENING_TYPES)), F.max(type_index))
    return (
        read_manifest_files(spark, data_dir)
        .unpivot("file_id", list(COLUMNS), "column_name", "cell")
        .withColumn("whole", parse_number(cell, "bigint"))
        .groupBy("file_id", "column_name")
        .agg(
            count(cell).alias("filled_cells"),
            coalesce(widest_type, lit("string")).alias("inferred_type"),
        )
    )
