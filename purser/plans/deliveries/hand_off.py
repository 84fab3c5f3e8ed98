"""Pass a table to a downstream job through a folder of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from purser.plans.manifest.merging import load_input
from purser.sources.csv_files import read_csv, write_csv
from purser.sources.scratch import scratch_folder


def round_trip_csv(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite `folder` with `df` and read it back. Lossless, except empty strings become null."""
    write_csv(df, folder)
    return read_csv(df.sparkSession, folder, df.schema, keep_empty=False)


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw labelled passengers after a CSV round trip."""
    return round_trip_csv(
        load_input(spark, data_dir, "labelled"), scratch_folder(spark, "hand-off")
    )
