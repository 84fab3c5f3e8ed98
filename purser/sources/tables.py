"""Read and write tables and plain text, by path or by name within a data directory."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, spark_partition_id
from pyspark.sql.types import StringType, StructField, StructType

from purser.operators.reshape import align_columns
from purser.sources import folders
from purser.sources.csv_files import read_csv, write_csv, read_stored_columns
from purser.sources.deliveries import FolderDeliveries, common_columns

# Thresholds in on-disk bytes per core. Below the first, a scan is too small to be split across all
# cores; above the second, it always is split.
_UNSPLIT_BYTES_PER_CORE = 2 << 20
_SPLIT_BYTES_PER_CORE = 128 << 20


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Resolve a table name to `<name>.parquet`, `<name>.csv` or `<name>` under `data_dir`.

    Each may be a single file or a directory of files.
    """
    for suffix in (".parquet", ".csv", ""):
        if folders.exists(spark, path := folders.join_path(data_dir, name + suffix)):
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name from a data directory."""
    return read_table(spark, table_path(spark, data_dir, name))


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table by name for compute-heavy work, repartitioning it if needed."""
    path = table_path(spark, data_dir, name)
    return spread(read_table(spark, path), path)


def spread(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame across all cores if scanning `path` would leave most of them idle.

    This applies to small inputs and those with few row groups, never to large inputs.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    bytes_per_core = folders.stored_bytes(spark, path) / cores
    if bytes_per_core > _SPLIT_BYTES_PER_CORE:
        return df
    if bytes_per_core > _UNSPLIT_BYTES_PER_CORE and is_parquet(spark, path):
        # Counting rows reads only the Parquet footers.
        nonempty_partitions = (
            spark.read.parquet(path).groupBy(spark_partition_id()).count().take(cores)
        )
        if len(nonempty_partitions) > cores / 2:
            return df
    return df.repartition(cores)


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path ends in `.parquet` or is a directory containing such files."""
    return _has_parquet_suffix(path) or folders.has_glob_match(
        spark, folders.join_path(path, "*.parquet")
    )


def is_external_csv(spark: SparkSession, path: str) -> bool:
    """Return whether a path holds externally written CSV files, whose layout is unknown."""
    return not is_parquet(spark, path) and read_stored_columns(spark, path) is None


def read_table(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read Parquet with its stored schema, or CSV with headers as unmodified string columns.

    CSV files may differ in line endings and column order. Only the named columns common to all
    files are returned. `multiline=False` assumes one record per line, which lets Spark split large
    files.
    """
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    if columns := read_stored_columns(spark, path):
        schema = StructType([StructField(name, StringType()) for name in columns])
        return read_csv(spark, path, schema, multiline=multiline)
    deliveries = FolderDeliveries(spark, {path: [path]}, multiline=multiline)
    headers = {name: name for name in common_columns(deliveries.files)}
    if not headers:
        raise ValueError(f"the files at {path} have no column in common")
    records = deliveries.with_cells(
        deliveries.files, headers, ignore_underscores=True, keep_empty=True
    )
    return records.select("cells.*")


def read_typed(
    spark: SparkSession, path: str, schema: StructType, *, multiline: bool = True
) -> DataFrame:
    """Read a table and cast it to `schema` by column name. An invalid cast fails the job."""
    if read_stored_columns(spark, path) == schema.names:
        return read_csv(spark, path, schema, multiline=multiline)
    df = align_columns(read_table(spark, path, multiline=multiline), schema.names, path)
    return df.select(*[col(field.name).cast(field.dataType) for field in schema])


def write_table(df: DataFrame, path: str) -> int:
    """Overwrite a directory with the DataFrame and return the row count.

    Writes Parquet if the path ends in `.parquet`, and CSV with headers otherwise.
    """
    if not _has_parquet_suffix(path):
        return write_csv(df, path)
    observation = Observation()
    df.observe(observation, count("*").alias("rows")).write.mode("overwrite").parquet(
        path
    )
    return observation.get["rows"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read `book_id` and `line` rows from Parquet, or from plain text with one book per file."""
    if is_parquet(spark, path):
        return spark.read.parquet(path)
    return (
        spark.read.text(path)
        .select("_metadata.file_name", "value")
        .toDF("book_id", "line")
    )


def write_lines(df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write a single string column as plain text. By default, fail if the directory exists."""
    df.write.mode(mode).text(folder)


def _has_parquet_suffix(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
