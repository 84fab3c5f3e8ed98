"""Lossless reads and writes for directories of CSV files with headers.

Files follow RFC 4180 with LF line endings. Null is an empty field and the empty string is `""`.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StructType

from purser.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    join_path,
    read_metadata,
    write_metadata,
)
from purser.sources.parallel import run_concurrently

LINE_END = "\n"

# Sidecar file listing the columns. It marks a directory as `write_csv` output with a known layout.
_LAYOUT_METADATA_FILE = "_layout.json"

# Multiline CSV files are not splittable, so this caps the input size of a read task.
MAX_RECORDS_PER_FILE = 2_000_000

_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# The reader only distinguishes `""` from null given a separate null sentinel. This one is random
# so that it never appears in the data.
_NULL_NAME = uuid.uuid4().hex


def write_csv(df: DataFrame, folder: str) -> int:
    """Overwrite a directory with as many CSV part files as needed and return the row count."""
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.mode("overwrite")
    writer.options(
        **_DIALECT, **SUCCESS_MARKER_OPTIONS, maxRecordsPerFile=MAX_RECORDS_PER_FILE
    )
    writer.csv(folder, lineSep=LINE_END)
    write_metadata(
        df.sparkSession,
        join_path(folder, _LAYOUT_METADATA_FILE),
        {"columns": df.columns},
    )
    return observation.get["rows"]


def read_stored_columns(spark: SparkSession, path: str) -> list[str] | None:
    """Return the column names recorded by `write_csv`, or None if it did not write the path."""
    return (read_metadata(spark, join_path(path, _LAYOUT_METADATA_FILE)) or {}).get(
        "columns"
    )


def write_named_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, int]:
    """Overwrite one subdirectory per table concurrently and return each table's row count."""
    spark = next(iter(tables.values())).sparkSession
    writes = [
        partial(write_csv, df, join_path(folder, name)) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *writes)))


def reader_options(
    *, line_end: str = LINE_END, multiline: bool = True, keep_empty: bool = True
) -> dict[str, str | bool]:
    """Build reader options for CSV files with headers. A header mismatch fails the job.

    `multiline=False` assumes fields contain no line breaks, which lets Spark split large files.
    `keep_empty=False` reads the empty string as null.
    """
    return {
        **_DIALECT,
        **({"lineSep": line_end} if multiline else {}),
        "charToEscapeQuoteEscaping": '"',
        "enforceSchema": False,
        "multiLine": multiline,
        "nullValue": _NULL_NAME if keep_empty else "",
    }


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    infer: bool = False,
    **options: str | bool,
) -> DataFrame:
    """Read CSV files that share a header and line ending, passing `options` to `reader_options`.

    Without a schema, all columns are strings unless `infer` enables an extra schema inference pass.
    With a schema, malformed records fail the job. Use `read_table` for files with mixed layouts.
    """
    if schema is not None:
        return spark.read.options(**reader_options(**options)).csv(
            path, schema, mode="FAILFAST"
        )
    options = {"line_end": detect_line_ending(spark, path)} | options
    df = spark.read.options(**reader_options(**options), inferSchema=infer).csv(path)
    return validate_line_ending(df, options["line_end"])


def read_raw_records(
    spark: SparkSession, paths: Sequence[str], *, multiline: bool
) -> DataFrame:
    """Read each non-empty CSV `record` unparsed, with its file `uri` and position (`place`).

    Positions increase within a file. Records end at an unquoted LF or CRLF, or at every line
    ending when `multiline` is False.
    """
    if multiline:
        # No record matches this schema, so each lands in the corrupt record column as raw text.
        options = reader_options() | {"header": False, "dateFormat": f"'{_NULL_NAME}'"}
        reader = spark.read.options(**options, columnNameOfCorruptRecord="value")
        scan = reader.csv(list(paths), "never date, value string").filter(
            isnull("never")
        )
    else:
        scan = spark.read.text(list(paths))
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("row")
    )
    records = scan.select(input_file_name(), position, "value").toDF(
        "uri", "place", "record"
    )
    return records.filter(col("record") != "")


def read_named_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table written by `write_named_tables`."""
    return read_csv(spark, join_path(folder, name), schema)


def detect_line_ending(spark: SparkSession, path: str) -> str:
    """Detect the line ending (LF or CRLF) from the first header at a path."""
    first_row = (
        spark.read.text(path, lineSep="\n").select(col("value").endswith("\r")).first()
    )
    return "\r\n" if first_row and first_row[0] else "\n"


def validate_line_ending(df: DataFrame, line_end: str) -> DataFrame:
    """Fail the job if a record's last field indicates a line ending other than the header's."""
    last_field = df[len(df.columns) - 1].cast("string")
    is_mismatched = (
        last_field.endswith("\r") if line_end == "\n" else last_field.contains("\n")
    )
    error = raise_error(lit("a CSV file mixes LF and CRLF line ends"))
    return df.filter(when(is_mismatched, error).otherwise(True))
