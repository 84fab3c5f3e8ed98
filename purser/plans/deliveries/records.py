"""Parse and validate delivered CSV files using each file's own header."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
    when,
)

from purser.functions.csv_text import data_records, parse_header_names, split_fields
from purser.operators.joins import with_group_aggregates
from purser.plans.manifest.merging import ManifestInputs, conform_input
from purser.schema import HEADERS, INPUT_COLUMNS
from purser.sources.deliveries import Deliveries, TableDeliveries
from purser.sources.scratch import checkpoint, written
from purser.sources.tables import load_repartitioned

DELIVERIES_TABLE = "manifest_files"


def load_deliveries(spark: SparkSession, data_dir: str) -> TableDeliveries:
    """Load the delivered files from `data_dir`."""
    return TableDeliveries(load_repartitioned(spark, data_dir, DELIVERIES_TABLE))


def _missing_headers() -> Column:
    """The required headers that a file lacks, in manifest order; null for an unknown folder."""
    required = coalesce(
        *[
            when(
                col("folder") == folder,
                lit([HEADERS[name].lower() for name in columns]),
            )
            for folder, columns in INPUT_COLUMNS.items()
        ]
    )
    headers = list(HEADERS.values())
    canonical_names = map_from_arrays(
        lit([header.lower() for header in headers]), lit(headers)
    )
    missing = array_except(required, parse_header_names(col("header")))
    return transform(missing, lambda header: canonical_names[header])


def with_header_validation(files: DataFrame) -> DataFrame:
    """Add `accepted` and `lacking`. Accepted files have a known folder and all required headers."""
    missing = array_join(_missing_headers(), ",")
    return files.withColumns(
        {"accepted": missing.eqNullSafe(""), "lacking": coalesce(missing, lit(""))}
    )


def rejected_files(deliveries: Deliveries) -> DataFrame:
    """Return the files that fail header validation, unchanged, with a rejection `reason`."""
    missing = col("lacking")
    reason = when(missing == "", "unknown folder").otherwise(
        concat(lit("lacks "), missing)
    )
    rejected = deliveries.with_bodies(
        with_header_validation(deliveries.files).filter(~col("accepted"))
    )
    return rejected.select(
        "file_id", "folder", "file_name", "body", reason.alias("reason")
    )


def records(deliveries: Deliveries, *, only_accepted: bool = False) -> DataFrame:
    """Parse each data record into string columns. Fields missing from the header or record are null."""
    files = (
        with_header_validation(deliveries.files).filter("accepted")
        if only_accepted
        else deliveries.files
    )
    return deliveries.with_cells(files, HEADERS).select("file_id", "folder", "cells.*")


def accepted_inputs(deliveries: Deliveries) -> ManifestInputs:
    """Parse the accepted files once and split their records into the three manifest inputs."""
    parsed = written(records(deliveries, only_accepted=True), "records")
    return ManifestInputs(
        *[
            conform_input(parsed.filter(col("folder") == kind), kind)
            for kind in ManifestInputs._fields
        ]
    )


def validate_deliveries(deliveries: TableDeliveries) -> DataFrame:
    """Report each file's header validity, short and long record counts, and original if a duplicate."""
    field_counts = transform(
        data_records(col("body")), lambda record: size(split_fields(record))
    )
    with_field_counts = with_header_validation(deliveries.files).withColumns(
        {"widths": field_counts, "header_width": size(split_fields(col("header")))}
    )
    record_groups = {
        "records": col("widths"),
        "short_records": F.filter(
            "widths", lambda field_count: field_count < col("header_width")
        ),
        "long_records": F.filter(
            "widths", lambda field_count: field_count > col("header_width")
        ),
    }
    validated = with_field_counts.select(
        "file_id",
        "folder",
        "accepted",
        "lacking",
        *[
            size(group).cast("bigint").alias(name)
            for name, group in record_groups.items()
        ],
        sha2("body", 256).alias("digest"),
    )
    with_first_id = with_group_aggregates(
        checkpoint(validated), ["folder", "digest"], first=F.min("file_id")
    )
    duplicate_of = when(col("first") < col("file_id"), col("first"))
    return with_first_id.withColumn("copy_of", duplicate_of).drop("digest", "first")


def read_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all delivered files, matching columns by header name.

    To read files directly from folders, pass a `FolderDeliveries` to `records`.
    """
    return records(load_deliveries(spark, data_dir))


def validate_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and records, and detect duplicate files."""
    return validate_deliveries(load_deliveries(spark, data_dir))
