"""Read external CSV files with varying headers and line endings from a table or directories."""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get,
    input_file_name,
    lit,
    lower,
    min_by,
    posexplode,
    replace,
    shiftrightunsigned,
    struct,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from purser.functions.csv_text import (
    data_records,
    unquote_field,
    parse_header_names,
    header_record,
    split_fields,
)
from purser.operators.joins import lookup
from purser.sources.csv_files import read_raw_records
from purser.sources.folders import list_files
from purser.sources.scratch import checkpoint, written

DELIVERY_SCHEMA = "file_id bigint, folder string, file_name string, body string"

# Quarantined files are copied up to this size. Larger files are recorded by name only.
MAX_COPIED_BYTES = 256 << 20


class Deliveries(ABC):
    """Delivered files. `files` has a `file_id`, `folder`, `file_name` and `header` for each."""

    files: DataFrame

    @abstractmethod
    def with_records(self, files: DataFrame) -> DataFrame:
        """Expand a subset of `files` to one row per data `record`."""

    @abstractmethod
    def with_bodies(self, files: DataFrame) -> DataFrame:
        """Add the full file contents as `body` to a small subset of `files`."""

    def with_cells(
        self,
        files: DataFrame,
        headers: Mapping[str, str],
        *,
        ignore_underscores: bool = False,
        keep_empty: bool = False,
    ) -> DataFrame:
        """Parse records into a `fields` array and a `cells` struct of the requested columns.

        Header matching is case-insensitive. Missing columns and fields are null.
        """
        header_names = parse_header_names(col("header"), ignore_underscores)
        requested = [
            h.replace("_", "") if ignore_underscores else h for h in headers.values()
        ]
        positions = [
            array_position("names", header.lower()).cast("int") - 1
            for header in requested
        ]
        indexed_files = files.withColumn("names", header_names).withColumn(
            "places", array(*positions)
        )
        cells = [
            unquote_field(get("fields", col("places")[index]), keep_empty).alias(name)
            for index, name in enumerate(headers)
        ]
        return (
            self.with_records(indexed_files.drop("names"))
            .withColumn("fields", split_fields(col("record")))
            .withColumn("cells", struct(*cells))
        )


class TableDeliveries(Deliveries):
    """Deliveries stored as one table row per file and parsed without a shuffle."""

    def __init__(self, df: DataFrame, *, multiline: bool = True):
        self._multiline = multiline
        self.files = df.withColumn("header", header_record(col("body"), multiline))

    def with_records(self, files: DataFrame) -> DataFrame:
        return files.withColumn(
            "record", explode(data_records(col("body"), self._multiline))
        )

    def with_bodies(self, files: DataFrame) -> DataFrame:
        return files


class FolderDeliveries(Deliveries):
    """Delivered files of any size, read from the paths given for each `folder`.

    Spark's readers split the files into records once, and the result is materialized in a scratch
    table. With `multiline=False`, each line is a record and large files are split across tasks.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Mapping[str, Sequence[str]],
        *,
        multiline: bool = True,
    ):
        self._spark = spark
        self._paths = paths
        self._multiline = multiline

    @cached_property
    def files(self) -> DataFrame:
        """One row per file, including empty files."""
        listings = [
            list_files(self._spark, paths).withColumn("folder", lit(folder))
            for folder, paths in self._paths.items()
        ]
        encoded_name = replace(substring_index("uri", "/", -1), lit("+"), lit("%2B"))
        all_files = reduce(DataFrame.union, listings).withColumns(
            {
                "file_id": _file_id(col("folder"), col("uri")),
                "file_name": url_decode(encoded_name),
            }
        )
        headers = self._records.groupBy("file_id").agg(
            min_by("record", "place").alias("header"),
            F.min("place").alias("header_place"),
            count("*").alias("record_count"),
        )
        joined = all_files.join(headers, "file_id", "left")
        return checkpoint(joined.fillna({"header": "", "record_count": 0}))

    def with_records(self, files: DataFrame) -> DataFrame:
        joined = lookup(
            self._records, files, ["file_id"], "inner", rows_per_key="record_count"
        )
        return joined.filter(col("place") != col("header_place"))

    def with_bodies(self, files: DataFrame) -> DataFrame:
        paths = escape_glob_paths(row.uri for row in files.select("uri").collect())
        binary_files = self._spark.read.format("binaryFile").load(paths)
        bodies = binary_files.filter(col("length") <= MAX_COPIED_BYTES).select(
            input_file_name().alias("uri"), col("content").cast("string").alias("body")
        )
        body = coalesce("body", when(col("record_count") == 0, ""))
        return files.join(bodies, "uri", "left").withColumn("body", body)

    @cached_property
    def _records(self) -> DataFrame:
        scans = [
            read_raw_records(self._spark, paths, multiline=self._multiline).select(
                _file_id(lit(folder), col("uri")).alias("file_id"), "place", "record"
            )
            for folder, paths in self._paths.items()
        ]
        return written(reduce(DataFrame.union, scans), "csv-records")


def escape_glob_paths(uris: Iterable[str]) -> list[str]:
    """Decode file URIs listed by Spark and escape glob characters so they are read literally."""
    return [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in sorted(set(uris))
    ]


def common_columns(files: DataFrame) -> list[str]:
    """Return the column names present in every header, ignoring case and underscores.

    Names keep the spelling used in the first file.
    """
    headers = files.filter(col("header") != "")
    header_fields = headers.select(
        "file_id", "file_name", posexplode(split_fields(col("header")))
    ).withColumn("name", unquote_field(col("col")))
    common_fields = (
        header_fields.dropna(subset="name")
        .groupBy(lower(replace("name", lit("_"))))
        .agg(
            F.min(struct("file_name", "pos", "name")).alias("first"),
            count_distinct("file_id").alias("files"),
        )
        .filter(col("files") == headers.count())
    )
    return [row.first.name for row in sorted(common_fields.select("first").collect())]


def _file_id(folder: Column, uri: Column) -> Column:
    """Hash the path into an ID that is stable across runs and needs no sequential numbering."""
    return shiftrightunsigned(xxhash64(folder, uri), 1)
