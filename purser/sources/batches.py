"""Parquet tables written incrementally in numbered batches.

A batch is committed once Spark writes its success marker, and reusing a batch ID overwrites that
batch. An interrupted write therefore leaves the table usable, and retries are idempotent.
Concurrent writers are not supported. A table can be hash-bucketed by key so that operations on a
few keys read only the matching buckets.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from purser.session import shuffle_partitions
from purser.sources import folders

BATCH = "batch"
BUCKET = "bucket"

# Number of change batches that triggers compaction of a keyed table into a full snapshot.
CHANGES_PER_SNAPSHOT = 16

# Compaction fan-in: the number of batches per bundle, and of bundles per higher-level bundle.
BATCHES_PER_BUNDLE = 16


def bucket_for_key(
    spark: SparkSession, folder: str, key: str, *, as_shuffled: bool = False
) -> Column:
    """Return the bucket ID expression for a key column.

    The bucket count is fixed at the number of shuffle partitions when the folder is first used.
    With `as_shuffled`, a new folder's buckets match Spark's hash partitioning on the key, so each
    post-shuffle task writes to one bucket instead of all. This setting is also fixed on first use.
    """
    path = folders.join_path(folder, "buckets.json")
    if (metadata := folders.read_metadata(spark, path)) is None:
        metadata = {"buckets": shuffle_partitions(spark), "as_shuffled": as_shuffled}
        folders.write_metadata(spark, path, metadata)
    key_hash = F.hash(key) if metadata.get("as_shuffled") else xxhash64(key)
    return pmod(key_hash, lit(metadata["buckets"])).cast("int")


def bucketed_schema(schema: StructType) -> StructType:
    """Return a copy of the schema with the bucket column appended."""
    return StructType(list(schema)).add(BUCKET, "integer")


@dataclass(frozen=True)
class BatchLog:
    """A Parquet table partitioned by batch ID and, optionally, by bucket."""

    spark: SparkSession
    folder: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, overwriting any existing batch with the same ID."""
        batch_df = df.select(*self.schema.names)
        if BUCKET in self.schema.names:
            writer = batch_df.hint("rebalance", BUCKET).write.partitionBy(BUCKET)
        else:
            writer = batch_df.write
        writer.options(
            **folders.SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
        )
        writer.mode("overwrite").parquet(self._path(batch_id))

    def buckets(self, batch_id: int) -> list[int]:
        """List a batch's non-empty buckets. Filtering on `bucket` prunes all other partitions."""
        paths = folders.glob_paths(
            self.spark, folders.join_path(self._path(batch_id), f"{BUCKET}=*")
        )
        return sorted(int(path.rpartition("=")[2]) for path in paths)

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        pattern = folders.join_path(self._path("*"), folders.SUCCESS_MARKER)
        markers = folders.glob_paths(self.spark, pattern)
        return sorted(
            int(marker.split("/")[-2].removeprefix(f"{BATCH}=")) for marker in markers
        )

    def batches_before(self, batch_id: int) -> list[int]:
        """List the committed IDs below `batch_id`, excluding that batch even during a retry."""
        return [
            committed_id for committed_id in self.batches() if committed_id < batch_id
        ]

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop(BATCH)

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the batch ID column."""
        schema = StructType(list(self.schema)).add(BATCH, "long")
        if not batch_ids:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(*null_cols).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        return reader.parquet(*map(self._path, batch_ids)).select(*schema.names)

    def latest(self) -> DataFrame:
        """Read the latest committed batch."""
        return self.read(self.batches()[-1:])

    def _path(self, batch_id: int | str) -> str:
        return folders.join_path(self.folder, f"{BATCH}={batch_id}")


class BundledLog(BatchLog):
    """A batch log that is compacted into bundles to support frequent full-history reads.

    Both the number of directories read and the write amplification grow logarithmically with the
    batch count. Only the latest batch may be overwritten.
    """

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch, first compacting earlier batches if they have reached the threshold."""
        _, uncompacted_ids = self._parts(batch_id - 1)
        if len(uncompacted_ids) >= BATCHES_PER_BUNDLE:
            self._bundles.write(self.read(uncompacted_ids), uncompacted_ids[-1])
        super().write(df, batch_id)

    def read_through(self, max_batch_id: int) -> DataFrame:
        """Read all committed batches up to and including `max_batch_id`."""
        bundle_id, uncompacted_ids = self._parts(max_batch_id)
        df = self.read(uncompacted_ids)
        return df if bundle_id < 0 else df.union(self._bundles.read_through(bundle_id))

    @property
    def _bundles(self) -> "BundledLog":
        """The next compaction level, where each bundle takes the ID of its last batch."""
        return BundledLog(self.spark, f"{self.folder}-bundles", self.schema)

    def _parts(self, max_batch_id: int) -> tuple[int, list[int]]:
        """Return the latest bundle ID (or -1) and the batch IDs after it, up to `max_batch_id`."""
        bundle_id = max(self._bundles.batches_before(max_batch_id + 1), default=-1)
        return bundle_id, [
            batch_id
            for batch_id in self.batches_before(max_batch_id + 1)
            if batch_id > bundle_id
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    Write cost scales with the batch size rather than the table size. Superseded directories are
    retained for readers that still have them open.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str):
        self._key = key
        self._snapshots = BatchLog(
            spark, folders.join_path(folder, "snapshots"), schema
        )
        self._changes = BatchLog(spark, folders.join_path(folder, "changes"), schema)

    def next_batch(self) -> int:
        """Return the ID following the latest committed batch, or 0 for a new table."""
        return max(self._snapshots.batches() + self._changes.batches(), default=-1) + 1

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table contents by writing a new snapshot."""
        self._snapshots.write(rows, batch_id)

    def upsert(self, rows: DataFrame, batch_id: int) -> None:
        """Insert or replace rows by key. Keys must be unique and non-null."""
        self._changes.write(rows, batch_id)
        if len(self._live_batches()[1]) >= CHANGES_PER_SNAPSHOT:
            self.replace(self.read(), batch_id)

    def changed_buckets(self, batch_id: int) -> list[int]:
        """List the buckets modified by an `upsert` batch."""
        return self._changes.buckets(batch_id)

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the given buckets."""
        bucket_filter = lit(True) if buckets is None else col(BUCKET).isin(buckets)
        snapshot_ids, change_ids = self._live_batches()
        snapshot_df = self._snapshots.read(snapshot_ids).filter(bucket_filter)
        if not change_ids:
            return snapshot_df
        changes_df = self._changes.read_numbered(change_ids).filter(bucket_filter)
        changes_df = (
            changes_df.drop(BATCH) if len(change_ids) == 1 else self._newest(changes_df)
        )
        unchanged_df = snapshot_df.join(
            changes_df.select(self._key), self._key, "left_anti"
        )
        return changes_df.unionByName(unchanged_df)

    def _live_batches(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches()[-1:]
        snapshot_id = max(snapshot_ids, default=-1)
        return snapshot_ids, [
            batch_id for batch_id in self._changes.batches() if batch_id > snapshot_id
        ]

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*self._changes.schema.names), BATCH).alias("row")
        return changes_df.groupBy(self._key).agg(latest_row).select("row.*")
