"""The store of cleaned passengers and the logic for upserting corrections into it."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, desc, lit, struct
from pyspark.sql.types import StructType

from purser.operators.imputation import FillValues
from purser.operators.ranking import deduplicate
from purser.operators.reshape import align_columns
from purser.plans.manifest.cleaning import (
    clean_values,
    fit_manifest_fill_values,
    merge_and_clean,
)
from purser.plans.manifest.merging import ManifestInputs, load_inputs, with_raw_types
from purser.schema import CLEANED_SCHEMA, COLUMNS, ID, MERGED_SCHEMA
from purser.sources.batches import KeyedTable
from purser.sources.folders import join_path, read_metadata, write_metadata
from purser.sources.parallel import run_concurrently
from purser.sources.scratch import scratch_folder, written
from purser.sources.tables import load

UPDATES_TABLE = "passenger_updates"

# Columns that order updates by recency, in order of precedence. A null timestamp sorts as oldest.
VERSION_TYPES = {"changed_at": "timestamp_ntz", "update_id": "long"}
LOG_TYPES = VERSION_TYPES | {"received_at": "timestamp_ntz"}


def conform_updates(df: DataFrame) -> DataFrame:
    """Conform a batch or stream to the update log schema, raising if a column is missing."""
    aligned = with_raw_types(
        align_columns(df, [*LOG_TYPES, *COLUMNS], "the update log")
    )
    return aligned.withColumns(
        {name: col(name).cast(dtype) for name, dtype in LOG_TYPES.items()}
    )


def load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the update log from `data_dir`."""
    return conform_updates(load(spark, data_dir, UPDATES_TABLE))


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each passenger."""
    return deduplicate(
        updates.dropna(subset=ID), [ID], [desc(name) for name in VERSION_TYPES]
    )


def version() -> Column:
    """Return a sort key that is greater for newer updates and lowest for rows never updated."""
    return struct(*VERSION_TYPES)


def _with_version_fields(schema: StructType) -> StructType:
    versioned = StructType(list(schema))
    for name, dtype in VERSION_TYPES.items():
        versioned.add(name, dtype)
    return versioned


class PassengerStore:
    """A file-backed store of cleaned passengers and the fill values used to clean them.

    Each row records the version of the update that produced it, so merges are idempotent and
    updates may arrive out of order, in any number of batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._fills_path = join_path(folder, "fill_values.json")
        self._table = KeyedTable(
            spark,
            join_path(folder, "passengers"),
            _with_version_fields(CLEANED_SCHEMA),
            ID,
        )
        self._set_aside = KeyedTable(
            spark,
            join_path(folder, "set_aside"),
            _with_version_fields(MERGED_SCHEMA),
            "update_id",
        )

    def exists(self) -> bool:
        """Return whether `create` has completed."""
        return self._table.next_batch() > 0

    def create(self, inputs: ManifestInputs) -> None:
        """Clean a manifest and store it."""
        if self.exists():
            raise ValueError("the passenger store exists already")
        fill_values = fit_manifest_fill_values(inputs)
        write_metadata(self._spark, self._fills_path, fill_values)
        null_version = {
            name: lit(None).cast(dtype) for name, dtype in VERSION_TYPES.items()
        }
        self._table.replace(
            merge_and_clean(inputs, fill_values).withColumns(null_version), 0
        )

    def merge(self, updates: DataFrame) -> dict[str, int]:
        """Upsert each passenger's latest update, skipping stale or already applied ones.

        Only changed rows are written, and they are committed atomically. Returns the counts of
        inserted, replaced and untouched rows.
        """
        stored = self._stored()
        null_id_updates = updates.filter(col(ID).isNull()).dropDuplicates(["update_id"])
        latest, stored_count, _ = run_concurrently(
            self._spark,
            lambda: written(get_latest_updates(updates), "latest-updates"),
            stored.count,
            lambda: self._set_aside.upsert(
                null_id_updates, self._set_aside.next_batch()
            ),
        )

        # Semi-join first to avoid shuffling the whole store when there are few updates.
        stored_versions = stored.join(latest, ID, "left_semi").select(
            ID, version().alias("stored")
        )
        is_new = col("stored").isNull()
        observation = Observation()
        changes = latest.join(stored_versions, ID, "left").filter(
            is_new | (version() > col("stored"))
        )
        observed_changes = changes.observe(
            observation,
            count_if(is_new).alias("inserted"),
            count_if(~is_new).alias("replaced"),
        )
        self._table.upsert(
            clean_values(observed_changes, self.fills()), self._table.next_batch()
        )
        return observation.get | {
            "untouched": stored_count - observation.get["replaced"]
        }

    def fills(self) -> FillValues:
        """Return the stored fill values, which updates never change."""
        return read_metadata(self._spark, self._fills_path)

    def read(self) -> DataFrame:
        """Return one row per passenger, with the last applied `update_id`, if any."""
        return self._stored().select(*COLUMNS, "update_id")

    def set_aside(self) -> DataFrame:
        """Return the updates quarantined for a null passenger id, deduplicated by `update_id`."""
        return self._set_aside.read()

    def _stored(self) -> DataFrame:
        if not self.exists():
            raise ValueError("the passenger store has not been created")
        return self._table.read()


def create_passenger_store(spark: SparkSession, data_dir: str) -> PassengerStore:
    """Create a passenger store in scratch storage from the manifest in `data_dir`."""
    store = PassengerStore(spark, scratch_folder(spark, "passenger-store"))
    store.create(load_inputs(spark, data_dir))
    return store


def upsert_passenger_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned passengers after upserting late corrections and new passengers.

    The `create_store` and `upsert` jobs in `purser.jobs.maintenance` do this on a persistent store.
    """
    store = create_passenger_store(spark, data_dir)
    store.merge(load_updates(spark, data_dir))
    return store.read()
