"""Streaming consumers of the passenger update feed."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from purser.functions.cells import parse_number
from purser.operators.imputation import FillValues
from purser.operators.reshape import literal_table
from purser.plans.manifest.cleaning import clean_values, fit_manifest_fill_values
from purser.plans.manifest.features import with_features
from purser.plans.manifest.merging import ManifestInputs, load_inputs
from purser.plans.manifest.report import MEASURE_TYPES, SURVIVAL_KPIS_WITH_MEANS
from purser.plans.updates.corrections import (
    UPDATES_TABLE,
    VERSION_TYPES,
    conform_updates,
)
from purser.schema import CLEANED_SCHEMA, ID, PROCESSED_SCHEMA
from purser.sources.batches import (
    BUCKET,
    BatchLog,
    KeyedTable,
    bucket_for_key,
    bucketed_schema,
)
from purser.sources.folders import join_path, read_metadata, write_metadata
from purser.sources.scratch import scratch_folder
from purser.streaming.runner import (
    deduplicate_stream,
    load_stream,
    start,
    start_foreach_batch,
)

LATENESS_THRESHOLD = timedelta(hours=24)


class ProcessedUpdates:
    """Deduplicates and cleans updates, adds features, and appends them to a Parquet table."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        self._table = join_path(output, "processed")
        metadata_schema = StructType.fromDDL(
            "update_id bigint, changed_at timestamp_ntz"
        )
        self._schema = StructType([*metadata_schema, *PROCESSED_SCHEMA])

    def start(
        self,
        updates: DataFrame,
        load_manifest: Callable[[], ManifestInputs],
        every: str | None = None,
    ) -> StreamingQuery:
        """Start consuming the feed. The manifest is loaded to fit fill values on first run only."""
        deduplicated = deduplicate_stream(conform_updates(updates), "update_id")
        cleaned = clean_values(deduplicated, self._fills(load_manifest))
        processed = with_features(cleaned).select(*self._schema.names)
        writer = processed.writeStream.format("parquet").option("path", self._table)
        return start(self._spark, writer, self._output, every)

    def read(self) -> DataFrame:
        """Return the rows of all committed batches."""
        return self._spark.read.schema(self._schema).parquet(self._table)

    def _fills(self, load_manifest: Callable[[], ManifestInputs]) -> FillValues:
        path = join_path(self._output, "fill_values.json")
        fill_values = read_metadata(self._spark, path)
        if fill_values is None:
            fill_values = fit_manifest_fill_values(load_manifest())
            write_metadata(self._spark, path, fill_values)
        return fill_values


class CurrentSurvival:
    """Survival metrics by sex and class over each passenger's latest update, published per batch.

    A stateful aggregation selects the latest update, and each batch upserts the changed passengers.
    Partial aggregates are stored per id bucket and recomputed only for changed buckets: subtracting
    a corrected fare from a running sum would leave a permanent floating-point error.

    The buckets match the state store partitions. Spark doesn't rebalance a stateful batch, so with
    any other bucketing each task would write a small file to every bucket.
    """

    GROUP = ("sex", "pclass")
    CELLS = (*GROUP, "survived", "age", "fare")

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        passenger_schema = bucketed_schema(
            StructType([CLEANED_SCHEMA[name] for name in (ID, *self.CELLS)])
        )
        measures_schema = StructType.fromDDL(
            ", ".join(map(" ".join, MEASURE_TYPES.items()))
        )
        report_schema = StructType(
            [*[CLEANED_SCHEMA[name] for name in self.GROUP], *measures_schema]
        )
        self._passengers = KeyedTable(
            spark, join_path(output, "passengers"), passenger_schema, ID
        )
        sums_schema = self._summed(literal_table(spark, [], passenger_schema)).schema
        self._sums = BatchLog(spark, join_path(output, "sums"), sums_schema)
        self._figures = BatchLog(spark, join_path(output, "figures"), report_schema)

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the feed."""
        bucket = bucket_for_key(self._spark, self._output, ID, as_shuffled=True)
        latest = (
            clean_values(conform_updates(updates).dropna(subset=ID))
            .groupBy(ID)
            .agg(F.max(struct(*VERSION_TYPES, *self.CELLS)).alias("latest"))
            .select(ID, "latest.*", bucket.alias(BUCKET))
        )
        return start_foreach_batch(latest, "update", self._publish, self._output, every)

    def read(self) -> DataFrame:
        """Return the latest survival metrics."""
        return self._figures.latest()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._passengers.upsert(batch_df, batch_id)
        changed_buckets = self._passengers.changed_buckets(batch_id)
        previous_sums = self._sums.read(self._sums.batches_before(batch_id)[-1:])
        unchanged = previous_sums.filter(~col("of_bucket").isin(changed_buckets))
        self._sums.write(
            unchanged.union(self._summed(self._passengers.read(changed_buckets))),
            batch_id,
        )
        grouped = self._sums.read([batch_id]).groupBy(*self.GROUP)
        self._figures.write(
            grouped.agg(*SURVIVAL_KPIS_WITH_MEANS.from_tallies()), batch_id
        )

    def _summed(self, passengers: DataFrame) -> DataFrame:
        by_bucket = passengers.groupBy(col(BUCKET).alias("of_bucket"), *self.GROUP)
        return by_bucket.agg(*SURVIVAL_KPIS_WITH_MEANS.tallies())


class DailyUpdateQuality:
    """Feed volume and data quality metrics by change date. Late rows update their original date."""

    COUNTS = ("deliveries", "updates", "late_updates", "without_id", "without_age")

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        columns = ["change_date date", *[f"{name} bigint" for name in self.COUNTS]]
        self._days = BatchLog(
            spark, join_path(output, "days"), StructType.fromDDL(", ".join(columns))
        )

    def start(self, updates: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start consuming the feed."""
        flagged = conform_updates(updates).select(
            "update_id",
            col("changed_at").cast("date").alias("change_date"),
            lit(True).alias("updates"),
            (col("received_at") - col("changed_at") > LATENESS_THRESHOLD).alias(
                "late_updates"
            ),
            col(ID).isNull().alias("without_id"),
            parse_number(col("age"), "double").isNull().alias("without_age"),
        )
        daily_counts = (
            flagged.select("change_date", lit(True).alias("deliveries"))
            .unionByName(
                deduplicate_stream(flagged, "update_id"), allowMissingColumns=True
            )
            .groupBy("change_date")
            .agg(*[count_if(name).alias(name) for name in self.COUNTS])
        )
        return start_foreach_batch(
            daily_counts, "complete", self._days.write, self._output, every
        )

    def read(self) -> DataFrame:
        """Return the latest daily metrics."""
        return self._days.latest()


def stream_process_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all updates, cleaned with the batch job's fill values and enriched with features."""
    processed = ProcessedUpdates(spark, scratch_folder(spark, "processed-updates"))
    updates = load_stream(spark, data_dir, UPDATES_TABLE)
    processed.start(updates, lambda: load_inputs(spark, data_dir)).awaitTermination()
    return processed.read()


def stream_current_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed and return survival metrics by sex and class."""
    survival = CurrentSurvival(spark, scratch_folder(spark, "current-survival"))
    survival.start(load_stream(spark, data_dir, UPDATES_TABLE)).awaitTermination()
    return survival.read()


def stream_daily_update_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the entire feed and return its daily data quality metrics."""
    quality = DailyUpdateQuality(spark, scratch_folder(spark, "update-quality"))
    quality.start(load_stream(spark, data_dir, UPDATES_TABLE)).awaitTermination()
    return quality.read()
