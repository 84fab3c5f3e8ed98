"""Stream-stream join of passengers and labels, where either side may arrive first."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from purser.operators.joins import lookup
from purser.operators.labels import join_labels
from purser.operators.reshape import union_allow_missing
from purser.plans.manifest.merging import INPUT_TABLES, conform_input
from purser.schema import ID, LABEL_COLUMNS, MERGED_SCHEMA, UNLABELLED_COLUMNS
from purser.sources.batches import BUCKET, BundledLog, bucket_for_key, bucketed_schema
from purser.sources.folders import join_path
from purser.sources.scratch import checkpoint, scratch_folder
from purser.streaming.runner import load_stream, start_foreach_batch


class LabelBackfill:
    """An incrementally maintained left join of unlabelled passengers to their labels.

    Spark's stream-stream outer join requires a watermark, cannot retract an unmatched row, and
    sends a hot key to a single task. Instead, both sides are stored bucketed by id, and each batch
    joins its new rows to the history in the affected buckets. Matches are final, so storage is
    append-only: passengers without a match are pending. Older batches are progressively compacted.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output
        arrivals_schema = bucketed_schema(
            StructType(list(MERGED_SCHEMA)).add("is_label", "boolean")
        )
        self._arrivals = BundledLog(
            spark, join_path(output, "arrivals"), arrivals_schema
        )
        self._matched = BundledLog(spark, join_path(output, "matched"), MERGED_SCHEMA)

    def start(
        self, passengers: DataFrame, labels: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start the query that joins the unlabelled passenger stream to the label stream."""
        passengers = conform_input(passengers, "unlabelled").withColumn(
            "is_label", lit(False)
        )
        labels = conform_input(labels, "labels").withColumn("is_label", lit(True))
        arrivals = passengers.unionByName(labels, allowMissingColumns=True)
        arrivals = arrivals.withColumn(
            BUCKET, bucket_for_key(self._spark, self._output, ID)
        )
        return start_foreach_batch(arrivals, "append", self._store, self._output, every)

    def read(self) -> DataFrame:
        """Return matched and unmatched passengers as of the last committed batch."""
        last_batch_id = max(self._matched.batches(), default=-1)
        matched = self._matched.read_through(last_batch_id)
        passengers, _ = _split_arrivals(self._arrivals.read_through(last_batch_id))
        match_counts = matched.groupBy(ID).agg(count("*").alias("matches"))
        joined = lookup(
            passengers.dropna(subset=ID), match_counts, [ID], rows_per_key="matches"
        )
        unmatched = joined.filter("matches IS NULL").drop("matches")
        return union_allow_missing(
            matched, unmatched, passengers.filter(col(ID).isNull())
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._arrivals.write(batch_df, batch_id)
        new_passengers, new_labels = _split_arrivals(self._arrivals.read([batch_id]))
        matches = join_labels(new_passengers, new_labels, ID, "inner")
        if previous_batch_ids := self._matched.batches_before(batch_id):
            bucket_filter = col(BUCKET).isin(self._arrivals.buckets(batch_id))
            history = self._arrivals.read_through(previous_batch_ids[-1]).filter(
                bucket_filter
            )
            old_passengers, old_labels = _split_arrivals(history)
            late_label_inputs = (
                _filter_by_arrival_ids(old_passengers, new_labels),
                new_labels,
            )
            late_passenger_inputs = new_passengers, _filter_by_arrival_ids(
                old_labels, new_passengers
            )
            for join_inputs in (late_label_inputs, late_passenger_inputs):
                matches = matches.union(join_labels(*join_inputs, ID, "inner"))
        self._matched.write(matches, batch_id)


def _split_arrivals(arrivals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows of the arrivals log into passengers and labels."""
    passengers = arrivals.filter("NOT is_label")
    labels = arrivals.filter("is_label")
    return passengers.select(*UNLABELLED_COLUMNS), labels.select(*LABEL_COLUMNS)


def _filter_by_arrival_ids(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Return the rows of `history` whose id appears in `arrivals`."""
    return checkpoint(
        lookup(history, arrivals.select(ID).dropna().distinct(), [ID], "inner")
    )


def stream_label_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process both streams to completion and return the passengers with backfilled labels."""
    backfill = LabelBackfill(spark, scratch_folder(spark, "backfill"))
    passengers = load_stream(spark, data_dir, INPUT_TABLES["unlabelled"])
    labels = load_stream(spark, data_dir, INPUT_TABLES["labels"])
    backfill.start(passengers, labels).awaitTermination()
    return backfill.read()
