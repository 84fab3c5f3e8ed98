"""Passenger version history (SCD Type 2) and daily point-in-time survival metrics."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from purser.functions.statistics import percent
from purser.operators.ranking import with_next_row, with_running_totals
from purser.operators.reshape import union_allow_missing
from purser.plans.manifest.cleaning import (
    clean_values,
    load_cleaned_passengers,
    fit_manifest_fill_values,
    merge_and_clean,
)
from purser.plans.manifest.merging import ManifestInputs, load_inputs
from purser.plans.updates.corrections import VERSION_TYPES, load_updates, version
from purser.schema import COLUMNS, ID

TIMELINE_GROUP = ("sex", "pclass")


def build_version_history(cleaned: DataFrame, updates: DataFrame) -> DataFrame:
    """Union cleaned rows and deduplicated cleaned updates, linking each version to its successor.

    The data columns are those of `cleaned`. Only the updates are sorted: a manifest row precedes
    all of them, so it only needs a join to its passenger's earliest update.
    """
    version_columns = list(VERSION_TYPES)
    keyed_updates = updates.dropna(subset=ID).select(*cleaned.columns, *version_columns)
    earliest_updates = keyed_updates.groupBy(ID).agg(
        F.min(version()).alias("following")
    )
    corrections = with_next_row(
        keyed_updates.dropDuplicates(["update_id"]),
        version_columns,
        version_columns,
        [ID],
    )
    return union_allow_missing(
        cleaned.join(earliest_updates, ID, "left"), corrections
    ).select(
        *cleaned.columns,
        "update_id",
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
        col("following.update_id").alias("superseded_by"),
    )


def build_manifest_history(inputs: ManifestInputs, updates: DataFrame) -> DataFrame:
    """Build the history of a raw manifest and its update log, using the manifest's fill values."""
    fill_values = fit_manifest_fill_values(inputs)
    return build_version_history(
        merge_and_clean(inputs, fill_values).select(*COLUMNS),
        clean_values(updates, fill_values),
    )


def snapshot_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version valid at `as_of` for each passenger who existed at that time.

    `history` is the output of `build_version_history`.
    """
    timestamp = lit(as_of.isoformat()).cast("timestamp_ntz")
    has_started = col("valid_from").isNull() | (col("valid_from") <= timestamp)
    not_expired = col("superseded_by").isNull() | (col("valid_to") > timestamp)
    return history.filter(has_started & not_expired)


def build_timeline(history: DataFrame) -> DataFrame:
    """Compute each group's end-of-day metrics for every day on which an update affected it.

    `history` is the output of `build_version_history`. Each version emits a +1 event when it takes
    effect and a -1 event when it is superseded, so the metrics come from integer running totals
    without exploding passengers into one row per day.
    """

    def build_event(timestamp_column: str, sign: int) -> Column:
        return struct(
            col(timestamp_column).cast("date").alias("change_date"),
            lit(sign).alias("sign"),
        )

    end_event = when(col("superseded_by").isNotNull(), build_event("valid_to", -1))
    events = inline(array_compact(array(build_event("valid_from", 1), end_event)))
    sign = col("sign")
    survived = col("survived").cast("bigint")
    deltas = {
        "passengers": sign,
        "outcomes": sign * survived.isNotNull().cast("int"),
        "survivors": sign * coalesce(survived, lit(0)),
    }
    daily_deltas = (
        history.select(*TIMELINE_GROUP, "survived", events)
        .groupBy(*TIMELINE_GROUP, "change_date")
        .agg(*[F.sum(delta).alias(name) for name, delta in deltas.items()])
    )
    survivors = col("running_survivors")
    outcomes = col("running_outcomes")
    return with_running_totals(
        daily_deltas, ["change_date"], list(deltas), TIMELINE_GROUP
    ).select(
        *TIMELINE_GROUP,
        "change_date",
        col("passengers").alias("passenger_change"),
        col("running_passengers").alias("total_passengers"),
        when(outcomes > 0, survivors).alias("survived_count"),
        percent(survivors, outcomes).alias("survival_rate_percent"),
    )


def passenger_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each cleaned passenger with its validity interval.

    Upserts overwrite rows, so this history is needed to audit or reproduce an earlier report.
    `valid_from` is null for manifest rows and for updates without a timestamp, which sort as
    oldest. Current versions have a null `superseded_by`. The `purser.jobs.maintenance.rewind` job
    writes a snapshot as of a given time.
    """
    return build_manifest_history(
        load_inputs(spark, data_dir), load_updates(spark, data_dir)
    )


def survival_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics by sex and class after each day's corrections.

    A null `change_date` marks the baseline: the manifest plus any updates without a timestamp.
    """
    cleaned = load_cleaned_passengers(spark, data_dir, through="sex")
    updates = clean_values(load_updates(spark, data_dir))
    return build_timeline(
        build_version_history(cleaned.select(ID, *TIMELINE_GROUP, "survived"), updates)
    )
