"""Jobs that apply corrections and predict labels after the initial manifest load."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from purser.jobs import paths
from purser.jobs.stages import Report, read_inputs
from purser.models.prediction import (
    fit_survival_model,
    prepare_for_scoring,
    with_predictions,
    write_label_file,
)
from purser.plans.manifest.cleaning import fit_manifest_fill_values, merge_and_clean
from purser.plans.manifest.features import mark_observed, with_features
from purser.plans.updates.corrections import PassengerStore, conform_updates
from purser.plans.updates.history import build_manifest_history, snapshot_as_of
from purser.plans.updates.refresh import refresh_report
from purser.schema import COLUMNS
from purser.sources.folders import (
    join_path,
    read_metadata,
    require_no_overlap,
    write_metadata,
)
from purser.sources.tables import read_table, write_table


def create_store(
    spark: SparkSession,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    store: str = paths.STORE,
) -> Report:
    """Create a store of cleaned passenger records for later upserts."""
    passenger_store = PassengerStore(spark, store)
    passenger_store.create(read_inputs(spark, labelled, unlabelled, labels))
    return {"stored_rows": passenger_store.read().count()}


def upsert(
    spark: SparkSession, updates: str = paths.UPDATES, store: str = paths.STORE
) -> Report:
    """Upsert corrections and new passengers from a change log into the store."""
    return PassengerStore(spark, store).merge(
        conform_updates(read_table(spark, updates))
    )


def refresh(
    spark: SparkSession, store: str = paths.STORE, stats: str = paths.STATS
) -> Report:
    """Refresh the saved report tables from the passenger store."""
    groups = refresh_report(PassengerStore(spark, store).read(), stats)
    count_changed = col("total_passengers") != col("previous_passengers")
    counts = count("*").alias("groups"), count_if(count_changed).alias("resized_groups")
    return groups.agg(*counts).first().asDict()


def rewind(
    spark: SparkSession,
    moment: str,
    updates: str = paths.UPDATES,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    output: str = paths.RESTORED,
) -> Report:
    """Write a snapshot of the cleaned passengers as of a timestamp, such as 2025-03-15T12:00.

    Run the `process` and `stats` jobs on the snapshot to get a point-in-time report.
    """
    as_of = datetime.fromisoformat(moment)
    require_no_overlap(spark, output, updates, labelled, unlabelled, labels)
    inputs = read_inputs(spark, labelled, unlabelled, labels)
    history = build_manifest_history(
        inputs, conform_updates(read_table(spark, updates))
    )
    return {
        "cleaned_rows": write_table(
            snapshot_as_of(history, as_of).select(*COLUMNS), output
        )
    }


def predict(
    spark: SparkSession,
    labelled: str = paths.LABELLED,
    unlabelled: str = paths.UNLABELLED,
    labels: str = paths.LABELS,
    model: str = paths.MODEL,
    output: str = paths.PREDICTED_LABELS,
    *,
    refit: bool = False,
) -> Report:
    """Predict survival for unlabelled passengers and write the labels for the merge job.

    Reuses any saved model and its training-time fill values unless `refit` is set.
    """
    require_no_overlap(spark, output, labelled, unlabelled, labels)
    inputs = read_inputs(spark, labelled, unlabelled, labels)
    weights_path = join_path(model, "weights")
    fill_values_path = join_path(model, "fill_values.json")
    fill_values = None if refit else read_metadata(spark, fill_values_path)
    reused = bool(fill_values)
    fill_values = fill_values or fit_manifest_fill_values(inputs)
    passengers = prepare_for_scoring(
        mark_observed(with_features(merge_and_clean(inputs, fill_values)))
    )

    if reused:
        fitted_model = LogisticRegressionModel.load(weights_path)
    else:
        # The fill values are written last, so they also serve as the model's completion marker.
        write_metadata(spark, fill_values_path, {})
        fitted_model = fit_survival_model(
            passengers.filter("is_observed"), weights_path
        )
        if fitted_model is None:
            raise ValueError("there are no observed outcomes to learn from")
        write_metadata(spark, fill_values_path, fill_values)

    predictions = with_predictions(passengers.filter("is_unlabelled"), fitted_model)
    return {"model_reused": reused, "label_rows": write_label_file(predictions, output)}
