"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

from purser.jobs import chain
from purser.models import (
    ages,
    importance,
    logistic,
    multiple_imputation,
    prediction,
    segments,
)
from purser.plans.companions import parties, tickets
from purser.plans.deliveries import column_types, hand_off, prepared, records
from purser.plans.fares import distribution
from purser.plans.manifest import charts, cleaning, features, merging, previews, report
from purser.plans.quality import cells, drift, filling, identity, orphans, plausibility
from purser.plans.survival import associations, breakdowns, labels, odds, rules, titles
from purser.plans.updates import changes, corrections, history, refresh
from purser.plans.words import books, collocations, corpus, table_words, vocabulary
from purser.streaming import backfill, ingest, updates, words

TOPICS = {
    "Manifest chain": (
        merging.merge_passengers,
        merging.attach_labels_checked,
        cleaning.typed_passengers,
        cleaning.clean_passengers,
        features.process_passengers,
        features.sorted_passenger_export,
        report.survival_stats_tables,
        charts.chart_series,
        previews.stage_previews,
        chain.single_session_run,
        chain.manifest_files_to_stats,
    ),
    "Delivered files": (
        records.read_manifest_files,
        records.validate_manifest_files,
        column_types.infer_manifest_schema,
        hand_off.csv_round_trip,
        prepared.external_csv_report,
    ),
    "Data quality": (
        cells.column_profile,
        cells.rejected_cells,
        cells.category_value_counts,
        cells.missing_patterns,
        plausibility.implausible_values,
        identity.id_reconciliation,
        orphans.recover_missing_ids,
        identity.duplicate_conflicts,
        identity.consolidate_duplicates,
        filling.imputation_impact,
        filling.filled_share_by_group,
        filling.impute_age_by_group,
        drift.labelled_unlabelled_drift,
    ),
    "Survival": (
        breakdowns.survival_cube,
        breakdowns.survival_by_derived_features,
        breakdowns.survival_by_fare_decile,
        titles.survival_by_title_group,
        breakdowns.name_word_survival,
        associations.survival_associations,
        associations.feature_correlations,
        odds.adjusted_survival_odds,
        rules.survival_rules,
        labels.survival_by_label_source,
        labels.sex_rule_evaluation,
        labels.supplied_label_agreement,
        labels.survival_reweighting,
    ),
    "Fares and companions": (
        distribution.age_fare_quartiles,
        distribution.fill_medians_approx,
        distribution.fare_percentiles_approx,
        distribution.top_fares_by_port,
        distribution.fare_outlier_clipping,
        tickets.ticket_companions,
        tickets.family_outcomes,
        parties.travel_parties,
    ),
    "Words": (
        table_words.word_count,
        table_words.word_mean,
        table_words.word_median,
        table_words.word_standard_deviation,
        table_words.manifest_word_stats,
        corpus.text_word_report,
        corpus.top_words,
        corpus.text_word_ranks,
        corpus.frequent_words_approx,
        corpus.word_length_histogram,
        corpus.tokenizer_differences,
        collocations.word_collocations,
        books.word_stats_by_book,
        books.top_words_by_book,
        vocabulary.book_keywords,
        vocabulary.vocabulary_growth,
        books.vocabulary_size_approx,
        books.document_word_stats,
    ),
    "Corrections": (
        changes.correction_changes,
        corrections.upsert_passenger_updates,
        refresh.refresh_survival_stats,
        history.passenger_history,
        history.survival_timeline,
    ),
    "Streams": (
        ingest.stream_manifest_ingest,
        backfill.stream_label_backfill,
        updates.stream_process_updates,
        updates.stream_current_survival,
        updates.stream_daily_update_quality,
        words.stream_word_count,
        words.stream_word_length_stats,
    ),
    "Models": (
        logistic.survival_logistic_model,
        logistic.survival_cross_validation,
        prediction.predict_survival,
        prediction.prediction_calibration,
        importance.survival_feature_importance,
        ages.impute_age_learned,
        multiple_imputation.multiple_imputation_stats,
        segments.passenger_segments,
    ),
}

QUERIES = {query.__name__: query for queries in TOPICS.values() for query in queries}
