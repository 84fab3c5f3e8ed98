"""Additional analyses that reuse the processed passenger table without re-merging or cleaning."""

from pyspark.sql import SparkSession

from purser.jobs import paths
from purser.jobs.stages import Report
from purser.models.segments import segments
from purser.plans.companions.tickets import companions, families
from purser.plans.fares.distribution import top_fares
from purser.plans.survival import breakdowns
from purser.plans.survival.associations import associations, correlations
from purser.schema import PROCESSED_SCHEMA
from purser.sources.csv_files import write_named_tables
from purser.sources.folders import join_path, require_no_overlap
from purser.sources.tables import read_typed

# Analyses of processed passengers, keyed by the name of the equivalent catalog query.
ANALYSES = {
    "survival_cube": breakdowns.by_every_combination,
    "survival_by_derived_features": breakdowns.by_unreported_features,
    "survival_by_fare_decile": breakdowns.by_fare_decile,
    "name_word_survival": breakdowns.by_name_word,
    "survival_associations": associations,
    "feature_correlations": correlations,
    "top_fares_by_port": top_fares,
    "ticket_companions": companions,
    "family_outcomes": families,
    "passenger_segments": segments,
}


def analyse(
    spark: SparkSession,
    processed: str = paths.PROCESSED,
    output: str = paths.ANALYSES,
    *,
    only: str | None = None,
) -> Report:
    """Write all ten additional analyses of the processed passengers, or only the selected one."""
    if only is not None and only not in ANALYSES:
        raise ValueError(f"no analysis {only!r}: choose from {', '.join(ANALYSES)}")
    names = [only] if only else list(ANALYSES)
    for name in names:
        require_no_overlap(spark, join_path(output, name), processed)
    passengers = read_typed(spark, processed, PROCESSED_SCHEMA)
    return {
        "table_rows": write_named_tables(
            {name: ANALYSES[name](passengers) for name in names}, output
        )
    }
