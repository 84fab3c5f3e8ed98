"""Record linkage: match rows with a null ID to known passengers.

Cleaning deduplicates all such rows into one, and merging updates excludes them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    lower,
    struct,
    trim,
    when,
    zeroifnull,
)

from purser.functions.cells import null_if_missing
from purser.operators.joins import lookup
from purser.operators.reshape import union_tables
from purser.operators.similar_names import fuzzy_join
from purser.plans.manifest.cleaning import load_raw_passengers
from purser.plans.updates.corrections import load_updates
from purser.schema import ID
from purser.sources.scratch import written

_MATCH_KEYS = ("ticket_key", "name_key")


def recover_ids(df: DataFrame) -> DataFrame:
    """Fuzzy match each (`source`, `name`, `ticket`) with a null ID to the closest known passengers.

    A candidate must have the same ticket, which must contain a digit, and a name within edit
    distance 2, ignoring case and surrounding spaces. `status` is matched, ambiguous or unmatched.
    """
    ticket = _key("ticket")
    keyed = df.withColumns(
        {"ticket_key": when(ticket.rlike("[0-9]"), ticket), "name_key": _key("name")}
    )
    orphan_groups = keyed.filter(col(ID).isNull()).groupBy(
        "source", "name", "ticket", *_MATCH_KEYS
    )
    orphans = written(orphan_groups.agg(count("*").alias("row_count")), "orphans")

    orphan_tickets = orphans.select("ticket_key").distinct()
    ticket_matches = lookup(
        keyed.select(*_MATCH_KEYS, ID).dropna(), orphan_tickets, ["ticket_key"], "inner"
    )
    candidates = written(ticket_matches.distinct(), "ticket-holders")
    best_matches = (
        fuzzy_join(orphans, candidates, "name_key", ["ticket_key"])
        .join(
            candidates.withColumnRenamed("name_key", "match"), ["ticket_key", "match"]
        )
        .groupBy(*_MATCH_KEYS, "distance")
        .agg(count_distinct(ID).alias("ids"), F.min(ID).alias(ID))
        .groupBy(*_MATCH_KEYS)
        .agg(F.min(struct("distance", "ids", ID)).alias("nearest"))
    )
    match_count = zeroifnull("nearest.ids")
    status = (
        when(match_count == 0, "unmatched")
        .when(match_count == 1, "matched")
        .otherwise("ambiguous")
    )
    return lookup(orphans, best_matches, _MATCH_KEYS).select(
        "source",
        "name",
        "ticket",
        "row_count",
        status.alias("status"),
        when(match_count == 1, col("nearest")[ID]).alias(ID),
        "nearest.distance",
        match_count.alias("nearest_ids"),
    )


def recover_missing_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link passenger rows and updates with a null ID to known passengers."""
    passengers = load_raw_passengers(spark, data_dir).select(
        "source", ID, "name", "ticket"
    )
    updates = load_updates(spark, data_dir).withColumn("source", lit("updates"))
    return recover_ids(union_tables(passengers, updates))


def _key(column_name: str) -> Column:
    return lower(trim(null_if_missing(col(column_name))))
