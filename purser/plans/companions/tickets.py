"""Passengers who share a ticket."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    substring_index,
    trim,
    try_divide,
    upper,
    when,
)

from purser.functions.features import flag
from purser.operators.joins import lookup
from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import with_features
from purser.schema import ID
from purser.sources.scratch import checkpoint


def ticket_key() -> Column:
    """Return the trimmed, upper-cased ticket, or null if it has no digit (such as N/A)."""
    return when(col("ticket").rlike("[0-9]"), upper(trim("ticket")))


def companions(cleaned: DataFrame) -> DataFrame:
    """Return one row per passenger, with statistics for the other passengers on the same ticket.

    Subtracts each passenger's own values from the ticket totals to avoid a pairwise self-join.
    """
    passengers = checkpoint(
        cleaned.select(
            ID,
            "fare",
            ticket_key().alias("ticket_key"),
            flag(col("survived").isin(0, 1)).alias("known"),
            flag(col("survived") == 1).alias("survivor"),
        )
    )
    shared_tickets = (
        passengers.dropna(subset="ticket_key")
        .groupBy("ticket_key")
        .agg(
            count("*").alias("holders"),
            F.sum("known").alias("all_known"),
            F.sum("survivor").alias("all_survivors"),
        )
        .filter("holders > 1")
    )
    ticket_size = coalesce("holders", lit(1))
    known_companions = coalesce(col("all_known") - col("known"), lit(0))
    surviving_companions = col("all_survivors") - col("survivor")
    return lookup(passengers, shared_tickets, ["ticket_key"]).select(
        ID,
        "ticket_key",
        ticket_size.alias("ticket_size"),
        (col("fare") / ticket_size).alias("fare_per_head"),
        known_companions.alias("known_companions"),
        try_divide(surviving_companions, known_companions).alias(
            "companion_survival_rate"
        ),
    )


def families(processed: DataFrame) -> DataFrame:
    """Return one row per surname and ticket shared by at least two passengers."""
    name = col("name")
    surname = when(name.contains(","), lower(trim(substring_index(name, ",", 1))))
    any_survived = col("survivors") > 0
    any_died = col("deaths") > 0
    outcome = (
        when(any_survived & any_died, "mixed")
        .when(any_survived, "all_survived")
        .when(any_died, "all_died")
        .otherwise("unknown")
    )
    return (
        processed.withColumns({"surname": surname, "ticket_key": ticket_key()})
        .filter((col("surname") != "") & col("ticket_key").isNotNull())
        .groupBy("surname", "ticket_key")
        .agg(
            count("*").alias("members"),
            F.max("family_size").alias("declared_size"),
            count_if(col("survived") == 1).alias("survivors"),
            count_if(col("survived") == 0).alias("deaths"),
        )
        .filter("members > 1")
        .withColumn("outcome", outcome)
    )


def ticket_companions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's ticket group size, fare per person and companion survival rate."""
    return companions(load_cleaned_passengers(spark, data_dir, through="fare"))


def family_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared size and survival outcome of each family, keyed by surname and ticket."""
    cleaned = load_cleaned_passengers(spark, data_dir, through="ticket")
    return families(with_features(cleaned, ["family_size"]))
