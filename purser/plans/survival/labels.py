"""Quality checks for the supplied labels, and a survival estimate from observed outcomes only."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when

from purser.operators.raking import rake
from purser.operators.reshape import union_allow_missing
from purser.plans.manifest.cleaning import clean_values, load_cleaned_passengers
from purser.plans.manifest.features import load_observed_passengers
from purser.plans.manifest.merging import load_input, parse_outcome
from purser.plans.manifest.report import SURVIVAL_KPIS
from purser.schema import ID

WEIGHTING_COLUMNS = ("sex", "pclass", "age_group", "embarked")
RAKING_ITERATIONS = 20


def survival_by_label_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics by sex and label source (observed, backfilled or mixed)."""
    label_source = (
        when(col(ID).isNull() | (col("is_labelled") & col("is_unlabelled")), "mixed")
        .when(col("is_labelled"), "observed")
        .otherwise("backfilled")
    )
    total, *outcome_aggs = SURVIVAL_KPIS.aggregates()
    return (
        load_cleaned_passengers(spark, data_dir, through="sex")
        .groupBy(label_source.alias("label_source"), "sex")
        .agg(
            total,
            count_if(col("survived").isNull()).alias("without_outcome"),
            *outcome_aggs,
        )
    )


def sex_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the "survived if and only if female" baseline on observed outcomes, per class."""
    predicted = col("sex").eqNullSafe("female")
    survived = col("survived") == 1
    true_positives = count_if(predicted & survived)
    return (
        clean_values(load_input(spark, data_dir, "labelled"))
        .filter(col("survived").isin(0, 1))
        .groupBy("pclass")
        .agg(
            true_positives.alias("true_positives"),
            count_if(predicted & ~survived).alias("false_positives"),
            count_if(~predicted & ~survived).alias("true_negatives"),
            count_if(~predicted & survived).alias("false_negatives"),
            (count_if(predicted == survived) / count("*")).alias("accuracy"),
            try_divide(true_positives, count_if(predicted)).alias("precision"),
            try_divide(true_positives, count_if(survived)).alias("recall"),
        )
    )


def supplied_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate observed and supplied outcomes for passengers who have both.

    This overlap is the only direct check of the supplied labels. A passenger is included only if
    their valid outcomes are consistent within each source.
    """
    inputs = {"observed": "labelled", "supplied": "labels"}
    outcomes = [
        load_input(spark, data_dir, kind).select(ID, parse_outcome().alias(name))
        for name, kind in inputs.items()
    ]
    consistent_outcomes = [
        when(F.min(name) == F.max(name), F.min(name)).alias(name) for name in inputs
    ]
    passengers = (
        union_allow_missing(*outcomes).groupBy(ID).agg(*consistent_outcomes).dropna()
    )
    counts = passengers.groupBy(*inputs).agg(count("*").alias("passengers"))
    outcome_total = F.sum("passengers").over(Window.partitionBy("observed"))
    return counts.withColumn("share_of_observed", col("passengers") / outcome_total)


def survival_reweighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survivor counts by raking observed passengers to the full manifest's marginals."""
    is_observed = col("is_observed")
    counts = (
        load_observed_passengers(spark, data_dir)
        .groupBy(*WEIGHTING_COLUMNS)
        .agg(
            count("*").alias("passengers"),
            count_if(is_observed).alias("observed"),
            count_if(is_observed & (col("survived") == 1)).alias("survivors"),
        )
    )
    return rake(
        counts, WEIGHTING_COLUMNS, "observed", "passengers", RAKING_ITERATIONS
    ).select(
        *WEIGHTING_COLUMNS,
        "observed",
        "weight",
        (col("weight") * col("survivors")).alias("estimated_survivors"),
    )
