"""Plausibility checks for parseable but invalid values, which pass through cleaning into the report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, try_divide, when

from purser.plans.manifest.cleaning import typed_passengers
from purser.plans.manifest.features import CHILD_AGE_LIMIT, with_features
from purser.schema import AGE_RANGE, ID

# Titles specific to one sex.
TITLES_BY_SEX = {"male": ("Mr", "Master"), "female": ("Mrs", "Miss", "Ms")}


def rule_violations() -> dict[str, Column]:
    """Return a violation predicate per rule, for typed rows with derived features.

    A predicate is null when missing values prevent the rule from being evaluated.
    """
    sex, title = col("sex"), col("title")
    implied_sex = coalesce(
        *[when(title.isin(*titles), s) for s, titles in TITLES_BY_SEX.items()]
    )
    return {
        "outcome_not_0_or_1": ~col("survived").isin(0, 1),
        "class_not_1_to_3": ~col("pclass").between(1, 3),
        "sex_unknown": ~sex.isin(*TITLES_BY_SEX),
        "age_out_of_range": ~col("age").between(*AGE_RANGE),
        "relatives_negative": (col("sibsp") < 0) | (col("parch") < 0),
        "fare_negative": col("fare") < 0,
        "port_not_a_letter": ~col("embarked").rlike(r"\A[A-Z]\z"),
        "name_without_title": title == "",
        "title_against_sex": when(sex.isin(*TITLES_BY_SEX), sex != implied_sex),
        "child_alone": (col("age") < CHILD_AGE_LIMIT) & (col("family_size") == 1),
    }


def implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each of the ten plausibility rules in each passenger table.

    Values such as an outcome of 2 or an age of 199 parse successfully, so they are included in
    sums and averages. `first_passenger_id` identifies an example row to investigate.
    """
    rules = rule_violations()
    passengers = with_features(
        typed_passengers(spark, data_dir), ["title", "family_size"]
    )
    checked_count = count("is_broken")
    violation_count = count_if("is_broken")
    return (
        passengers.withColumns(rules)
        .unpivot(["source", ID], list(rules), "rule", "is_broken")
        .groupBy("source", "rule")
        .agg(
            checked_count.alias("checked_rows"),
            violation_count.alias("violations"),
            try_divide(violation_count, checked_count).alias("share"),
            F.min(when(col("is_broken"), col(ID))).alias("first_passenger_id"),
        )
    )
