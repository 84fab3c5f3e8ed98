"""Normalization of passenger titles into standard groups.

The report groups by exact title, so `Mr`, `MR` and `Jr, Mr` produce three separate rows, and most
other titles have too few passengers for a meaningful survival rate.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    substring_index,
    translate,
    when,
)

from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import with_features
from purser.plans.manifest.report import SURVIVAL_KPIS_WITH_MEANS

# Lowercase title variants for each group.
TITLE_GROUPS = {
    "Mr": ("mr", "señor", "herr"),
    "Mrs": ("mrs", "mme", "señora", "frau"),
    "Miss": ("miss", "ms", "mlle", "señorita"),
    "Master": ("master",),
    "Profession": ("dr", "prof", "rev"),
    "Officer": ("capt", "col", "lt", "major"),
    "Nobility": (
        "sir",
        "dame",
        "lord",
        "lady",
        "baron",
        "baroness",
        "count",
        "countess",
    ),
}


def title_group(title: Column) -> Column:
    """Map a title to its group by its last word, ignoring case.

    Unrecognized titles map to `Other`, and null or empty titles to `Untitled`.
    """
    last_word = lower(substring_index(translate(title, ",", " "), " ", -1))
    groups = [
        when(last_word.isin(*variants), group)
        for group, variants in TITLE_GROUPS.items()
    ]
    return coalesce(*groups, when(title != "", "Other"), lit("Untitled"))


def summarize_by_title_group(passengers: DataFrame) -> DataFrame:
    """Compute survival metrics and the distinct title count (`spellings`) per title group.

    Rows are pre-aggregated by title, so each distinct title is classified only once.
    """
    titles = passengers.groupBy("title").agg(*SURVIVAL_KPIS_WITH_MEANS.tallies())
    return titles.groupBy(title_group(col("title")).alias("title_group")).agg(
        count("title").alias("spellings"), *SURVIVAL_KPIS_WITH_MEANS.from_tallies()
    )


def survival_by_title_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival metrics by title, normalizing variants and grouping rare titles."""
    cleaned = load_cleaned_passengers(spark, data_dir, through="fare")
    return summarize_by_title_group(with_features(cleaned, ["title"]))
