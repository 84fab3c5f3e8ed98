"""Distribution drift between labelled and unlabelled passengers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, try_divide, when

from purser.functions.statistics import clamp
from purser.operators.frequencies import aggregate_marginals
from purser.operators.ranking import with_running_totals
from purser.operators.reshape import fill_missing_keys
from purser.plans.manifest.cleaning import SOURCES, typed_passengers

CATEGORICAL_COLUMNS = ("pclass", "sex", "embarked")
NUMERIC_COLUMNS = ("age", "sibsp", "parch", "fare")


def labelled_unlabelled_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distribution distance (0 to 1) between the two sources for seven columns.

    Uses total variation distance for categorical columns and the Kolmogorov-Smirnov statistic for
    numeric columns.
    """
    columns = CATEGORICAL_COLUMNS + NUMERIC_COLUMNS
    count_exprs = [
        count_if(col("source") == source).alias(source) for source in SOURCES
    ]
    counts = (
        aggregate_marginals(typed_passengers(spark, data_dir), columns, count_exprs)
        .filter(col("group_value").isNotNull())
        .select("column_name", coalesce(*NUMERIC_COLUMNS).alias("number"), *SOURCES)
    )

    def abs_share_diff(prefix: str) -> Column:
        labelled_share, unlabelled_share = (
            try_divide(f"{prefix}{name}", f"total_{name}") for name in SOURCES
        )
        return F.abs(labelled_share - unlabelled_share)

    tv_distance = clamp(F.sum(abs_share_diff("")) / 2, 0.0, 1.0)
    ks_statistic = F.max(abs_share_diff("running_"))
    distance = when(
        col("column_name").isin(*CATEGORICAL_COLUMNS), tv_distance
    ).otherwise(ks_statistic)
    sample_sizes = {f"{source}_values": F.sum(source) for source in SOURCES}
    drift = (
        with_running_totals(counts, ["number"], SOURCES, ["column_name"])
        .groupBy("column_name")
        .agg(
            *[size.alias(name) for name, size in sample_sizes.items()],
            distance.alias("distance"),
        )
    )
    return fill_missing_keys(
        drift, ["column_name"], [(name,) for name in columns], zeros=list(sample_sizes)
    )
