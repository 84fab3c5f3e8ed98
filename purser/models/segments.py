"""Passenger segmentation by clustering on age, fare and family size instead of fixed bands."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, stddev_pop

from purser.functions.features import log_scale
from purser.functions.statistics import safe_moment
from purser.operators.kmeans import kmeans
from purser.plans.manifest.cleaning import load_cleaned_passengers
from purser.plans.manifest.features import with_features
from purser.schema import ID
from purser.sources.scratch import checkpoint_observed

NUM_SEGMENTS = 5


def segments(processed: DataFrame) -> DataFrame:
    """Cluster passengers with k-means on standardised age, log fare and family size."""
    features = {
        "age_z": col("age"),
        "fare_z": log_scale(col("fare")),
        "family_z": coalesce("family_size", lit(1)).cast("double"),
    }
    features_df, stats = checkpoint_observed(
        processed.withColumns(features).select(ID, *features),
        **{f"mean_{name}": safe_moment(avg, col(name)) for name in features},
        **{f"sd_{name}": safe_moment(stddev_pop, col(name)) for name in features},
        **{f"varies_{name}": F.min(name) < F.max(name) for name in features},
    )

    def standardise(name: str) -> Column:
        stddev = stats[f"varies_{name}"] and stats[f"sd_{name}"]
        return (col(name) - stats[f"mean_{name}"]) / stddev if stddev else lit(0.0)

    scaled_df = features_df.withColumns({name: standardise(name) for name in features})
    return scaled_df.withColumn(
        "segment", kmeans(scaled_df, list(features), NUM_SEGMENTS)
    )


def passenger_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's standardised age, log fare, family size and one of five segments."""
    cleaned_df = load_cleaned_passengers(spark, data_dir, through="fare")
    return segments(with_features(cleaned_df, ["family_size"]))
