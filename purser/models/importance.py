"""Random forest feature importance for survival prediction."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lead,
    lit,
    pmod,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from purser.models.prediction import is_held_out
from purser.operators.categories import with_target_encoding
from purser.operators.reshape import literal_table
from purser.plans.manifest.features import load_observed_passengers
from purser.schema import FEATURE_TYPES, ID
from purser.sources.scratch import checkpoint, checkpoint_observed

NUMERIC_FEATURES = (
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
    "family_size",
    "is_alone",
)
CATEGORICAL_FEATURES = ("sex", "embarked", "title", "age_group", "fare_group", "deck")
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES

TREES, DEPTH = 20, 7
SHUFFLE_BLOCK_ROWS = 2_000

IMPORTANCE_SCHEMA = (
    "position int, feature string, is_derived boolean, importance double, "
    "permutation_loss double, permutation_loss_error double, held_out_loss double"
)


def survival_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank raw and derived features by their share of the random forest's impurity decrease.

    That share is measured on the training set. As an out-of-sample check, `permutation_loss` is the
    increase in squared error on a 20% holdout (`held_out_loss`) when the feature is permuted,
    reported with its standard error. Metrics are null when there are no rows to compute them from.
    """
    held_out = is_held_out()
    observed_df, split_sizes = checkpoint_observed(
        load_observed_passengers(spark, data_dir)
        .filter("is_observed")
        .select(ID, "survived", *FEATURES),
        training=count_if(~held_out),
        held_out=count_if(held_out),
    )
    importances, losses = dict.fromkeys(FEATURES), {}
    if split_sizes["training"]:
        encoded_df = checkpoint(_encode(observed_df, observed_df.filter(~held_out)))
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        forest = RandomForestClassifier(
            labelCol="survived",
            numTrees=TREES,
            maxDepth=DEPTH,
            minInstancesPerNode=5,
            seed=0,
        )
        # Copying drops the training summary, which holds the session and can't be sent to tasks.
        model = (
            Pipeline(stages=[assembler, forest])
            .fit(encoded_df.filter(~held_out))
            .copy()
        )
        importances = dict(
            zip(FEATURES, model.stages[-1].featureImportances.toArray().tolist())
        )
        losses = _compute_permutation_losses(
            model, encoded_df.filter(held_out), split_sizes["held_out"]
        )

    ranked_features = sorted(
        FEATURES, key=lambda name: (-(importances[name] or 0), name)
    )
    rows = [
        (
            position,
            name,
            name in FEATURE_TYPES,
            importances[name],
            *losses.get(name, [None] * 3),
        )
        for position, name in enumerate(ranked_features, start=1)
    ]
    return literal_table(spark, rows, StructType.fromDDL(IMPORTANCE_SCHEMA))


def _encode(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Make all features numeric, target-encoding categories with their training survival rate."""
    for name in CATEGORICAL_FEATURES:
        df = with_target_encoding(
            df, training_df, [name], {f"{name}_rate": col("survived")}
        )
    rate_cols = [col(f"{name}_rate").alias(name) for name in CATEGORICAL_FEATURES]
    numeric_cols = [
        coalesce(col(name).cast("double"), lit(-1.0)).alias(name)
        for name in NUMERIC_FEATURES
    ]
    label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    label = col("survived").cast("double").alias("survived", metadata=label_metadata)
    return df.select(ID, label, *numeric_cols, *rate_cols)


def _compute_permutation_losses(
    model: PipelineModel, held_out_df: DataFrame, num_rows: int
) -> dict[str, tuple]:
    """Return the mean loss increase, its standard error and the baseline loss for each feature.

    Rows are hashed into blocks of bounded size, and each takes the next row's feature value.
    """

    def with_loss(df: DataFrame, output_col: str) -> DataFrame:
        error = vector_to_array("probability")[1] - col("survived")
        return model.transform(df).select(
            *df.columns, F.pow(error, 2).alias(output_col)
        )

    id_hash = xxhash64(ID, lit("shuffle"))
    window = Window.partitionBy(
        pmod(id_hash, lit(num_rows // SHUFFLE_BLOCK_ROWS + 1))
    ).orderBy(id_hash)
    features = struct(*FEATURES)
    paired_df = with_loss(held_out_df, "loss").withColumn(
        "lender", coalesce(lead(features).over(window), first(features).over(window))
    )
    permuted_cols = {
        name: when(col("feature") == name, col("lender")[name]).otherwise(col(name))
        for name in FEATURES
    }
    permuted_df = paired_df.withColumn(
        "feature", explode(lit(list(FEATURES)))
    ).withColumns(permuted_cols)
    loss_delta = col("shuffled_loss") - col("loss")
    metrics_df = (
        with_loss(permuted_df, "shuffled_loss")
        .groupBy("feature")
        .agg(avg(loss_delta), stddev_samp(loss_delta) / sqrt(count("*")), avg("loss"))
    )
    return {row.feature: row[1:] for row in metrics_df.collect()}
