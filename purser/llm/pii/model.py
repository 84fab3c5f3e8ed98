"""Gradient-boosted tree classifier for PII candidates, with a decision threshold per kind.

The trees are trained with MLlib and compiled to a column expression, so scoring needs no join.
"""

from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    avg,
    coalesce,
    col,
    desc,
    exists,
    exp,
    explode_outer,
    greatest,
    lead,
    lit,
    pmod,
    when,
    xxhash64,
)

from purser.llm.columns import bind_once, sanitize_text
from purser.llm.pii.candidates import candidates, extract_features
from purser.operators.reshape import nested_literal
from purser.sources.scratch import checkpoint, checkpoint_observed

# Minimum threshold for any kind, and the default for kinds missing from the calibration set.
BASE_THRESHOLD = 0.5

_CALIBRATION_FOLDS = 4
_NODES_SCHEMA = (
    "array<struct<feature: int, limit: double, low: int, high: int, value: double>>"
)


class TreeNode(NamedTuple):
    """A node that routes to `low` if the feature is <= `limit`, else `high`. Leaves self-loop."""

    feature: int
    limit: float
    low: int
    high: int
    value: float


@dataclass(frozen=True)
class SpanModel:
    """A flattened tree ensemble with each tree's root index and a score threshold per kind."""

    nodes: tuple[TreeNode, ...]
    roots: tuple[int, ...]
    depth: int
    thresholds: dict[str, float]

    def score(self, features: Column) -> Column:
        """Return the probability that a candidate with these features is PII."""
        nodes = nested_literal([node._asdict() for node in self.nodes], _NODES_SCHEMA)

        def compute_margin(values: Column) -> Column:
            def descend(node: Column, _: Column) -> Column:
                is_low = values[node["feature"]] <= node["limit"]
                return nodes[when(is_low, node["low"]).otherwise(node["high"])]

            def add_tree_score(acc: Column, root: Column) -> Column:
                return (
                    acc
                    + aggregate(array_repeat(root, self.depth), root, descend)["value"]
                )

            roots = nested_literal(
                [self.nodes[root]._asdict() for root in self.roots], _NODES_SCHEMA
            )
            return aggregate(roots, lit(0.0), add_tree_score)

        return 1 / (1 + exp(-2 * bind_once(features, compute_margin)))

    def threshold(self, kind: Column) -> Column:
        """Return the score above which a candidate of the given kind is redacted."""
        return coalesce(
            nested_literal(self.thresholds, "map<string, double>")[kind],
            lit(BASE_THRESHOLD),
        )


def fit_span_model(
    labelled_df: DataFrame,
    *,
    max_examples: int = 100_000,
    min_precision: float = 0.95,
    trees: int = 12,
    depth: int = 6,
) -> SpanModel:
    """Train a model on rows of `text` and `spans`, the `start` and `end` of all PII in the text.

    Up to `max_examples` candidates are sampled by hash; a candidate is positive if a span contains
    it. A quarter of the texts are held out to calibrate each kind to the lowest threshold that
    reaches `min_precision`. Null spans mean no PII. Both positive and negative candidates are
    required.
    """
    examples_df, metrics = checkpoint_observed(
        _sample_examples(labelled_df, max_examples),
        personal=avg(when(~col("held"), col("label"))),
    )
    if metrics["personal"] in (None, 0, 1):
        raise ValueError(
            "the labelled texts must hold both personal and harmless candidates"
        )
    train_df = examples_df.filter(~col("held")).withColumn(
        "features", array_to_vector("features")
    )
    gbt_model = GBTClassifier(
        maxIter=trees, maxDepth=depth, stepSize=0.5, minInstancesPerNode=3, seed=0
    ).fit(train_df)

    nodes: list[TreeNode] = []
    roots = tuple(
        _add_nodes(nodes, tree._java_obj.rootNode(), weight)
        for tree, weight in zip(gbt_model.trees, gbt_model.treeWeights)
    )
    uncalibrated = SpanModel(tuple(nodes), roots, depth, {})
    holdout_df = examples_df.filter("held").withColumn(
        "score", uncalibrated.score(col("features"))
    )
    return SpanModel(
        tuple(nodes), roots, depth, _calibrate_thresholds(holdout_df, min_precision)
    )


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    candidate = col("candidate")
    is_pii = exists(
        "spans",
        lambda span: (span["start"] <= candidate["start"])
        & (candidate["end"] <= span["end"]),
    )
    candidates_df = labelled_df.select(
        "spans",
        xxhash64("text").alias("digest"),
        explode_outer(bind_once(sanitize_text(), candidates)).alias("candidate"),
    )
    sample_df = (
        candidates_df.filter(~candidate["by_rule"])
        .select(
            "candidate", "digest", is_pii.eqNullSafe(True).cast("double").alias("label")
        )
        .orderBy(xxhash64("digest", "candidate"))
        .limit(max_examples)
    )
    return checkpoint(sample_df).select(
        "candidate.kind",
        "label",
        (pmod("digest", lit(_CALIBRATION_FOLDS)) == 0).alias("held"),
        extract_features(candidate).alias("features"),
    )


def _add_nodes(nodes: list[TreeNode], node: JavaObject, weight: float) -> int:
    """Append an MLlib subtree to `nodes` in post-order and return the index of its root."""
    if node.numDescendants() == 0:
        nodes.append(
            TreeNode(0, 0.0, len(nodes), len(nodes), weight * node.prediction())
        )
    else:
        left_index = _add_nodes(nodes, node.leftChild(), weight)
        right_index = _add_nodes(nodes, node.rightChild(), weight)
        split = node.split()
        nodes.append(
            TreeNode(
                split.featureIndex(), split.threshold(), left_index, right_index, 0.0
            )
        )
    return len(nodes) - 1


def _calibrate_thresholds(
    holdout_df: DataFrame, min_precision: float
) -> dict[str, float]:
    """Return each kind's lowest threshold that meets `min_precision` on the bounded holdout set."""
    by_score_df = holdout_df.groupBy(
        "kind", greatest("score", lit(BASE_THRESHOLD)).alias("score")
    ).agg(F.sum(col("label") - min_precision).alias("surplus"))
    score_window = Window.partitionBy("kind").orderBy(desc("score"))
    running_surplus = F.sum("surplus").over(score_window)
    next_score = lead("score", default=BASE_THRESHOLD).over(score_window)
    cutoffs_df = by_score_df.select(
        "kind", "score", when(running_surplus >= 0, next_score).alias("cut")
    )
    return dict(
        cutoffs_df.groupBy("kind").agg(coalesce(F.min("cut"), F.max("score"))).collect()
    )
