"""Persistence for fitted models, so that every part of a corpus is scored with the same models.

Each model is saved to a new folder on any Spark-supported file system, as Parquet tables plus a
JSON metadata file with the remaining parameters. The metadata is written last, so a partially
written model can't be loaded.
"""

from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from purser.llm.arrays import matrix_to_lists, lists_to_matrix
from purser.llm.language import LanguageModel
from purser.llm.licenses.model import LicenseModel
from purser.llm.pii.model import TreeNode, SpanModel
from purser.sources import folders

_METADATA_FILE = "model.json"


def save_language_model(spark: SparkSession, model: LanguageModel, folder: str) -> None:
    """Save a language model, with one row per subword bucket."""
    parameters = vars(model) | {"output": model.output.tolist()}
    buckets = {
        "bucket": np.arange(len(model.embeddings)),
        "embedding": matrix_to_lists(parameters.pop("embeddings")),
        "is_known": parameters.pop("is_known"),
    }
    _save_model(
        spark,
        folder,
        "language",
        parameters,
        buckets=spark.createDataFrame(pa.table(buckets)),
    )


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load a saved language model."""
    parameters = _load_parameters(spark, folder, "language")
    buckets = (
        spark.read.parquet(folders.join_path(folder, "buckets"))
        .toArrow()
        .sort_by("bucket")
    )
    return LanguageModel(
        languages=tuple(parameters.pop("languages")),
        embeddings=lists_to_matrix(buckets["embedding"]),
        output=np.array(parameters.pop("output"), np.float32),
        is_known=buckets["is_known"].to_numpy(),
        **parameters,
    )


def save_license_model(spark: SparkSession, model: LicenseModel, folder: str) -> None:
    """Save a licence classifier and its templates."""
    parameters = dict(vars(model))
    tables = {name: parameters.pop(name) for name in ("weights", "templates")}
    _save_model(spark, folder, "license", parameters, **tables)


def load_license_model(spark: SparkSession, folder: str) -> LicenseModel:
    """Load a saved licence classifier."""
    return LicenseModel(
        **_load_parameters(spark, folder, "license"),
        weights=spark.read.parquet(folders.join_path(folder, "weights")),
        templates=spark.read.parquet(folders.join_path(folder, "templates")),
    )


def save_span_model(spark: SparkSession, model: SpanModel, folder: str) -> None:
    """Save the trees and thresholds of a PII span classifier."""
    _save_model(spark, folder, "span", asdict(model))


def load_span_model(spark: SparkSession, folder: str) -> SpanModel:
    """Load a saved PII span classifier."""
    parameters = _load_parameters(spark, folder, "span")
    nodes = map(TreeNode._make, parameters.pop("nodes"))
    roots = parameters.pop("roots")
    return SpanModel(tuple(nodes), tuple(roots), **parameters)


def _save_model(
    spark: SparkSession, folder: str, kind: str, parameters: dict, **tables: DataFrame
) -> None:
    if folders.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already, and a model is never replaced")
    for name, table in tables.items():
        table.write.parquet(folders.join_path(folder, name))
    folders.write_metadata(
        spark, folders.join_path(folder, _METADATA_FILE), {"kind": kind, **parameters}
    )


def _load_parameters(spark: SparkSession, folder: str, kind: str) -> dict:
    metadata = (
        folders.read_metadata(spark, folders.join_path(folder, _METADATA_FILE)) or {}
    )
    if metadata.pop("kind", None) != kind:
        raise ValueError(f"{folder} holds no finished {kind} model")
    return metadata
