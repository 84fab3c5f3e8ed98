"""Helpers for sending models and text to Python workers on the executors."""

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


class _PickleByValue:
    """Wrapper that serializes a value with its class definitions and unpickles as that value."""

    def __init__(self, value: Any):
        self._data = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._data,)


def limit_text_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in memory Spark does not track. Plans are
    evaluated lazily, so the limit stays set on the session.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value of bounded size to executors that may not have this package installed."""
    return spark.sparkContext.broadcast(_PickleByValue(value))
