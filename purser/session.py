"""SparkSession setup for CLI jobs, and accessors for the settings used to size query plans.

The library also works with an externally created session.
"""

import re
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression makes plans much slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job generates more classes than the default codegen cache holds, and the JVM has to
    # JIT-compile every regenerated class again.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return builder.getOrCreate()


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    return _parse_byte_size(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the advisory shuffle partition size in bytes."""
    return _parse_byte_size(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _parse_byte_size(value: str) -> int:
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value.strip().lower()).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)
