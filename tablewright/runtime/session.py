"""SparkSession setup for the CLI and tests.

The rest of the library works with any session it is given and never overrides its settings.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.app.name": "tablewright",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column makes wide expressions slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs add no artifacts, and a per-session class loader slows down code generation.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Defaults, applied unless the caller or spark-submit has set them.
_TUNING_CONFIG = {
    # Allow a shuffled hash join on the dimension table, which avoids sorting the order lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "128MB",
    # One sketch per INFO key, or per country and quarter, fits in memory without a sort fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.config(map={**_STARTUP_CONFIG, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _TUNING_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
