"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in the shared directory set by ``spark.checkpoint.dir``. Each application creates
its own subdirectory there, and only that subdirectory is deleted when the application exits.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.runtime import filesystem
from tablewright.runtime.sizing import fits_broadcast

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_lock = threading.Lock()
_folders_by_application: dict[str, str] = {}


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until the application exits."""
    return filesystem.join(
        _application_folder(spark), f"{label}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch and read it back. Parquet lets later steps prune columns."""
    spark = df.sparkSession
    path = scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_unless_broadcastable(df: DataFrame, label: str) -> DataFrame:
    """Materialize the DataFrame unless its estimated size is within the broadcast threshold.

    The planner assumes that filters and aggregates keep every row. Materializing a result whose
    size is overestimated lets it be broadcast, which avoids shuffling the other side of a join.
    """
    return df if fits_broadcast(df) else materialize(df, label)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint, which preserves partitioning and row order."""
    spark = df.sparkSession
    scratch_dir = _application_folder(spark)
    with _lock:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(scratch_dir)
    return df.checkpoint()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each action in the block as soon as it finishes.

    Otherwise cleanup waits for garbage collection, and a chain of materialized steps needs disk
    space for all of its shuffles instead of just the largest. An explicit session setting wins.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP)


def _application_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId not in _folders_by_application:
            shared_dir = (
                spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            )
            scratch_dir = filesystem.join(
                shared_dir or _local_folder(spark), f"tablewright-{uuid.uuid4()}"
            )
            filesystem.make_temporary_folder(spark, scratch_dir)
            _folders_by_application[sc.applicationId] = scratch_dir
        return _folders_by_application[sc.applicationId]


def _local_folder(spark: SparkSession) -> str:
    """Return the URI of the system temp directory. Only valid in local mode."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
