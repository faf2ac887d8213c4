"""DataFrame size estimates and session parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is based on the input file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def get_core_count(spark: SparkSession) -> int:
    """Return the default parallelism, taken as the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, with a minimum of one per core."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), get_core_count(spark)
    )
