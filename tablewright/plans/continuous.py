"""Start streaming jobs that monitor a folder for new files.

With a trigger ``interval`` such as ``"1 minute"``, a job runs until stopped. Without one, it
processes the files added since its last run and exits. Input is Parquet; line-based jobs also
accept raw exports or VCF files if ``text_files`` is set.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME, Scheme
from tablewright.operators.variants.predictors import WEIGHTS, Weights
from tablewright.sources.gradebook import gradebook_schema
from tablewright.sources.warehouse import WarehouseFolder
from tablewright.streaming import gradebook, sales, variants
from tablewright.streaming.arrivals import stream_files, stream_lines
from tablewright.streaming.jobs import StreamJob


def ingest_export(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    text_files: bool = False,
) -> StreamJob:
    """Parse a stream of sales export lines into typed order items."""
    return sales.ingest_export(
        stream_lines(spark, source, text_files), output, interval
    )


def track_region_sales(
    spark: SparkSession, warehouse: str, output: str, interval: str | None = None
) -> StreamJob:
    """Update quarterly sales by region as new order lines arrive in the warehouse."""
    return sales.track_region_sales(WarehouseFolder(spark, warehouse), output, interval)


def track_order_gaps(
    spark: SparkSession, warehouse: str, output: str, interval: str | None = None
) -> StreamJob:
    """Update each customer's longest gap between orders as new order lines arrive."""
    return sales.track_order_gaps(WarehouseFolder(spark, warehouse), output, interval)


def publish_harmful(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    text_files: bool = False,
    weights: Weights = WEIGHTS,
) -> StreamJob:
    """Publish the damaging variants from a stream of VCF lines."""
    lines = stream_lines(spark, source, text_files)
    return variants.publish_damaging(lines, output, interval, weights)


def track_info_types(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    text_files: bool = False,
) -> StreamJob:
    """Maintain a registry of the INFO keys and types in a stream of VCF lines."""
    return variants.track_info_types(
        stream_lines(spark, source, text_files), output, interval
    )


def track_latest_grades(
    spark: SparkSession,
    source: str,
    output: str,
    interval: str | None = None,
    scheme: Scheme = DEFAULT_SCHEME,
) -> StreamJob:
    """Maintain each student's latest grade as new gradebook rows arrive."""
    stream_df = stream_files(spark, source, gradebook_schema(scheme))
    return gradebook.track_latest_grades(stream_df, output, interval, scheme)
