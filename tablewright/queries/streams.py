"""Queries that run a streaming job until it has processed all available rows of one source table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import continuous
from tablewright.queries import table_path
from tablewright.runtime.scratch import scratch_path
from tablewright.streaming import gradebook, sales, variants


def stream_export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a stream of export lines into typed order items."""
    job = continuous.ingest_export(
        spark, table_path(data_dir, "sales_export"), _scratch_output_path(spark)
    )
    return job.wait().read(sales.ITEMS).drop("file_name")


def stream_quarterly_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate quarterly sales by region from a stream of order lines."""
    job = continuous.track_region_sales(spark, data_dir, _scratch_output_path(spark))
    return job.wait().read(sales.REGION_SALES)


def stream_longest_order_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each customer's longest gap between orders, allowing for out-of-order lines."""
    job = continuous.track_order_gaps(spark, data_dir, _scratch_output_path(spark))
    return job.wait().read(sales.ORDER_GAPS)


def stream_nonzero_predictors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter a stream to the variants that at least one predictor classifies as damaging."""
    job = continuous.publish_harmful(
        spark, table_path(data_dir, "vcf_lines"), _scratch_output_path(spark)
    )
    return job.wait().read(variants.DAMAGING)


def stream_info_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the registry of INFO key types, widening them as variant lines arrive."""
    job = continuous.track_info_types(
        spark, table_path(data_dir, "vcf_lines"), _scratch_output_path(spark)
    )
    return job.wait().read(variants.INFO_TYPES)


def stream_latest_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each student's latest grade from a stream of gradebook rows and regrades."""
    job = continuous.track_latest_grades(
        spark, table_path(data_dir, "gradebook"), _scratch_output_path(spark)
    )
    return job.wait().read(gradebook.GRADES)


def _scratch_output_path(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")
