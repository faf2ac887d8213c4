"""Read text files as a line table: ``line_id``, ``file_name`` and ``line_text``.

Order line numbering and VCF header assignment depend on read order. A line table stores that order
in a column, so no downstream step depends on how the files were split.

A *location* is a line table in Parquet, or a file, directory or glob of text files. Plain and
compressed files may be mixed, and gzip is detected regardless of the file extension.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.shaping import repartition_if_small
from tablewright.runtime import filesystem
from tablewright.runtime.scratch import materialize
from tablewright.sources.tables import LINES_SCHEMA, read_table
from tablewright.sources.text_files import (
    assign_sequential_ids,
    read_lines_with_position,
)


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read the lines at a location, numbering them from 1 if they come from text files.

    Text is materialized to scratch once. This keeps the IDs stable across retries, and lets later
    passes process the contents of a single gzip file in parallel.
    """
    if filesystem.is_parquet(spark, location):
        lines = read_table(spark, location, LINES_SCHEMA)
    else:
        lines = assign_sequential_ids(
            read_lines_with_position(spark, location), "line_id", first_id=1
        )
    return repartition_if_small(lines, "line_id")


def stage_lines(
    spark: SparkSession, location: str, parse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialize ``parse(read_lines(...))`` to scratch without also staging the raw text.

    ``parse`` must return one row per line and leave ``line_id`` and ``file_name`` unchanged.
    """
    if filesystem.is_parquet(spark, location):
        return materialize(parse(read_lines(spark, location)), "lines")
    lines = read_lines_with_position(spark, location, balanced=True)
    return assign_sequential_ids(parse(lines), "line_id", first_id=1)


def scan_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read lines for a single unordered pass, skipping the materialization in ``read_lines``.

    Lines from text files have a null ``line_id``.
    """
    if filesystem.is_parquet(spark, location):
        return read_lines(spark, location)
    lines = read_lines_with_position(spark, location, balanced=True)
    return lines.withColumn("line_id", F.lit(None).cast("long"))
