"""Read the tab-separated sales export into its eleven string columns."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.sales import export
from tablewright.sources.lines import read_lines


class Export(NamedTuple):
    """Parsed rows with eleven fields, and rejected lines with any other field count."""

    rows: DataFrame
    rejects: DataFrame


def read_sales_tsv(spark: SparkSession, location: str) -> Export:
    """Read export files, or their line table, without validating or modifying field values.

    Spark's CSV reader is unsuitable here: it would interpret quotes, keep headers repeated
    within a file, and drop different lines depending on which columns are selected.
    """
    lines = read_lines(spark, location)
    return Export(export.parse_export(lines), export.find_field_count_mismatches(lines))
