"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright.queries import (
    gradebook,
    sales_load,
    sales_reports,
    sales_upkeep,
    streams,
    students,
    table_path,
    variants,
)
from tablewright.sources.output import OutputFolder

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        sales_load,
        sales_upkeep,
        sales_reports,
        students,
        gradebook,
        variants,
        streams,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def run_query(
    spark: SparkSession, query: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query against a data directory.

    If ``output`` is given, also write the result to that folder as a table named after the query.
    """
    result = QUERIES[query](spark, data_dir)
    if output is None:
        return result
    return OutputFolder(spark, output, inputs=[table_path(data_dir, "*")]).write_table(
        query, result
    )
