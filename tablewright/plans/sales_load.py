"""Load a sales export into six new tables.

``source`` is a file, folder or glob of tab-separated exports, or a table of their lines.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.constraints import require_constraints
from tablewright.operators.sales import export, normalize, prices
from tablewright.operators.sales.warehouse import DIMENSIONS, SPECS, TABLES
from tablewright.sources.lines import read_lines, scan_lines, stage_lines
from tablewright.sources.output import OutputFolder

REJECTED_LINES = "quarantine/lines"
PRICE_HISTORY = "price_history"


def load_warehouse(
    spark: SparkSession, source: str, output: str
) -> dict[str, DataFrame]:
    """Load the export at ``source`` into the six sales tables, and return them keyed by name.

    Rejected lines go to ``quarantine/lines`` and are excluded from all tables. After writing, any
    not-null, primary key or foreign key violation raises ``ConstraintViolation``.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    staged = stage_export(spark, source)
    valid_lines = export.filter_valid_lines(staged)
    rejected_lines = export.rejected_lines(staged)
    keyed_dimensions = normalize.assign_surrogate_keys(valid_lines, DIMENSIONS)
    dimensions = {
        name: normalize.resolve_parent_keys(keyed_dimensions, name)
        for name in DIMENSIONS
    }

    with folder.as_one_result(SPECS):
        written = folder.write_tables({**dimensions, REJECTED_LINES: rejected_lines})
        tables = {name: written[name] for name in DIMENSIONS}
        order_lines = normalize.build_order_detail(valid_lines, tables)
        tables["OrderDetail"] = folder.write_table(
            "OrderDetail", order_lines, searched_by="CustomerID"
        )
        require_constraints(tables, TABLES)
    return tables


def load_dimension(
    spark: SparkSession, source: str, output: str, dimension: str
) -> DataFrame:
    """Write a single dimension table from the export at ``source``, and return it."""
    folder = OutputFolder(spark, output, inputs=[source])
    valid_lines = export.filter_valid_lines(
        export.check_lines(scan_lines(spark, source))
    )
    return folder.write_table(
        dimension, normalize.build_dimension(valid_lines, dimension)
    )


def store_price_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write product prices with their effective date ranges to ``price_history``, and return them.

    Rejected lines go to ``quarantine/lines``.
    """
    staged = stage_export(spark, source, ["ProductUnitPrice", *export.ITEM_LIST_FIELDS])
    results = {
        PRICE_HISTORY: prices.build_price_history(export.filter_valid_lines(staged)),
        REJECTED_LINES: export.rejected_lines(staged),
    }
    return OutputFolder(spark, output, inputs=[source]).write_tables(results)[
        PRICE_HISTORY
    ]


def quarantine_export(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the lines that a load would reject to ``quarantine/lines``, and return them."""
    rejected_lines = export.rejected_lines(
        export.check_lines(read_lines(spark, source))
    )
    return OutputFolder(spark, output, inputs=[source]).write_table(
        REJECTED_LINES, rejected_lines
    )


def stage_export(
    spark: SparkSession, source: str, fields: Collection[str] = export.FIELDS
) -> DataFrame:
    """Parse and validate the export once, and stage it in columnar form for reuse within a job."""
    return stage_lines(spark, source, partial(export.check_lines, fields=fields))
