"""Maintenance jobs for existing sales tables: merge, delete, audit and repair.

Input tables are never modified. New versions are written to the output folder in the same layout
as the input, so every job is idempotent.

A merge outputs a complete warehouse, ready for reports or the next merge. It references unchanged
data in the input, which must be retained. Set ``copy_stored`` for a self-contained output.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators import constraints, repair
from tablewright.operators.sales import export, merge
from tablewright.operators.sales.warehouse import TABLES, Warehouse, natural_key
from tablewright.operators.shaping import union_all
from tablewright.plans.sales_load import REJECTED_LINES, stage_export
from tablewright.runtime.concurrency import map_concurrently
from tablewright.sources.output import OutputFolder
from tablewright.sources.warehouse import Layout, WarehouseFolder

# Per-table quarantine paths for input rows whose natural keys the merge could not resolve.
QUARANTINE_PATHS = {
    "Customer": "quarantine/customers",
    "Product": "quarantine/products",
    "OrderDetail": "quarantine/items",
}

_UPSERTS = {"Customer": merge.upsert_customers, "Product": merge.upsert_products}


class AppendedOrders(NamedTuple):
    """The appended order lines, and the full order table of existing and new lines."""

    appended: DataFrame
    orders: DataFrame


class MergedExport(NamedTuple):
    """The merged customers and products with each row's ``action``, and the order lines."""

    customers: DataFrame
    products: DataFrame
    appended: DataFrame
    orders: DataFrame


def upsert_customers(
    spark: SparkSession, source: str, warehouse: str, output: str
) -> DataFrame:
    """Upsert the export's customers, then write and return the customer table.

    Rejected lines and lines with an unknown country are quarantined.
    """
    return _merge(spark, source, warehouse, output, ["Customer"])["Customer"]


def upsert_products(
    spark: SparkSession, source: str, warehouse: str, output: str
) -> DataFrame:
    """Upsert the export's products and latest prices, then write and return the product table.

    Rejected lines and items with an unknown category are quarantined.
    """
    return _merge(spark, source, warehouse, output, ["Product"])["Product"]


def append_orders(
    spark: SparkSession,
    source: str,
    warehouse: str,
    output: str,
    copy_stored: bool = False,
) -> AppendedOrders:
    """Append the export's items as order lines, continuing the existing ID sequence.

    New lines are written under ``appended/``, and the output order table contains both existing
    and new lines. Rejected lines and items with an unknown customer or product are quarantined
    and are not assigned an ID.
    """
    written = _merge(spark, source, warehouse, output, ["OrderDetail"], copy_stored)
    return AppendedOrders(
        written["OrderDetail"], WarehouseFolder(spark, output)["OrderDetail"]
    )


def merge_export(
    spark: SparkSession,
    source: str,
    warehouse: str,
    output: str,
    copy_stored: bool = False,
) -> MergedExport:
    """Upsert an export's customers and products, and then append its orders.

    Unlike running the three jobs separately, this reads the export once and keeps orders for new
    customers and products.
    """
    written = _merge(
        spark, source, warehouse, output, list(merge.REQUIRED_FIELDS), copy_stored
    )
    orders = WarehouseFolder(spark, output)["OrderDetail"]
    return MergedExport(
        written["Customer"], written["Product"], written["OrderDetail"], orders
    )


def delete_by_name(
    spark: SparkSession, warehouse: str, output: str, names: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Cascade-delete dimension rows by natural key, and write the six resulting tables.

    ``names`` maps dimensions to the names to delete, such as ``{"Region": ["North"]}``.
    """
    existing = WarehouseFolder(spark, warehouse)
    folder = OutputFolder(spark, output, inputs=existing.inputs())
    predicates = {
        dimension: natural_key(dimension).isin(*keys)
        for dimension, keys in names.items()
    }
    with folder.as_one_result(map(existing.layout.file_name, existing)):
        remaining = constraints.cascade_delete(existing, TABLES, predicates)
        return _write_tables(folder, existing.layout, remaining)


def repair_warehouse(spark: SparkSession, warehouse: str, output: str) -> DataFrame:
    """Remove orphans, deduplicate dimensions, write the six tables, and return an audit log.

    Orphans go to ``quarantine/<table>`` with their ``broken_reference``. The log has one row per
    input row, with the written foreign keys in ``parent_key`` and ``product_key``. Any remaining
    violation raises ``ConstraintViolation``.
    """
    existing = WarehouseFolder(spark, warehouse)
    folder = OutputFolder(spark, output, inputs=existing.inputs())
    layout = existing.layout
    repair_plan = repair.plan_repairs(existing, TABLES)
    repaired, orphans, audit_logs = {}, {}, []
    is_orphan = F.col("action") == repair.QUARANTINED
    for spec in TABLES:
        df, name = repair_plan[spec.name], layout.specs[spec.name].name
        repaired[spec.name] = df.filter(F.col("survivor_key") == df[spec.key])[
            [*spec.columns]
        ]
        orphan_df = df.filter(is_orphan).select(*spec.columns, "broken_reference")
        orphans[f"quarantine/{name}"] = layout.to_disk(spec.name, orphan_df)
        foreign_keys = [
            F.when(~is_orphan, F.col(column)) for column in spec.foreign_keys
        ]
        foreign_keys += [F.lit(None).cast("long")] * (2 - len(foreign_keys))
        audit_logs.append(
            df.select(F.lit(name), spec.key, "action", "survivor_key", *foreign_keys)
        )

    with folder.as_one_result(map(layout.file_name, existing)):
        folder.write_tables(orphans)
        constraints.require_constraints(_write_tables(folder, layout, repaired), TABLES)
    audit_cols = (
        "table_name",
        "row_key",
        "action",
        "survivor_key",
        "parent_key",
        "product_key",
    )
    return union_all(df.toDF(*audit_cols) for df in audit_logs)


def audit_constraints(spark: SparkSession, warehouse: str) -> DataFrame:
    """Count the violations of each constraint, using on-disk table and column names."""
    return constraints.check_constraints(
        *WarehouseFolder(spark, warehouse).as_on_disk()
    )


def _merge(
    spark: SparkSession,
    source: str,
    warehouse: str,
    output: str,
    tables: Sequence[str],
    copy_stored: bool = False,
) -> dict[str, DataFrame]:
    """Merge an export into ``tables``, and return the merged dimensions and new order lines."""
    existing = WarehouseFolder(spark, warehouse)
    layout = existing.layout
    folder = OutputFolder(spark, output, inputs=[source, *existing.inputs()])
    fields = {field for table in tables for field in merge.REQUIRED_FIELDS[table]}
    staged = stage_export(spark, source, fields)
    valid_lines = export.filter_valid_lines(staged)

    dimensions = [table for table in tables if table in _UPSERTS]
    replace_paths = {
        table: layout.file_name(table)
        for table in (existing if copy_stored else dimensions)
    }
    append_paths = {
        table: f"appended/{layout.file_name(table)}"
        for table in {*tables} - {*dimensions}
    }
    paths = replace_paths | append_paths

    def write_merge_result(table: str, merged: merge.MergeResult) -> DataFrame:
        df = layout.to_disk(table, merged.rows)
        results = folder.write_tables(
            {paths[table]: df, QUARANTINE_PATHS[table]: merged.unresolved}
        )
        return layout.from_disk(table, results[paths[table]])

    def upsert(table: str) -> DataFrame:
        return write_merge_result(table, _UPSERTS[table](valid_lines, existing))

    manifest = existing.manifest_for(
        replace_paths, added={} if copy_stored else append_paths
    )
    with folder.as_one_result(
        [*replace_paths.values(), *append_paths.values()], **manifest
    ):
        folder.write_table(REJECTED_LINES, export.rejected_lines(staged))
        written = map_concurrently(spark, upsert, dimensions)
        current = ChainMap({**written}, existing)
        if append_paths:
            written["OrderDetail"] = write_merge_result(
                "OrderDetail", merge.build_new_order_lines(valid_lines, current)
            )
            current["OrderDetail"] = existing["OrderDetail"].unionByName(
                written["OrderDetail"]
            )
        if copy_stored:
            tables_to_copy = {
                name: current[name] for name in existing if name not in dimensions
            }
            _write_tables(folder, layout, tables_to_copy)
    return written


def _write_tables(
    folder: OutputFolder, layout: Layout, tables: Warehouse
) -> dict[str, DataFrame]:
    written = folder.write_tables(
        {
            layout.file_name(table): layout.to_disk(table, df)
            for table, df in tables.items()
        }
    )
    return {
        table: layout.from_disk(table, written[layout.file_name(table)])
        for table in tables
    }
