"""Audit and maintain the stored sales tables. Changes are written to scratch, never in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sales import duplicates, order_audits, warehouse
from tablewright.operators.shaping import union_all
from tablewright.plans import sales_upkeep
from tablewright.queries.sales_load import export_path
from tablewright.runtime.scratch import scratch_path
from tablewright.sources.warehouse import STORED_LAYOUT, WarehouseFolder

CLOSED_REGION = "Amber Littoral"
DROPPED_CATEGORY = "Pantry"


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map natural keys to surrogate keys for all five dimensions."""
    return warehouse.key_lookup(WarehouseFolder(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each not-null, primary key and foreign key constraint."""
    return sales_upkeep.audit_constraints(spark, data_dir)


def orphan_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the orphaned order lines and sales excluded from reports, by missing dimension."""
    return order_audits.compute_orphan_impact(WarehouseFolder(spark, data_dir))


def repeated_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate order lines stored under different IDs."""
    return order_audits.find_duplicate_lines(
        WarehouseFolder(spark, data_dir)["OrderDetail"]
    )


def cascade_delete(
    spark: SparkSession,
    data_dir: str,
    region: str = CLOSED_REGION,
    category: str = DROPPED_CATEGORY,
) -> DataFrame:
    """Cascade-delete a region and a category, and return the remaining primary keys."""
    names_by_table = {"Region": [region], "ProductCategory": [category]}
    remaining_tables = sales_upkeep.delete_by_name(
        spark, data_dir, scratch_path(spark, "sales"), names_by_table
    )
    return union_all(
        df.select(
            F.lit(STORED_LAYOUT.specs[table].name).alias("table_name"),
            F.col(warehouse.SPECS[table].key).alias("row_key"),
        )
        for table, df in remaining_tables.items()
    )


def warehouse_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphans, merge duplicate dimension rows and return the action for each row."""
    return sales_upkeep.repair_warehouse(spark, data_dir, scratch_path(spark, "sales"))


def customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert customers from the export and return every customer with its merge action."""
    output_path = scratch_path(spark, "sales")
    return sales_upkeep.upsert_customers(
        spark, export_path(data_dir), data_dir, output_path
    )


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert products at their latest export prices; return every product with its merge action."""
    output_path = scratch_path(spark, "sales")
    return sales_upkeep.upsert_products(
        spark, export_path(data_dir), data_dir, output_path
    )


def order_detail_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append order lines from the export and return the appended rows."""
    output_path = scratch_path(spark, "sales")
    return sales_upkeep.append_orders(
        spark, export_path(data_dir), data_dir, output_path
    ).appended


def sales_export_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines appended after upserting the export's customers and products."""
    output_path = scratch_path(spark, "sales")
    return sales_upkeep.merge_export(
        spark, export_path(data_dir), data_dir, output_path
    ).appended


def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster likely duplicate customers, linked by a shared name or address."""
    return duplicates.cluster_duplicate_customers(
        WarehouseFolder(spark, data_dir)["Customer"]
    )
