"""Queries that read, audit and load the denormalized export lines in the ``sales_export`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.dependencies import profile_functional_dependencies
from tablewright.operators.joins import lookup
from tablewright.operators.sales import export, export_audits, normalize
from tablewright.plans import sales_load, sales_reports
from tablewright.queries import table_path
from tablewright.queries.sales_reports import KEY_ACCOUNT
from tablewright.runtime.scratch import scratch_path, materialize_unless_broadcastable
from tablewright.sources import sales
from tablewright.sources.lines import read_lines


def read_sales_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's 11 string columns, skipping headers and lines with the wrong field count."""
    return sales.read_sales_tsv(spark, export_path(data_dir)).rows


def sales_export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that fail validation, each with its rejection reason."""
    return sales_load.quarantine_export(
        spark, export_path(data_dir), scratch_path(spark, "sales")
    )


def build_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Region dimension with surrogate keys."""
    return _load_dimension(spark, data_dir, "Region")


def build_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Country dimension with surrogate keys and a Region foreign key."""
    return _load_dimension(spark, data_dir, "Country")


def build_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Customer dimension with surrogate keys, split names and a Country foreign key."""
    return _load_dimension(spark, data_dir, "Customer")


def build_product_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ProductCategory dimension with surrogate keys."""
    return _load_dimension(spark, data_dir, "ProductCategory")


def build_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Product dimension with surrogate keys, prices and a ProductCategory foreign key."""
    return _load_dimension(spark, data_dir, "Product")


def build_order_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the OrderDetail fact table with surrogate keys and Customer and Product foreign keys."""
    valid_lines = export.filter_valid_lines(
        sales_load.stage_export(spark, export_path(data_dir))
    )
    dimensions = normalize.assign_surrogate_keys(valid_lines, ["Customer", "Product"])
    return normalize.build_order_detail(valid_lines, dimensions)


def sales_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six tables and join the stored order lines to their dimensions by foreign key."""
    tables = sales_load.load_warehouse(
        spark, export_path(data_dir), scratch_path(spark, "sales")
    )
    order_lines = tables["OrderDetail"]
    customers = tables["Customer"].select("CustomerID", "CountryID")
    countries = tables["Country"].select("CountryID", "RegionID")
    products = tables["Product"].select(
        "ProductID", "ProductCategoryID", "ProductUnitPrice"
    )

    customer_regions = lookup(
        customers, countries, "CountryID", spread_by=["CustomerID"]
    )
    joined = lookup(
        order_lines,
        materialize_unless_broadcastable(customer_regions, "homes"),
        "CustomerID",
        spread_by=["OrderID"],
    )
    joined = lookup(
        joined, products, "ProductID", spread_by=["OrderID"], sample_from=order_lines
    )
    return joined.select(
        *order_lines.columns,
        "CountryID",
        "RegionID",
        "ProductCategoryID",
        "ProductUnitPrice",
    )


def sales_load_and_report(
    spark: SparkSession, data_dir: str, customer: str = KEY_ACCOUNT
) -> DataFrame:
    """Load all six tables, write the 11 reports and return one row of control totals per report."""
    output = scratch_path(spark, "sales")
    return sales_reports.load_and_report(spark, export_path(data_dir), output, customer)


def export_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid lines, rejected lines, items and list positions dropped on load, per file."""
    return export_audits.reconcile_files(_read_validated_lines(spark, data_dir))


def export_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find natural keys that match multiple dimension rows, where the load silently picks one."""
    return export_audits.find_name_conflicts(
        export.filter_valid_lines(_read_validated_lines(spark, data_dir))
    )


def price_resolution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's revenue drift caused by loading only one of its prices."""
    return export_audits.compute_price_drift(
        export.filter_valid_lines(_read_validated_lines(spark, data_dir))
    )


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's effective-dated price history, which the load reduces to one price."""
    output = scratch_path(spark, "sales")
    return sales_load.store_price_history(spark, export_path(data_dir), output)


def export_dependency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile exact and approximate functional dependencies among the 11 order item fields."""
    valid_lines = export.filter_valid_lines(_read_validated_lines(spark, data_dir))
    items = export.explode_lists(
        valid_lines, export.LIST_FIELDS, export.item_count(), export.CUSTOMER_FIELDS
    )
    return profile_functional_dependencies(items, export.FIELDS)


def export_path(data_dir: str) -> str:
    """Return the path of the ``sales_export`` table in the data directory."""
    return table_path(data_dir, "sales_export")


def _read_validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return export.check_lines(read_lines(spark, export_path(data_dir)))


def _load_dimension(spark: SparkSession, data_dir: str, dimension: str) -> DataFrame:
    output = scratch_path(spark, "sales")
    return sales_load.load_dimension(spark, export_path(data_dir), output, dimension)
