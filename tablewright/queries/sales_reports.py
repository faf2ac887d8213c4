"""Reporting queries over the sales warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.sales import activity, reports
from tablewright.sources.warehouse import WarehouseFolder

KEY_ACCOUNT = "Orvane Telmarik"


def customer_order_lines(
    spark: SparkSession, data_dir: str, name: str = KEY_ACCOUNT
) -> DataFrame:
    """Return a customer's order lines, each with its product and line total."""
    return reports.customer_order_lines(WarehouseFolder(spark, data_dir), name)


def customer_total(
    spark: SparkSession, data_dir: str, name: str = KEY_ACCOUNT
) -> DataFrame:
    """Return total sales for one customer."""
    return reports.customer_total(WarehouseFolder(spark, data_dir), name)


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by customer, in descending order."""
    return reports.customer_totals(WarehouseFolder(spark, data_dir))


def region_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by region, in descending order."""
    return reports.region_totals(WarehouseFolder(spark, data_dir))


def country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales by country, in descending order."""
    return reports.country_totals(WarehouseFolder(spark, data_dir))


def country_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by sales within each region."""
    return reports.country_rank_in_region(WarehouseFolder(spark, data_dir))


def top_country_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country with the highest sales in each region."""
    return reports.top_country_per_region(WarehouseFolder(spark, data_dir))


def quarterly_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer and calendar quarter."""
    return reports.quarterly_customer_sales(WarehouseFolder(spark, data_dir))


def top_customers_per_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five customers by sales in each quarter, including ties."""
    return reports.top_customers_per_quarter(WarehouseFolder(spark, data_dir))


def monthly_sales_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by total sales across all years."""
    return reports.monthly_sales_rank(WarehouseFolder(spark, data_dir))


def max_days_without_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's longest gap between consecutive orders."""
    return activity.max_days_without_order(WarehouseFolder(spark, data_dir))


def overdue_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose inactivity exceeds their longest order gap, with lifetime sales."""
    return activity.overdue_customers(WarehouseFolder(spark, data_dir))


def category_rank_in_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank product categories by sales within each region."""
    return reports.category_rank_in_region(WarehouseFolder(spark, data_dir))


def active_customers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of active customers per region, by quarter and by year."""
    return activity.estimate_active_customers(WarehouseFolder(spark, data_dir))
