"""Totals and rankings from the six sales tables.

Amounts are summed exactly and then rounded half away from zero. Regions, countries and categories
are grouped by name rather than by ID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_money
from tablewright.operators.joins import lookup
from tablewright.operators.sales import amounts
from tablewright.operators.sales.warehouse import Warehouse, natural_key
from tablewright.operators.shaping import sum_by
from tablewright.runtime.scratch import materialize_unless_broadcastable

_MAX_IDS_IN_FILTER = 100


def customer_order_lines(tables: Warehouse, name: str) -> DataFrame:
    """Return all order lines, with product and line total, for customers with this full name."""
    products = amounts.select_product_prices(tables, "ProductName", "ProductUnitPrice")
    return amounts.with_line_amounts(
        _filter_lines_by_customer(tables, name), products
    ).select(
        F.lit(name).alias("Name"),
        "ProductName",
        "OrderDate",
        "ProductUnitPrice",
        "QuantityOrdered",
        round_money("amount", 2).alias("Total"),
    )


def customer_total(tables: Warehouse, name: str) -> DataFrame:
    """Return total sales for each customer with this full name, deduplicating equal totals."""
    lines = amounts.with_line_amounts(
        _filter_lines_by_customer(tables, name), amounts.select_product_prices(tables)
    )
    return (
        sum_by(lines, ["CustomerID"], ["amount"])
        .select(F.lit(name).alias("Name"), round_money("amount", 2).alias("Total"))
        .distinct()
    )


def customer_totals(tables: Warehouse) -> DataFrame:
    """Return total sales per customer in descending order, deduplicated by name and total."""
    return (
        sum_by(amounts.customer_amounts(tables), ["CustomerID"], ["amount"])
        .join(tables["Customer"], "CustomerID")
        .select(natural_key("Customer"), round_money("amount", 2).alias("Total"))
        .distinct()
        .orderBy(F.desc("Total"), "Name")
    )


def region_totals(tables: Warehouse) -> DataFrame:
    """Return total sales per region in descending order."""
    return (
        amounts.sum_by_region(_undated_amounts(tables), tables, keys=[])
        .select("Region", round_money("amount", 2).alias("Total"))
        .orderBy(F.desc("Total"), "Region")
    )


def country_totals(tables: Warehouse) -> DataFrame:
    """Return total sales per country in descending order, rounded to whole units.

    Countries with a missing region are included.
    """
    return (
        sum_by(
            amounts.sum_by_country(_undated_amounts(tables), tables),
            ["Country"],
            ["amount"],
        )
        .select("Country", round_money("amount", 0).alias("CountryTotal"))
        .orderBy(F.desc("CountryTotal"), "Country")
    )


def country_rank_in_region(tables: Warehouse) -> DataFrame:
    """Rank countries within each region by unrounded sales."""
    return _rank_countries(tables).orderBy("Region", "CountryRegionalRank", "Country")


def top_country_per_region(tables: Warehouse) -> DataFrame:
    """Return the country with the highest sales in each region, including ties."""
    top_countries = _rank_countries(tables).filter(F.col("CountryRegionalRank") == 1)
    return top_countries.orderBy("Region", "Country")


def quarterly_customer_sales(tables: Warehouse) -> DataFrame:
    """Return sales per customer and calendar quarter in whole units, sorted chronologically."""
    return _quarterly_totals(tables).orderBy("Year", "Quarter", "CustomerID")


def top_customers_per_quarter(tables: Warehouse, places: int = 5) -> DataFrame:
    """Return the top ``places`` customers per quarter by rounded total, including ties.

    Filtering directly on the rank enables window group limit pushdown: each task drops rows outside
    its local top ranks before the shuffle, so no task receives a whole quarter.
    """
    rank = F.rank().over(Window.partitionBy("Year", "Quarter").orderBy(F.desc("Total")))
    return (
        _quarterly_totals(tables)
        .withColumn("CustomerRank", rank)
        .filter(F.col("CustomerRank") <= places)
        .withColumn("CustomerRank", F.col("CustomerRank").cast("long"))
        .orderBy("Year", "Quarter", "CustomerRank", "CustomerID")
    )


def monthly_sales_rank(tables: Warehouse) -> DataFrame:
    """Rank calendar months by sales across all years. Line amounts are rounded before summing."""
    monthly_totals = (
        amounts.with_line_amounts(
            tables["OrderDetail"], amounts.select_product_prices(tables)
        )
        .groupBy(F.month("OrderDate").alias("number"))
        .agg(F.sum(F.round("amount", 0)).alias("amount"))
    )
    month_start = F.make_date(F.lit(2000), "number", F.lit(1))
    rank_window = Window.orderBy(F.desc("amount"))
    return monthly_totals.select(
        F.date_format(month_start, "MMMM").alias("Month"),
        F.col("amount").cast("double").alias("Total"),
        F.rank().over(rank_window).cast("long").alias("TotalRank"),
    ).orderBy("TotalRank", "Month")


def category_rank_in_region(tables: Warehouse) -> DataFrame:
    """Rank product categories within each region by sales, with distinct customer counts."""
    categories = tables["ProductCategory"].select(
        "ProductCategoryID", "ProductCategory"
    )
    products = amounts.select_product_prices(tables, "ProductCategoryID")
    products = lookup(
        products, categories, "ProductCategoryID", spread_by=["ProductID"]
    )
    lines = amounts.with_line_amounts(
        tables["OrderDetail"], materialize_unless_broadcastable(products, "products")
    )

    # Each customer belongs to one country, so distinct counts are additive across countries.
    per_customer = lines.groupBy("CustomerID", "ProductCategory").agg(
        F.sum("amount").alias("amount"), F.lit(1).alias("Customers")
    )
    sales = amounts.sum_by_region(
        per_customer, tables, ["ProductCategory"], ["amount", "Customers"]
    )
    return sales.select(
        "Region",
        "ProductCategory",
        round_money("amount", 2).alias("Total"),
        "Customers",
        _rank_in_region().alias("CategoryRank"),
    )


def quarterly_region_amounts(tables: Warehouse) -> DataFrame:
    """Aggregate ``LineCount`` and exact ``amount`` by ``Region``, ``Year`` and ``Quarter``.

    Amounts are not rounded, so results from separate batches of order lines can be summed.
    """
    lines = amounts.with_line_amounts(
        tables["OrderDetail"], amounts.select_product_prices(tables)
    ).select(
        "CustomerID", amounts.quarter_start(), F.lit(1).alias("LineCount"), "amount"
    )
    return (
        amounts.sum_by_region(lines, tables, ["quarter_start"], ["LineCount", "amount"])
        .withColumns(amounts.quarter_columns())
        .select("Region", "Year", "Quarter", "LineCount", "amount")
    )


def _filter_lines_by_customer(tables: Warehouse, name: str) -> DataFrame:
    """Return the order lines of all customers with this full name.

    Usually only a few IDs match, so an IN filter can be pushed down to the scan to skip blocks.
    """
    lines = tables["OrderDetail"]
    matching_customers = (
        tables["Customer"].filter(natural_key("Customer") == name).select("CustomerID")
    )
    ids = [row.CustomerID for row in matching_customers.take(_MAX_IDS_IN_FILTER + 1)]
    if len(ids) <= _MAX_IDS_IN_FILTER:
        return lines.filter(F.col("CustomerID").isin(ids))
    matching_customers = materialize_unless_broadcastable(
        matching_customers, "namesakes"
    )
    return lookup(
        lines, matching_customers, "CustomerID", spread_by=["OrderID"], how="left_semi"
    )


def _undated_amounts(tables: Warehouse) -> DataFrame:
    return amounts.customer_amounts(tables).select("CustomerID", "amount")


def _rank_in_region() -> Column:
    return (
        F.rank()
        .over(Window.partitionBy("Region").orderBy(F.desc("amount")))
        .cast("long")
    )


def _rank_countries(tables: Warehouse) -> DataFrame:
    return amounts.sum_by_region(
        _undated_amounts(tables), tables, keys=["Country"]
    ).select(
        "Region",
        "Country",
        round_money("amount", 0).alias("CountryTotal"),
        _rank_in_region().alias("CountryRegionalRank"),
    )


def _quarterly_totals(tables: Warehouse) -> DataFrame:
    return (
        sum_by(
            amounts.customer_amounts(tables),
            ["CustomerID", "quarter_start"],
            ["amount"],
        )
        .join(tables["Customer"], "CustomerID", "left_semi")
        .withColumns(amounts.quarter_columns())
        .select(
            "Quarter", "Year", "CustomerID", round_money("amount", 0).alias("Total")
        )
    )
