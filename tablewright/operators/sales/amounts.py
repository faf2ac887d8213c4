"""Exact line amounts and shared aggregations for the sales reports.

An order line's ``amount`` is its quantity times its product's price as a decimal, so sums do not
depend on task completion order. A line is included only if the dimension rows it references exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import exact_price
from tablewright.operators.joins import join_with_preaggregation, lookup
from tablewright.operators.sales.warehouse import Warehouse
from tablewright.operators.shaping import sum_by
from tablewright.runtime.scratch import materialize

_QUARTERLY_SUMS_TABLE = "QuarterlySums"


def select_product_prices(tables: Warehouse, *columns: str) -> DataFrame:
    """Select only ``ProductID``, the exact ``price`` and ``columns``, to reduce broadcast size."""
    price = exact_price(F.col("ProductUnitPrice")).alias("price")
    return tables["Product"].select("ProductID", price, *columns)


def with_line_amounts(
    lines: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join order lines to ``products`` (from ``select_product_prices``) and add ``amount``."""
    joined = lookup(lines, products, "ProductID", spread_by=["OrderID"], how=how)
    return joined.withColumn("amount", F.col("QuantityOrdered") * F.col("price"))


def customer_amounts(tables: Warehouse) -> DataFrame:
    """Return ``CustomerID``, ``quarter_start`` and ``amount`` rows for the caller to aggregate."""
    if _QUARTERLY_SUMS_TABLE in tables:
        return tables[_QUARTERLY_SUMS_TABLE]
    lines = with_line_amounts(tables["OrderDetail"], select_product_prices(tables))
    return lines.select("CustomerID", quarter_start(), "amount")


def with_quarterly_sums(tables: Warehouse) -> Warehouse:
    """Return the tables plus materialized sums per customer and quarter.

    ``customer_amounts`` reuses these sums, so a job that writes multiple reports joins the order
    lines to their products only once.
    """
    sums = sum_by(customer_amounts(tables), ["CustomerID", "quarter_start"], ["amount"])
    return {**tables, _QUARTERLY_SUMS_TABLE: materialize(sums, "quarterly-sums")}


def sum_by_country(
    sales: DataFrame, tables: Warehouse, measures: Sequence[str] = ("amount",)
) -> DataFrame:
    """Roll up ``measures`` from ``CustomerID`` to country, also grouping by any other columns.

    The result includes ``Country`` and ``RegionID``. Country names are not necessarily unique.
    """
    customer_countries = tables["Customer"].select("CustomerID", "CountryID")
    sales = join_with_preaggregation(
        sales, customer_countries, "CustomerID", measures
    ).drop("CustomerID")
    sums = sum_by(
        sales, [name for name in sales.columns if name not in measures], measures
    )
    return sums.join(tables["Country"], "CountryID")


def sum_by_region(
    sales: DataFrame,
    tables: Warehouse,
    keys: Sequence[str],
    measures: Sequence[str] = ("amount",),
) -> DataFrame:
    """Roll up ``measures`` from ``CustomerID`` to one row per ``Region`` name and ``keys``."""
    country_sums = sum_by_country(sales, tables, measures).join(
        tables["Region"], "RegionID"
    )
    return sum_by(country_sums, ["Region", *keys], measures)


def quarter_start() -> Column:
    """Truncate ``OrderDate`` to the first day of its calendar quarter."""
    return F.trunc("OrderDate", "quarter").alias("quarter_start")


def quarter_columns() -> dict[str, Column]:
    """Derive the ``Year`` and ``Quarter`` (Q1 to Q4) report columns from ``quarter_start``."""
    return {
        "Year": F.year("quarter_start").cast("long"),
        "Quarter": F.concat(F.lit("Q"), F.quarter("quarter_start").cast("string")),
    }
