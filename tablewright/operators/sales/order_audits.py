"""Audits for orphaned and duplicate order lines, which understate or overstate report totals."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_money
from tablewright.operators.sales import amounts
from tablewright.operators.sales.warehouse import Warehouse
from tablewright.operators.shaping import sum_by
from tablewright.runtime.sizing import get_shuffle_partitions

_LINES_PER_TASK = 1_000_000


def compute_orphan_impact(tables: Warehouse) -> DataFrame:
    """Sum the lines and sales lost to orphaned foreign keys, which make report totals differ.

    Each order line is counted once, under its first ``missing`` reference (``product``,
    ``customer``, ``country``, then ``region``), or under ``nothing`` if all resolve. A line with a
    missing product has no amount.
    """
    lines = amounts.with_line_amounts(
        tables["OrderDetail"], amounts.select_product_prices(tables), how="left"
    ).select(
        "CustomerID",
        F.isnotnull("price").alias("has_product"),
        F.lit(1).alias("LineCount"),
        "amount",
    )
    measures = ["LineCount", "amount"]
    per_customer = sum_by(lines, ["CustomerID", "has_product"], measures)
    per_customer = per_customer.join(tables["Customer"], "CustomerID", "left")
    per_country = (
        sum_by(per_customer, ["CountryID", "has_product"], measures)
        .join(tables["Country"], "CountryID", "left")
        .join(tables["Region"], "RegionID", "left")
    )
    # Unmatched rows in a left join have nulls in the right-side columns.
    missing_reference = (
        F.when(~F.col("has_product"), "product")
        .when(F.isnull("CountryID"), "customer")
        .when(F.isnull("RegionID"), "country")
        .when(F.isnull("Region"), "region")
        .otherwise("nothing")
    )
    return sum_by(per_country, [missing_reference.alias("missing")], measures).select(
        "missing", "LineCount", round_money("amount", 2).alias("Total")
    )


def find_duplicate_lines(order_lines: DataFrame) -> DataFrame:
    """Find groups of order lines that differ only by ID, such as those from a file loaded twice.

    Nearly every line is unique, so map-side aggregation would hold a whole input split in memory
    without reducing the shuffle. The lines are instead repartitioned first, with the partition
    count based on the row count. Partitioning on all four columns avoids skew from a frequent
    customer or product.
    """
    key_columns = ["CustomerID", "ProductID", "OrderDate", "QuantityOrdered"]
    min_partitions = math.ceil(order_lines.count() / _LINES_PER_TASK)
    return (
        order_lines.repartition(
            max(min_partitions, get_shuffle_partitions(order_lines.sparkSession)),
            *key_columns,
        )
        .groupBy(*key_columns)
        .agg(
            F.count("*").alias("LineCount"),
            F.min("OrderID").alias("FirstOrderID"),
            F.max("OrderID").alias("LastOrderID"),
        )
        .filter(F.col("LineCount") > 1)
    )
