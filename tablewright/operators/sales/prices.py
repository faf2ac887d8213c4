"""Product price history, which a load collapses to one price per product name."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.operators.sales import export


def build_price_history(valid_lines: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history with one row per product and price ``version``.

    Each date takes the price of its last item in input order. A version runs from ``valid_from``
    (inclusive) to ``valid_to`` (exclusive, null for the current version), and ``item_count`` counts
    all items dated in that interval. Items are aggregated by day first, so the size of each
    product's window partition is bounded by the date range.
    """
    price = F.col("ProductUnitPrice")
    daily_prices = (
        export.extract_order_items(
            valid_lines, "ProductName", "ProductUnitPrice", "OrderDate"
        )
        .groupBy("ProductName", F.col("OrderDate").alias("valid_from"))
        .agg(
            F.max_by(price, F.struct("line_id", "item_no")).alias("ProductUnitPrice"),
            F.count("*").alias("item_count"),
        )
    )
    product_window = Window.partitionBy("ProductName").orderBy("valid_from")
    return (
        daily_prices.withColumn(
            "changed", ~price.eqNullSafe(F.lag(price).over(product_window))
        )
        .withColumn("version", F.count_if("changed").over(product_window))
        .groupBy("ProductName", "version", price)
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("item_count").alias("item_count"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(product_window))
        .select("ProductName", "version", price, "valid_from", "valid_to", "item_count")
    )
