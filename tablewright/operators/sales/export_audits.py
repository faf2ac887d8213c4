"""Data quality audits for silent data loss and ambiguous keys when loading an export."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import exact_price
from tablewright.operators.sales import export
from tablewright.operators.shaping import compute_once


def reconcile_files(checked: DataFrame) -> DataFrame:
    """Count valid lines, rejected lines, items and dropped list positions per file.

    The product, quantity and date lists are silently truncated to the shortest of the three, so
    this is the only report that exposes ``uneven_lines`` and their ``dropped_positions``.
    """
    is_valid = F.isnull("reason")
    lengths = [export.length_of(name) for name in export.ITEM_LIST_FIELDS]
    lines = checked.filter(is_valid | export.is_rejected()).select(
        "file_name",
        F.when(is_valid, F.least(*lengths)).alias("items"),
        F.when(is_valid, F.greatest(*lengths) - F.least(*lengths))
        .otherwise(0)
        .alias("dropped"),
    )
    return lines.groupBy("file_name").agg(
        F.count("items").alias("good_lines"),
        F.count_if(F.isnull("items")).alias("rejected_lines"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("items"),
        F.count_if(F.col("dropped") > 0).alias("uneven_lines"),
        F.sum("dropped").alias("dropped_positions"),
    )


def find_name_conflicts(valid_lines: DataFrame) -> DataFrame:
    """Find natural keys that map to multiple dimension rows, where a lookup silently picks one.

    ``version_count`` is the number of such rows and ``line_count`` is the number of affected lines.
    Both counts are computed for all four dimensions in a single pass over the lines.
    """
    attribute_lists = valid_lines.select(F.inline(_dimension_attribute_lists()))
    # Append each distinct key with null attributes as a marker, so a line counts once per key.
    occurrences = F.arrays_zip(
        F.concat("names", F.array_distinct("names")).alias("natural_key"),
        F.slice("details", 1, F.size("names")).alias("detail"),
        F.slice("more_details", 1, F.size("names")).alias("more_detail"),
    )
    return (
        attribute_lists.select("dimension", F.inline_outer(occurrences))
        .groupBy("dimension", "natural_key", "detail", "more_detail")
        .count()
        .groupBy("dimension", "natural_key")
        .agg(
            F.count("detail").alias("version_count"),
            F.sum(F.when(F.isnull("detail"), F.col("count"))).alias("line_count"),
        )
        .filter(F.col("version_count") > 1)
    )


def compute_price_drift(valid_lines: DataFrame) -> DataFrame:
    """Compare each product's revenue at its source line prices with revenue at the loaded price.

    A load resolves all orders for a product name to its highest ID, which has the
    lexicographically greatest price string.
    """
    exploded = export.explode_lists(
        compute_once(valid_lines, items=export.item_count()),
        ["ProductName", "ProductUnitPrice", "QuantityOrdered"],
        export.length_of("ProductName"),
        keep=["items"],
    )
    is_item = F.col("item_no") <= F.col("items")
    per_price = exploded.groupBy("ProductName", "ProductUnitPrice").agg(
        F.count_if(is_item).alias("items"),
        F.sum(F.when(is_item, F.col("QuantityOrdered").try_cast("long"))).alias(
            "quantity"
        ),
    )
    per_product = per_price.groupBy("ProductName").agg(
        F.sum("items").alias("item_count"),
        exact_price(F.max("ProductUnitPrice")).alias("price"),
        F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * exact_price(F.col("ProductUnitPrice"))).alias(
            "revenue"
        ),
    )
    loaded_revenue = F.col("quantity") * F.col("price")
    return per_product.filter(F.col("item_count") > 0).select(
        "ProductName",
        "item_count",
        F.col("price").cast("double").alias("kept_price"),
        F.col("revenue").cast("double").alias("line_revenue"),
        loaded_revenue.cast("double").alias("kept_revenue"),
        (loaded_revenue - F.col("revenue")).cast("double").alias("drift"),
    )


def _dimension_attribute_lists() -> Column:
    """Build one struct per dimension with a line's natural keys and parallel attribute arrays."""

    def build_struct(
        dimension: str, keys: Column, attributes: Column, extra_attributes: Column
    ) -> Column:
        return F.struct(
            F.lit(dimension).alias("dimension"),
            keys.alias("names"),
            attributes.alias("details"),
            extra_attributes.alias("more_details"),
        )

    products, categories, descriptions, prices = (
        F.split(name, ";") for name in export.LIST_FIELDS[:4]
    )
    # Fields cannot contain tabs, so a tab separator prevents collisions between distinct addresses.
    full_address = F.concat_ws("\t", "Address", "City")
    return F.array(
        build_struct("Country", F.array("Country"), F.array("Region"), F.array()),
        build_struct(
            "Customer", F.array("Name"), F.array(full_address), F.array("Country")
        ),
        build_struct("ProductCategory", categories, descriptions, F.array()),
        build_struct("Product", products, prices, categories),
    )
