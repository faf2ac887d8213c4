"""Merge the valid lines of a new export into stored tables, preserving existing surrogate keys.

Countries and categories are maintained manually: a merge never inserts them, and returns rows that
reference an unknown one as unresolved. Upserts are idempotent.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.numbering import next_id, number_rows
from tablewright.operators.sales import export, normalize
from tablewright.operators.sales.normalize import ITEM_ORDER
from tablewright.operators.sales.warehouse import (
    NAME_FIELDS,
    SPECS,
    Warehouse,
    resolve_ids_by_name,
)
from tablewright.runtime.scratch import materialize

# Export fields required to merge into each target table.
REQUIRED_FIELDS = {
    "Customer": ("Name", "Address", "City", "Country"),
    "Product": ("ProductCategory", "ProductUnitPrice", *export.ITEM_LIST_FIELDS),
    "OrderDetail": ("Name", *export.ITEM_LIST_FIELDS),
}


class MergeResult(NamedTuple):
    """The output rows of a merge, and the unresolved input rows with their ``reason``."""

    rows: DataFrame
    unresolved: DataFrame


def upsert_customers(good: DataFrame, stored: Warehouse) -> MergeResult:
    """Upsert the last line for each name into ``Customer``, tagging rows with their ``action``."""
    lines = good.select("line_id", "file_name", *REQUIRED_FIELDS["Customer"])
    lines = normalize.resolve(lines, stored, "Country", spread_by=["line_id"])
    attributes = F.struct("Address", "City", "CountryID")
    latest = (
        lines.filter(F.isnotnull("CountryID"))
        .groupBy("Name")
        .agg(F.max_by(attributes, "line_id").alias("new"))
        .withColumns(normalize.name_parts())
    )
    unresolved = lines.filter(F.isnull("CountryID")).withColumn(
        "reason", F.lit("unknown_country")
    )
    return MergeResult(_upsert(stored, "Customer", latest), unresolved)


def upsert_products(good: DataFrame, stored: Warehouse) -> MergeResult:
    """Upsert the latest item for each name into ``Product``, tagging rows with their ``action``.

    The latest item is chosen by order date. Ties go to the last item in input order.
    """
    items = export.extract_order_items(
        good, "ProductName", "ProductCategory", "ProductUnitPrice", "OrderDate"
    )
    items = normalize.resolve(items, stored, "ProductCategory", spread_by=ITEM_ORDER)
    has_category = F.isnotnull("ProductCategoryID")
    attributes = F.struct("ProductUnitPrice", "ProductCategoryID")
    latest = (
        items.filter(has_category)
        .groupBy("ProductName")
        .agg(F.max_by(attributes, F.struct("OrderDate", *ITEM_ORDER)).alias("new"))
    )
    unresolved = items.filter(~has_category).withColumn(
        "reason", F.lit("unknown_category")
    )
    return MergeResult(_upsert(stored, "Product", latest), unresolved)


def build_new_order_lines(good: DataFrame, stored: Warehouse) -> MergeResult:
    """Convert items to order lines with consecutive IDs following the highest stored ID.

    Items with an unknown customer or product are returned as unresolved and do not consume an ID.
    """
    reason = F.coalesce(
        F.when(F.isnull("CustomerID"), "unknown_customer"),
        F.when(F.isnull("ProductID"), "unknown_product"),
    )
    # Names account for most of the row size, so keep them only for unresolved items.
    names = {
        name: F.when(F.isnotnull("reason"), F.col(name))
        for name in ("Name", "ProductName")
    }
    items = (
        normalize.resolve_item_keys(good, stored)
        .withColumn("reason", reason)
        .withColumns(names)
    )
    items = materialize(items, "items")

    first_id = next_id(stored["OrderDetail"], "OrderID")
    lines = normalize.number_order_lines(items.filter(F.isnull("reason")), first_id)
    return MergeResult(lines, items.filter(F.isnotnull("reason")))


def _upsert(stored: Warehouse, dimension: str, source: DataFrame) -> DataFrame:
    """Upsert ``source``, which has one ``new`` attribute struct per name, into a dimension.

    If multiple stored rows share a name, only the one with the highest ID is updated. Unmatched
    names are inserted in code-point order, with IDs following the highest stored ID.
    """
    spec = SPECS[dimension]
    name_field = NAME_FIELDS[dimension]
    target = stored[dimension]
    attributes = source.schema["new"].dataType.names
    changes = materialize(
        source.join(resolve_ids_by_name(stored, dimension), name_field, "left"),
        "changes",
    )

    unmatched = changes.filter(F.isnull(spec.key)).drop(spec.key)
    inserted = number_rows(
        unmatched, [name_field], spec.key, next_id(target, spec.key)
    ).select("*", "new.*", F.lit("inserted").alias("action"))

    updates = changes.filter(F.isnotnull(spec.key)).select(spec.key, "new")
    action = F.when(F.col("new") != F.struct(*attributes), "updated").otherwise(
        "unchanged"
    )
    existing = (
        target.join(updates, spec.key, "left")
        .withColumn("action", action)
        .withColumns(
            {column: F.coalesce(F.col("new")[column], column) for column in attributes}
        )
    )
    columns = [*spec.columns, "action"]
    return existing.select(*columns).unionByName(inserted.select(*columns))
