"""Normalize the valid lines of an export into six tables with surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.joins import lookup
from tablewright.operators.numbering import number_exploded_rows, number_rows
from tablewright.operators.sales import export
from tablewright.operators.sales.warehouse import (
    NAME_FIELDS,
    SPECS,
    Warehouse,
    resolve_ids_by_name,
)
from tablewright.runtime.concurrency import map_concurrently
from tablewright.runtime.scratch import materialize, materialize_unless_broadcastable

# Fields that uniquely identify a row in each dimension, in the sort order used to assign IDs.
# Prices are compared as strings: "18" and "18.0" are distinct products, and "10" sorts before "9".
IDENTITY = {
    "Region": ("Region",),
    "Country": ("Country", "Region"),
    "Customer": ("Name", "Address", "City", "Country"),
    "ProductCategory": ("ProductCategory", "ProductCategoryDescription"),
    "Product": ("ProductName", "ProductUnitPrice", "ProductCategory"),
}
ITEM_ORDER = ("line_id", "item_no")


def assign_surrogate_keys(
    good: DataFrame, dimensions: Sequence[str]
) -> dict[str, DataFrame]:
    """Assign IDs to the distinct rows of each dimension, leaving parent references as names.

    IDs start at 1 and follow the code-point order of the identifying fields, so they depend only
    on the export's values, not its row order. No dimension needs another's IDs, so all are
    processed concurrently, each reading only its own columns.
    """

    def assign_keys(dimension: str) -> DataFrame:
        return _number_dimension_values(
            _extract_dimension_values(good, [dimension]), dimension
        )

    return map_concurrently(good.sparkSession, assign_keys, dimensions)


def build_dimension(good: DataFrame, dimension: str) -> DataFrame:
    """Build one dimension table, including its parent key, in a single pass over the lines."""
    dimensions = [dimension, *SPECS[dimension].foreign_keys.values()]
    values = _extract_dimension_values(good, dimensions)
    if len(dimensions) > 1:
        values = materialize(values.distinct(), "mentions")
    keyed_tables = map_concurrently(
        good.sparkSession, partial(_number_dimension_values, values), dimensions
    )
    return resolve_parent_keys(keyed_tables, dimension)


def resolve_parent_keys(keyed_tables: Warehouse, dimension: str) -> DataFrame:
    """Replace a dimension's parent names with foreign keys. Parents must be in ``keyed_tables``."""
    spec = SPECS[dimension]
    table = keyed_tables[dimension]
    for parent in spec.foreign_keys.values():
        table = resolve(table, keyed_tables, parent, spread_by=[spec.key])
    return table.select(*spec.columns)


def build_order_detail(good: DataFrame, dimensions: Warehouse) -> DataFrame:
    """Build one order line per item, keeping duplicates, with IDs from 1 in input order."""
    item_counts = good.select("line_id", export.item_count().alias("children"))
    return number_order_lines(
        resolve_item_keys(good, dimensions), first_id=1, sizes=item_counts
    )


def resolve_item_keys(good: DataFrame, dimensions: Warehouse) -> DataFrame:
    """Return the items with their ``CustomerID`` and ``ProductID``, null for unmatched names.

    Customers are resolved before the lists are exploded: once per line, not once per item.
    """
    lines = resolve(good, dimensions, "Customer", spread_by=["line_id"])
    items = export.extract_order_items(
        lines, "Name", "CustomerID", *export.ITEM_LIST_FIELDS
    )
    product_names = export.extract_order_items(good, "ProductName")
    return resolve(
        items, dimensions, "Product", spread_by=ITEM_ORDER, sample_from=product_names
    )


def number_order_lines(
    items: DataFrame, first_id: int, sizes: DataFrame | None = None
) -> DataFrame:
    """Convert resolved items to ``OrderDetail`` rows, numbered by line and then list position."""
    spec = SPECS["OrderDetail"]
    return number_exploded_rows(items, ITEM_ORDER, spec.key, first_id, sizes).select(
        *spec.columns
    )


def resolve(
    rows: DataFrame,
    tables: Warehouse,
    dimension: str,
    spread_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add the dimension's surrogate key to each row by name lookup, or null if unmatched."""
    ids = materialize_unless_broadcastable(
        resolve_ids_by_name(tables, dimension), "ids"
    )
    join_key = NAME_FIELDS[dimension]
    return lookup(
        rows, ids, join_key, spread_by=spread_by, how="left", sample_from=sample_from
    )


def name_parts() -> dict[str, Column]:
    """Split the ``Name`` column into ``FirstName`` and ``LastName``."""
    name = F.col("Name")
    return {
        "FirstName": text.substring_before(name, " "),
        "LastName": text.substring_after(name, " "),
    }


def _extract_dimension_values(good: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Select the identifying fields of dimensions in one hierarchy, per line or list position.

    Positions without a quantity or date are included. A valid line never has more products than
    categories, and positions past the last product have a null ``ProductName``.
    """
    fields = sorted(
        {field for dimension in dimensions for field in IDENTITY[dimension]}
    )
    if "ProductCategory" in fields:
        good = export.explode_lists(good, fields, export.length_of("ProductCategory"))
    return good.select(*fields)


def _number_dimension_values(mentions: DataFrame, dimension: str) -> DataFrame:
    fields = IDENTITY[dimension]
    distinct_values = (
        mentions.select(*fields).dropna(subset=NAME_FIELDS[dimension]).distinct()
    )
    keyed_table = number_rows(distinct_values, fields, SPECS[dimension].key)
    if dimension == "Customer":
        return keyed_table.withColumns(name_parts())
    if dimension == "Product":
        return keyed_table.withColumn(
            "ProductUnitPrice", F.col("ProductUnitPrice").cast("double")
        )
    return keyed_table
