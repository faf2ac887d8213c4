"""Schemas and foreign keys of the six sales tables.

The tables form a snowflake schema around the ``OrderDetail`` fact table::

    Region <- Country <- Customer <- OrderDetail -> Product -> ProductCategory

Order lines do not store a price; the amount is the quantity times the product's unit price.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import full_name
from tablewright.operators.constraints import TableSpec
from tablewright.operators.shaping import union_all

Warehouse = Mapping[str, DataFrame]

TABLES = (
    TableSpec("Region", {"RegionID": "bigint", "Region": "string"}),
    TableSpec(
        "Country",
        {"CountryID": "bigint", "Country": "string", "RegionID": "bigint"},
        {"RegionID": "Region"},
    ),
    TableSpec(
        "Customer",
        {
            "CustomerID": "bigint",
            "FirstName": "string",
            "LastName": "string",
            "Address": "string",
            "City": "string",
            "CountryID": "bigint",
        },
        {"CountryID": "Country"},
    ),
    TableSpec(
        "ProductCategory",
        {
            "ProductCategoryID": "bigint",
            "ProductCategory": "string",
            "ProductCategoryDescription": "string",
        },
    ),
    TableSpec(
        "Product",
        {
            "ProductID": "bigint",
            "ProductName": "string",
            "ProductUnitPrice": "double",
            "ProductCategoryID": "bigint",
        },
        {"ProductCategoryID": "ProductCategory"},
    ),
    TableSpec(
        "OrderDetail",
        {
            "OrderID": "bigint",
            "CustomerID": "bigint",
            "ProductID": "bigint",
            "OrderDate": "date",
            "QuantityOrdered": "bigint",
        },
        {"CustomerID": "Customer", "ProductID": "Product"},
    ),
)
SPECS = {spec.name: spec for spec in TABLES}
DIMENSIONS = ("Region", "Country", "Customer", "ProductCategory", "Product")

# The export field that holds each dimension's natural key.
NAME_FIELDS = {
    "Region": "Region",
    "Country": "Country",
    "Customer": "Name",
    "ProductCategory": "ProductCategory",
    "Product": "ProductName",
}


def natural_key(dimension: str) -> Column:
    """Return the dimension's natural key, aliased to its field name in the export."""
    field = NAME_FIELDS[dimension]
    key_col = (
        full_name("FirstName", "LastName") if dimension == "Customer" else F.col(field)
    )
    return key_col.alias(field)


def resolve_ids_by_name(tables: Warehouse, dimension: str) -> DataFrame:
    """Map each natural key of a dimension to its highest surrogate key.

    Natural keys are not unique, so joining directly to the dimension would duplicate fact rows.
    """
    key = SPECS[dimension].key
    return tables[dimension].groupBy(natural_key(dimension)).agg(F.max(key).alias(key))


def key_lookup(tables: Warehouse) -> DataFrame:
    """Build the ``resolve_ids_by_name`` mapping for all five dimensions as one lookup table.

    The output columns are ``dimension``, ``natural_key`` and ``surrogate_id``.
    """
    keys_df = union_all(
        tables[dimension].select(
            F.lit(dimension).alias("dimension"),
            natural_key(dimension).alias("natural_key"),
            F.col(SPECS[dimension].key).alias("id"),
        )
        for dimension in DIMENSIONS
    )
    return keys_df.groupBy("dimension", "natural_key").agg(
        F.max("id").alias("surrogate_id")
    )
