"""On-disk layouts and readers for the six sales tables.

``LOADED_LAYOUT`` is written by the load job: folders ``Region`` to ``OrderDetail`` with the column
names that the operators use. ``STORED_LAYOUT`` describes the persistent tables that exports are
merged into: ``wh_region.parquet`` to ``wh_order_detail.parquet`` with snake-case columns.

A folder's manifest may list the *parts* of each table, including parts located in the upstream
folders it was derived from. This allows appending orders without copying existing data.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.constraints import TableSpec
from tablewright.operators.sales.warehouse import SPECS
from tablewright.operators.shaping import union_all
from tablewright.runtime import filesystem
from tablewright.sources.output import MANIFEST, InputReplaced, read_manifest


@dataclass(frozen=True)
class Layout:
    """Mapping from logical sales table and column names to their on-disk names."""

    specs: Mapping[str, TableSpec]
    suffix: str = ""

    def file_name(self, table: str) -> str:
        """Return the table's file name within the warehouse folder."""
        return self.specs[table].name + self.suffix

    def to_disk(self, table: str, df: DataFrame) -> DataFrame:
        """Rename columns to their on-disk names, leaving extra columns unchanged."""
        return df.withColumnsRenamed(
            dict(zip(SPECS[table].columns, self.specs[table].columns))
        )

    def from_disk(self, table: str, df: DataFrame) -> DataFrame:
        """Rename on-disk columns to their logical names; the inverse of ``to_disk``."""
        return df.withColumnsRenamed(
            dict(zip(self.specs[table].columns, SPECS[table].columns))
        )


_STORED_TABLES = {
    "Region": "wh_region",
    "Country": "wh_country",
    "Customer": "wh_customer",
    "ProductCategory": "wh_product_category",
    "Product": "wh_product",
    "OrderDetail": "wh_order_detail",
}
_STORED_COLUMNS = {
    "RegionID": "region_id",
    "Region": "region_name",
    "CountryID": "country_id",
    "Country": "country_name",
    "CustomerID": "customer_id",
    "FirstName": "first_name",
    "LastName": "last_name",
    "Address": "address",
    "City": "city",
    "ProductCategoryID": "product_category_id",
    "ProductCategory": "category_name",
    "ProductCategoryDescription": "category_description",
    "ProductID": "product_id",
    "ProductName": "product_name",
    "ProductUnitPrice": "product_unit_price",
    "OrderID": "order_id",
    "OrderDate": "order_date",
    "QuantityOrdered": "quantity_ordered",
}

LOADED_LAYOUT = Layout(SPECS)
STORED_LAYOUT = Layout(
    {
        table: TableSpec(
            _STORED_TABLES[table],
            {
                _STORED_COLUMNS[name]: sql_type
                for name, sql_type in spec.columns.items()
            },
            {
                _STORED_COLUMNS[name]: _STORED_TABLES[parent]
                for name, parent in spec.foreign_keys.items()
            },
        )
        for table, spec in SPECS.items()
    },
    suffix=".parquet",
)


class WarehouseFolder(Mapping[str, DataFrame]):
    """Sales tables in either layout, exposed with ``LOADED_LAYOUT`` table and column names.

    Tables are opened lazily, so only those that a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._folder = filesystem.qualify(spark, folder)
        self._opened: dict[str, DataFrame] = {}
        manifest = read_manifest(spark, folder)
        self._parts = manifest.get("parts", {})
        self._versions = manifest.get("versions", {})
        self.require_unchanged()
        self.version = self._versions[self._folder] = manifest["version"]

        stored_paths = (
            filesystem.join(folder, STORED_LAYOUT.file_name(table)) for table in SPECS
        )
        is_stored = manifest.get("stored") or any(
            filesystem.exists(spark, path) for path in stored_paths
        )
        self.layout = STORED_LAYOUT if is_stored else LOADED_LAYOUT

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            self._opened[table] = self.layout.from_disk(table, self._read(table))
        return self._opened[table]

    def __iter__(self) -> Iterator[str]:
        return iter(SPECS)

    def __len__(self) -> int:
        return len(SPECS)

    def as_on_disk(self) -> tuple[dict[str, DataFrame], list[TableSpec]]:
        """Return all six tables and their specs, using on-disk names."""
        specs = self.layout.specs
        return {specs[table].name: self._read(table) for table in self}, list(
            specs.values()
        )

    def locations(self, *tables: str) -> list[str]:
        """Return the paths of all parts of the given tables, defaulting to all six tables."""
        return [
            part if ":/" in part else filesystem.join(self._folder, part)
            for table in tables or self
            for part in self._parts.get(table, [self.layout.file_name(table)])
        ]

    def inputs(self) -> list[str]:
        """Return the input paths that a job must not overwrite: table parts and manifests."""
        return [
            *self.locations(),
            *[filesystem.join(path, MANIFEST) for path in self._versions],
        ]

    def require_unchanged(self) -> None:
        """Raise ``InputReplaced`` if this folder, or one it references, has been overwritten."""
        for folder, version in self._versions.items():
            if read_manifest(self.spark, folder)["version"] != version:
                raise InputReplaced(
                    f"the tables in {folder} are no longer those that were used"
                )

    def manifest_for(
        self, replaced: Mapping[str, str], added: Mapping[str, str]
    ) -> dict[str, Any]:
        """Build the manifest for a derived folder that replaces or appends to some tables.

        Both arguments map table names to paths within the derived folder.
        """
        parts = {table: self.locations(table) for table in self}
        parts |= {table: [path] for table, path in replaced.items()}
        parts |= {table: [*parts[table], path] for table, path in added.items()}
        versions = self._versions if len(replaced) < len(self) else {}
        return {
            "stored": self.layout is STORED_LAYOUT,
            "parts": parts,
            "versions": versions,
        }

    def _read(self, table: str) -> DataFrame:
        schema = self.layout.specs[table].schema
        return union_all(
            map(self.spark.read.schema(schema).parquet, self.locations(table))
        )
