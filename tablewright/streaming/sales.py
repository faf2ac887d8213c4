"""Streaming jobs for sales export lines and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_money
from tablewright.operators.sales import export, reports
from tablewright.operators.sales.activity import find_longest_order_gaps
from tablewright.operators.shaping import sum_by, union_all
from tablewright.runtime import filesystem
from tablewright.sources.warehouse import WarehouseFolder
from tablewright.streaming.arrivals import stream_files
from tablewright.streaming.jobs import (
    AppendSink,
    StreamJob,
    append_results,
    start_query,
    upsert_result,
)
from tablewright.streaming.keyed_table import KeyedTable

ITEMS = "items"
REJECTED_LINES = "quarantine/lines"
REGION_SALES = "region_sales"
ORDER_GAPS = "order_gaps"

_ITEM_FIELDS = (
    "Name",
    "Country",
    "ProductName",
    "ProductCategory",
    "ProductUnitPrice",
    "OrderDate",
    "QuantityOrdered",
)
_REGION_QUARTER = ["Region", "Year", "Quarter"]
_REGION_SALES_SCHEMA = (
    "Region string, Year bigint, Quarter string, LineCount bigint, amount decimal(38,4)"
)


def ingest_export(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Parse incoming export lines into typed ``items`` and quarantine invalid lines."""
    sinks = {
        ITEMS: AppendSink(_extract_order_items),
        REJECTED_LINES: AppendSink(export.rejected_lines),
    }
    parse = partial(export.check_lines, fields=_ITEM_FIELDS)
    return append_results(lines_df, parse, sinks, output_dir, interval)


def track_region_sales(
    warehouse: WarehouseFolder, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain ``region_sales``, the line count and sales total per region and quarter.

    Each micro-batch is aggregated by the batch report, which handles customer and product skew,
    and added to the totals preceding that batch. Totals are stored exactly and rounded on read.
    """
    order_lines_df = _stream_order_lines(warehouse)
    spark = order_lines_df.sparkSession
    path = filesystem.join(output_dir, REGION_SALES)
    totals_table = KeyedTable(
        spark, path, _REGION_QUARTER, _REGION_SALES_SCHEMA, snapshot_every=1
    )
    dimensions = {
        name: warehouse[name] for name in ("Product", "Customer", "Country", "Region")
    }

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = reports.quarterly_region_amounts(
            {**dimensions, "OrderDetail": batch_df}
        )
        combined_df = batch_totals_df.unionByName(totals_table.read(before=batch_id))
        totals_table.upsert(
            sum_by(combined_df, _REGION_QUARTER, ["LineCount", "amount"]), batch_id
        )

    def read_rounded_totals() -> DataFrame:
        return (
            totals_table.read()
            .withColumn("Total", round_money("amount", 2))
            .drop("amount")
        )

    query = start_query(
        order_lines_df,
        update_totals,
        output_dir,
        [REGION_SALES],
        interval,
        origin=warehouse,
    )
    return StreamJob(query, {REGION_SALES: read_rounded_totals})


def track_order_gaps(
    warehouse: WarehouseFolder, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain ``order_gaps``, the longest gap for each customer with two or more order dates.

    Late data can split an existing gap, so the state holds each customer's set of order dates.
    """
    gaps_df = find_longest_order_gaps(_stream_order_lines(warehouse)).drop(
        "LastOrderDate"
    )
    gaps_df = gaps_df.filter(F.col("MaxDaysWithoutOrder") > 0)
    return upsert_result(
        gaps_df, ORDER_GAPS, ["CustomerID"], output_dir, interval, origin=warehouse
    )


def _stream_order_lines(warehouse: WarehouseFolder) -> DataFrame:
    schema = warehouse.layout.specs["OrderDetail"].schema
    streams = [
        stream_files(warehouse.spark, path, schema)
        for path in warehouse.locations("OrderDetail")
    ]
    return warehouse.layout.from_disk("OrderDetail", union_all(streams))


def _extract_order_items(checked: DataFrame) -> DataFrame:
    return export.extract_order_items(
        export.filter_valid_lines(checked), *_ITEM_FIELDS, "file_name"
    )
