"""Write the eleven standard sales reports, and compute control totals for each."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.sales import activity, amounts, reports
from tablewright.operators.sales.warehouse import Warehouse
from tablewright.operators.shaping import union_all
from tablewright.plans.sales_load import load_warehouse
from tablewright.runtime.concurrency import map_concurrently
from tablewright.sources.output import OutputFolder
from tablewright.sources.warehouse import WarehouseFolder

# Every report has exactly one of these measure columns, which is summed for its control total.
_MEASURES = ("Total", "CountryTotal", "MaxDaysWithoutOrder")


def report_sales(
    spark: SparkSession, warehouse: str, output: str, customer: str
) -> DataFrame:
    """Write the eleven sales reports under ``reports/``, and return control totals for each.

    ``customer`` is the full name used to filter the two single-customer reports. Each result row
    holds a report's row count and the exact sum of its measure, computed from the written output.
    """
    tables = WarehouseFolder(spark, warehouse)
    folder = OutputFolder(spark, output, inputs=tables.locations())
    return _write_reports(spark, tables, folder, customer)


def load_and_report(
    spark: SparkSession, source: str, output: str, customer: str
) -> DataFrame:
    """Load the six sales tables from an export, and write the eleven reports from them."""
    tables = load_warehouse(spark, source, output)
    return _write_reports(
        spark, tables, OutputFolder(spark, output, inputs=[source]), customer
    )


def _standard_reports(customer: str) -> dict[str, Callable[[Warehouse], DataFrame]]:
    return {
        "customer_order_lines": partial(reports.customer_order_lines, name=customer),
        "customer_total": partial(reports.customer_total, name=customer),
        "customer_totals": reports.customer_totals,
        "region_totals": reports.region_totals,
        "country_totals": reports.country_totals,
        "country_rank_in_region": reports.country_rank_in_region,
        "top_country_per_region": reports.top_country_per_region,
        "quarterly_customer_sales": reports.quarterly_customer_sales,
        "top_customers_per_quarter": reports.top_customers_per_quarter,
        "monthly_sales_rank": reports.monthly_sales_rank,
        "max_days_without_order": activity.max_days_without_order,
    }


def _write_reports(
    spark: SparkSession, tables: Warehouse, folder: OutputFolder, customer: str
) -> DataFrame:
    shared_tables = amounts.with_quarterly_sums(tables)
    report_builders = _standard_reports(customer)

    def write_report(name: str) -> DataFrame:
        return folder.write_table(
            f"reports/{name}", report_builders[name](shared_tables)
        )

    written = map_concurrently(spark, write_report, report_builders)
    return union_all(
        _compute_control_totals(name, report) for name, report in written.items()
    )


def _compute_control_totals(name: str, report: DataFrame) -> DataFrame:
    measure = next(column for column in report.columns if column in _MEASURES)
    total = F.sum(F.col(measure).cast("decimal(38,2)")).cast("double")
    return report.agg(
        F.lit(name).alias("report"),
        F.count("*").alias("row_count"),
        F.coalesce(total, F.lit(0.0)).alias("control_total"),
    )
