"""Customer activity metrics: gaps between orders and active customer counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_money
from tablewright.operators.joins import join_with_preaggregation, lookup
from tablewright.operators.sales import amounts
from tablewright.operators.sales.warehouse import Warehouse, natural_key
from tablewright.operators.shaping import compute_once, repeat_rows
from tablewright.runtime.scratch import materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14


def find_longest_order_gaps(order_lines: DataFrame, *measures: Column) -> DataFrame:
    """Return each customer's longest gap between consecutive order dates, the earliest on ties.

    The result has ``CustomerID``, the extra aggregates in ``measures``, ``LastOrderDate``, and the
    gap as ``PreviousOrderDate``, ``OrderDate`` and ``MaxDaysWithoutOrder``. A customer with a
    single order date has a gap of 0 on that date.

    Lines are aggregated to a set of dates per customer before the shuffle. The set's size is
    bounded by the date range regardless of line count, and sets merge in any order, so the same
    aggregate also works as streaming state with arbitrarily late data.
    """
    per_customer = order_lines.groupBy("CustomerID").agg(
        *measures, F.sort_array(F.collect_set("OrderDate")).alias("days")
    )
    dates = F.col("days")
    gap_days = F.transform(
        dates,
        lambda date, index: F.datediff(
            date, F.get(dates, F.greatest(index - 1, F.lit(0)))
        ),
    )
    max_gap = F.array_max("waits")
    gap_end = F.get(dates, F.array_position("waits", max_gap).cast("int") - 1)
    gaps = compute_once(
        per_customer.withColumn("waits", gap_days),
        LastOrderDate=F.array_max(dates),
        PreviousOrderDate=F.date_sub(gap_end, max_gap),
        OrderDate=gap_end,
        MaxDaysWithoutOrder=max_gap.cast("long"),
    )
    return gaps.drop("days", "waits")


def max_days_without_order(tables: Warehouse) -> DataFrame:
    """Return the order line that ended each customer's longest order gap, longest gap first.

    Gaps are measured between consecutive lines. A customer with one line has no gap. A customer
    whose k lines all share a date has k - 1 tied gaps of 0 days and gets a row for each.
    """
    gaps = find_longest_order_gaps(tables["OrderDetail"], F.count("*").alias("lines"))
    customers = lookup(
        tables["Customer"], tables["Country"], "CountryID", spread_by=["CustomerID"]
    )
    repeat_count = F.when(F.col("MaxDaysWithoutOrder") > 0, 1).otherwise(
        F.col("lines") - 1
    )
    customer_gaps = gaps.join(customers, "CustomerID").select(
        "CustomerID",
        "FirstName",
        "LastName",
        "Country",
        "OrderDate",
        "PreviousOrderDate",
        F.col("MaxDaysWithoutOrder").cast("double"),
        repeat_count.alias("copies"),
    )
    # Repeating and sorting each read their input twice, so materialize to avoid recomputing gaps.
    return (
        repeat_rows(materialize(customer_gaps, "gaps"), "copies", "CustomerID", "copy")
        .orderBy(F.desc("MaxDaysWithoutOrder"), F.desc("CustomerID"), "copy")
        .drop("copies", "copy")
    )


def overdue_customers(tables: Warehouse) -> DataFrame:
    """Return customers inactive for longer than their longest order gap, with their lifetime sales.

    Inactivity is measured up to the latest order date in the table. A line with a missing product
    still counts as activity on its date but adds no amount.
    """
    as_of_date = tables["OrderDetail"].agg(F.max("OrderDate")).scalar()
    lines = amounts.with_line_amounts(
        tables["OrderDetail"], amounts.select_product_prices(tables), how="left"
    )
    max_gap = F.col("MaxDaysWithoutOrder")
    return (
        find_longest_order_gaps(lines, F.sum("amount").alias("amount"))
        .withColumn("DaysSilent", F.datediff(as_of_date, "LastOrderDate").cast("long"))
        .filter((max_gap > 0) & (F.col("DaysSilent") > max_gap))
        .join(tables["Customer"], "CustomerID")
        .select(
            "CustomerID",
            natural_key("Customer"),
            "LastOrderDate",
            "DaysSilent",
            "MaxDaysWithoutOrder",
            F.coalesce(round_money("amount", 2), F.lit(0.0)).alias("Total"),
        )
    )


def estimate_active_customers(tables: Warehouse) -> DataFrame:
    """Count order lines and estimate distinct customers per region, by quarter and by year.

    Builds one HyperLogLog sketch per country and quarter, then unions the sketches into regions
    and years. The order lines are therefore scanned once and joined only to ``Customer``.
    """
    lines = tables["OrderDetail"].select(
        "CustomerID", amounts.quarter_start(), F.lit(1).alias("lines")
    )
    customer_countries = tables["Customer"].select("CustomerID", "CountryID")
    lines = join_with_preaggregation(lines, customer_countries, "CustomerID", ["lines"])
    sketches = (
        lines.groupBy("CountryID", "quarter_start")
        .agg(
            F.sum("lines").alias("lines"),
            F.hll_sketch_agg("CustomerID", _HLL_PRECISION).alias("customers"),
        )
        .join(tables["Country"], "CountryID")
        .join(tables["Region"], "RegionID")
        .withColumns(amounts.quarter_columns())
    )
    periods = F.array(F.col("Year").cast("string"), F.concat_ws("-", "Year", "Quarter"))
    return (
        sketches.withColumn("Period", F.explode(periods))
        .groupBy("Region", "Period")
        .agg(
            F.sum("lines").alias("LineCount"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "ActiveCustomers"
            ),
        )
    )
