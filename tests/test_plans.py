"""Tests for the physical plan properties that jobs need to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.operators import joins
from tablewright.operators.sales import order_audits
from tablewright.queries import (
    gradebook,
    sales_load,
    sales_reports,
    sales_upkeep,
    students,
    variants,
)
from tablewright.runtime.sizing import get_shuffle_partitions

# The JVM does not JIT-compile methods above this size, which makes them several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(spark, awkward_dir, capsys):
    def get_plan(query, mode="simple"):
        df = query(spark, awkward_dir)
        capsys.readouterr()
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize(
    "query",
    [
        sales_load.read_sales_tsv,
        sales_reports.customer_order_lines,
        students.build_students,
        gradebook.build_roster,
        gradebook.impute_scores,
        gradebook.flag_grade_impact,
        variants.rare_damaging_variants,
    ],
)
def test_row_wise_queries_do_not_shuffle(explain, query):
    assert not re.search(r"\bExchange", explain(query))


@pytest.mark.parametrize(
    "query",
    [
        sales_upkeep.check_constraints,
        sales_reports.customer_totals,
        sales_reports.top_customers_per_quarter,
        sales_reports.max_days_without_order,
        sales_reports.category_rank_in_region,
        students.degree_averages,
        variants.gene_damage_ranking,
        variants.sample_damage_burden,
        variants.predictor_agreement,
    ],
)
def test_plans_avoid_single_partitions_cross_joins_and_python_udfs(
    explain, as_if_large, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|Pandas", explain(query)
    )


@pytest.mark.parametrize(
    "query",
    [
        sales_load.export_name_conflicts,
        sales_load.price_resolution_drift,
        variants.find_variants_batch,
        variants.info_type_drift,
        variants.rare_damaging_variants,
    ],
)
def test_lines_are_scanned_and_split_once(explain, configure, query):
    configure("spark.sql.debug.maxToStringFields", 1000)
    plan = explain(query)
    assert (plan.count("FileScan"), plan.count("split(line_text")) == (1, 1)


@pytest.mark.parametrize(
    "query",
    [
        sales_load.price_resolution_drift,
        students.degree_averages,
        gradebook.final_grades,
        gradebook.impute_scores,
        gradebook.flag_grade_impact,
        gradebook.infer_column_types,
        variants.rare_damaging_variants,
        variants.predictor_agreement,
    ],
)
def test_codegen_method_size_stays_below_jit_limit(explain, configure, query):
    configure("spark.sql.adaptive.enabled", False)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(query, "codegen"))
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_reports_prune_unused_columns(explain):
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", explain(sales_reports.region_totals, "formatted")
    )
    assert "customer_id:bigint,product_id:bigint,quantity_ordered:bigint" in scans
    assert "customer_id:bigint,country_id:bigint" in scans


def test_customer_id_filter_is_pushed_down_to_order_lines_scan(explain):
    plan = explain(sales_reports.customer_order_lines, "formatted")
    assert re.search(r"PushedFilters: .*In\(customer_id", plan)


def test_top_customers_per_quarter_uses_partial_window_group_limit(explain):
    assert re.search(
        r"WindowGroupLimit.*Partial", explain(sales_reports.top_customers_per_quarter)
    )


def test_only_customers_with_many_tied_gaps_are_repartitioned(explain, configure):
    configure("spark.sql.shuffle.partitions", 64)
    plan_lines = explain(sales_reports.max_days_without_order).splitlines()
    (shuffle_index,) = [
        i for i, line in enumerate(plan_lines) if "REPARTITION_BY_NUM" in line
    ]
    assert ", 64)" in plan_lines[shuffle_index] and "> 100000" in "".join(
        plan_lines[shuffle_index:]
    )


def test_order_line_hot_key_sampling_does_not_run_joins(
    spark, awkward_dir, as_if_large, monkeypatch
):
    sampled_inputs = []
    original_hot_keys = joins._hot_keys

    def spy_hot_keys(df, keys):
        sampled_inputs.append(
            (df.columns, df._jdf.queryExecution().optimizedPlan().toString())
        )
        return original_hot_keys(df, keys)

    monkeypatch.setattr(joins, "_hot_keys", spy_hot_keys)
    sales_load.sales_warehouse_load(spark, awkward_dir)
    plans = [plan for columns, plan in sampled_inputs if "OrderID" in columns]
    assert plans and not any("Join" in plan for plan in plans)


@pytest.mark.parametrize("growth", [2, 12])
def test_duplicate_detection_uses_one_partition_per_million_order_lines(
    spark, capsys, growth
):
    num_partitions = growth * get_shuffle_partitions(spark)
    columns = ["OrderID", "CustomerID", "ProductID", "OrderDate", "QuantityOrdered"]
    lines_df = spark.range(num_partitions * 1_000_000).withColumns(
        dict.fromkeys(columns, F.col("id"))
    )
    order_audits.find_duplicate_lines(lines_df).explain()
    _, shuffle, before_shuffle = re.split(r"(Exchange .*)", capsys.readouterr().out)
    assert f", {num_partitions})" in shuffle and "Aggregate" not in before_shuffle
