"""Tests for the generic operators, checked against pure Python reference implementations."""

import random
import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tablewright.operators import as_of, constraints, dependencies
from tablewright.operators.components import connected_components
from tablewright.operators.constraints import TableSpec
from tablewright.operators.inference import infer_column_types
from tablewright.operators.joins import join_with_preaggregation, lookup
from tablewright.operators.numbering import (
    number_exploded_rows,
    number_rows,
    rank_rows,
    running_total,
)
from tablewright.operators.shaping import repeat_rows, compute_summary_rows
from tablewright.runtime.concurrency import map_concurrently, run_concurrently
from tests.awkward_data import make_df
from tests.brute_force import compute_dependency_metrics, highest_connected
from tests.comparison import rows_of

PARENT_CHILD_SPECS = [
    TableSpec("parent", {"id": "bigint", "name": "string"}),
    TableSpec(
        "child", {"child_id": "bigint", "parent_id": "bigint"}, {"parent_id": "parent"}
    ),
    TableSpec("toy", {"toy_id": "bigint", "owner": "bigint"}, {"owner": "child"}),
]


def create_parent_child_tables(spark, *rows_per_table):
    return {
        spec.name: make_df(spark, spec.schema, rows)
        for spec, rows in zip(PARENT_CHILD_SPECS, rows_per_table)
    }


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    words = [f"{number:x}" for number in random.Random(0).sample(range(10**6), 5000)]
    df = make_df(spark, "word string", [(word,) for word in words])
    numbered_df = number_rows(df, [F.desc("word")], "id", first=1 << 40)
    assert rows_of(numbered_df) == list(
        enumerate(sorted(words, reverse=True), start=1 << 40)
    )
    assert get_max_partition_size(numbered_df) < len(words) / 4


def test_running_totals_carry_across_partitions(spark, as_if_large):
    weights = [random.Random(key).randrange(-3, 50) for key in range(2000)]
    df = make_df(spark, "key bigint, weight bigint", list(enumerate(weights)))
    totals_df = running_total(df, ["key"], "weight", "before", first=7)
    assert rows_of(totals_df) == list(
        zip(range(2000), weights, accumulate(weights, initial=7))
    )


@pytest.mark.parametrize("sizes_given", [False, True])
def test_exploded_rows_are_numbered_in_order_for_any_parent_id(
    spark, as_if_large, sizes_given
):
    parent_ids = [
        -(1 << 63),
        -1025,
        -1024,
        -1,
        *range(0, 30_000, 7),
        1 << 40,
        (1 << 63) - 1,
    ]
    sizes = [(parent_id, parent_id % 4) for parent_id in parent_ids]
    children = [
        (parent_id, position) for parent_id, size in sizes for position in range(size)
    ]
    numbered_df = number_exploded_rows(
        make_df(spark, "parent bigint, place bigint", children[::-1]),
        ["parent", "place"],
        "id",
        first=100,
        sizes=(
            make_df(spark, "parent bigint, children bigint", sizes)
            if sizes_given
            else None
        ),
    )
    assert rows_of(numbered_df) == [
        (i, *child) for i, child in enumerate(children, start=100)
    ]
    assert get_max_partition_size(numbered_df) < len(children) / 3


def test_tied_rows_share_rank_and_leave_gaps(spark, as_if_large):
    scores = [key % 7 if key % 3 else 0 for key in range(300)]
    df = make_df(spark, "key bigint, score bigint", list(enumerate(scores)))
    expected = [
        (k, s, 1 + sum(other > s for other in scores)) for k, s in enumerate(scores)
    ]
    assert rows_of(rank_rows(df, "score", "key", "rank")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN nullif(id % 50, 0) END AS key"
    fact_df = spark.range(20_000).selectExpr(key_expr, "id")
    dim_df = spark.range(0, 40, 2).selectExpr("id AS key", "id * 10 AS detail")
    salted_df = lookup(fact_df, dim_df, "key", spread_by=["id"], how=how)
    assert rows_of(salted_df) == rows_of(fact_df.join(dim_df, "key", how))


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, configure, hot_key
):
    configure("spark.sql.shuffle.partitions", 32)
    fact_df = spark.range(300_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id) AS key", "id"
    )
    joined_df = lookup(
        fact_df, spark.range(300_000).toDF("key"), "key", spread_by=["id"], how="left"
    )
    assert get_max_partition_size(joined_df) < 2 * 300_000 / 32


@pytest.mark.parametrize("sampled_key", ["id", "5L", "bigint(NULL)"])
def test_lookup_is_correct_with_unrepresentative_sample(
    spark, as_if_large, sampled_key
):
    fact_df = spark.range(3000).selectExpr("id % 10 AS key", "id")
    dim_df = spark.range(8).toDF("key")
    sample_df = spark.range(100_000).selectExpr(f"{sampled_key} AS key")
    joined_df = lookup(fact_df, dim_df, "key", spread_by=["id"], sample_from=sample_df)
    assert rows_of(joined_df) == rows_of(fact_df.join(dim_df, "key"))


def test_hot_key_is_preaggregated_before_shuffle_join(spark, as_if_large):
    fact_df = spark.range(10_000).selectExpr(
        "least(id, 1) AS key", "id % 2 AS kind", "id AS amount"
    )
    dim_df = make_df(spark, "key bigint, label string", [(1, "hot")])
    joined_df = join_with_preaggregation(fact_df, dim_df, "key", ["amount"])
    assert rows_of(joined_df) == [(1, 0, 24_995_000, "hot"), (1, 1, 25_000_000, "hot")]


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_as_of_join_matches_latest_preceding_marker_per_group(
    spark, as_if_large, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(as_of, "_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(0)
    rows = [(rng.choice("aaabc"), position) for position in range(-9000, 200_000, 41)]
    markers = [(*row, f"mark{row[1]}") for row in rng.sample(rows, 40) if row[0] != "c"]
    joined_df = as_of.join_as_of(
        make_df(spark, "file string, place bigint", rows),
        make_df(spark, "file string, place bigint, label string", markers),
        group="file",
        position="place",
    )

    def get_latest_label(file, position):
        preceding = [
            marker for marker in markers if marker[0] == file and marker[1] < position
        ]
        return max(preceding)[2] if preceding else None

    assert rows_of(joined_df) == [
        (*row, get_latest_label(*row)) for row in sorted(rows)
    ]
    if not broadcast_bytes:
        assert get_max_partition_size(joined_df) < len(rows) / 3


def test_summary_rows_are_returned_even_for_empty_input(spark):
    summaries = [{"name": F.lit(name), "most": F.max(name)} for name in ("id", "minus")]
    df = spark.range(3).withColumn("minus", -F.col("id"))
    assert rows_of(compute_summary_rows(df, summaries)) == [("id", 2), ("minus", 0)]
    assert rows_of(compute_summary_rows(df.limit(0), summaries)) == [
        ("id", None),
        ("minus", None),
    ]


def test_repeat_rows_distributes_copies_across_partitions(spark):
    df = make_df(spark, "key bigint, copies bigint", [(1, 0), (2, 1), (3, 5_000_001)])
    repeated_df = repeat_rows(df, "copies", "key", "copy")
    counts_df = repeated_df.groupBy("key").agg(F.count("*"), F.sum("copy"))
    assert rows_of(counts_df) == [(2, 1, 1), (3, 5_000_001, 5_000_001 * 5_000_002 // 2)]
    if spark.sparkContext.defaultParallelism > 1:
        assert get_max_partition_size(repeated_df) < 4_000_000


@pytest.mark.parametrize("shape", ["rising chain", "shuffled chain", "star and scraps"])
def test_connected_components(spark, shape):
    rng = random.Random(shape)
    nodes = list(range(-10, 1000))
    if shape == "star and scraps":
        edges = [(0, node) for node in nodes[:300]] + [
            tuple(rng.sample(nodes, 2)) for _ in range(400)
        ]
    else:
        order = rng.sample(nodes, len(nodes)) if shape == "shuffled chain" else nodes
        edges = list(zip(order, order[1:]))
    components_df = connected_components(
        make_df(spark, "one bigint, other bigint", edges)
    )
    expected = highest_connected(nodes, edges)
    assert rows_of(components_df) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_counts_constraint_violations(spark):
    keys = [1, 1, 1, -64, -64, 63, 64, None]
    tables = create_parent_child_tables(
        spark,
        [(key, None if key == 63 else "x") for key in keys],
        [(1, 1), (2, 5), (3, 5), (4, None)],
        [(1, 2), (2, 9)],
    )
    counts = {
        row[:3]: row[3]
        for row in rows_of(constraints.check_constraints(tables, PARENT_CHILD_SPECS))
    }
    assert len(counts) == 11
    assert +Counter(counts) == {
        ("parent", "not_null", "id"): 1,
        ("parent", "not_null", "name"): 1,
        ("parent", "primary_key", "id"): 3,
        ("child", "not_null", "parent_id"): 1,
        ("child", "foreign_key", "parent_id"): 2,
        ("toy", "foreign_key", "owner"): 1,
    }
    with pytest.raises(
        constraints.ConstraintViolation, match="parent.id breaks primary_key in 3"
    ):
        constraints.require_constraints(tables, PARENT_CHILD_SPECS)


def test_cascade_delete_removes_descendants_and_keeps_existing_orphans(spark):
    tables = create_parent_child_tables(
        spark,
        [(1, "gone"), (2, "stays"), (3, None)],
        [(10, 1), (20, 2), (30, 99)],
        [(100, 10), (200, 20), (300, 30)],
    )
    predicates = {"parent": F.col("name") == "gone"}
    first_run = constraints.cascade_delete(tables, PARENT_CHILD_SPECS, predicates)
    second_run = constraints.cascade_delete(first_run, PARENT_CHILD_SPECS, predicates)
    expected = [[(2, "stays"), (3, None)], [(20, 2), (30, 99)], [(200, 20), (300, 30)]]
    assert (
        list(map(rows_of, first_run.values()))
        == list(map(rows_of, second_run.values()))
        == expected
    )


def test_column_types_widen_and_default_to_int(spark):
    rows = [("1", "1.1", "1.1", "1.1", None), ("2", "2.2", "2", "234x", "")]
    df = make_df(spark, "a string, b string, c string, d string, e.f string", rows)
    types_df = infer_column_types(df).select("column_name", "inferred_type")
    assert dict(rows_of(types_df)) == {
        "a": "int",
        "b": "float",
        "c": "float",
        "d": "str",
        "e.f": "int",
    }


@pytest.mark.parametrize(
    ("row_count", "columns_read"), [(0, [4]), (10, [4]), (15, [3, 4]), (100, [2] * 6)]
)
def test_dependency_profiling_batches_fewer_column_pairs_as_row_count_grows(
    spark, configure, monkeypatch, capsys, row_count, columns_read
):
    configure("spark.sql.shuffle.partitions", 1)
    monkeypatch.setattr(dependencies, "_VALUE_PAIRS_PER_TASK", 60)
    columns = ["a", "b", "c", "d"]
    choice = random.Random(1).choice
    rows = [
        (
            str(i % 6),
            str(i % 3),
            choice(["", " ", None]),
            choice(["18", "18.0", "x", "X"]),
        )
        for i in range(row_count)
    ]
    df = make_df(spark, "a string, b string, c string, d string", rows)
    profile_df = dependencies.profile_functional_dependencies(df, columns)
    profile_df.explain("formatted")
    scans = re.findall(r"ReadSchema: struct<(.*)>", capsys.readouterr().out)
    assert sorted(scan.count(":string") for scan in scans) == columns_read
    assert rows_of(profile_df) == compute_dependency_metrics(rows, columns)


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    assert map_concurrently(spark, sc.getLocalProperty, ["owner"]) == {
        "owner": "caller"
    }
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
