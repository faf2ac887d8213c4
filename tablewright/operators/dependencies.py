"""Profile functional dependencies to find lossless decompositions of a wide table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.shaping import sum_by, union_all
from tablewright.runtime.scratch import materialize
from tablewright.runtime.sizing import get_core_count

_MEASURES = ["value_count", "conflicting_values", "violating_items"]
_VALUE_PAIRS_PER_TASK = 2_000_000


def profile_functional_dependencies(
    rows: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Measure how well ``determinant -> dependent`` holds for each ordered pair of string columns.

    ``value_count`` is the number of distinct determinant values, ``conflicting_values`` is how many
    of them map to multiple dependent values, and ``violating_items`` is the minimum number of rows
    to remove for the dependency to hold. Each unordered pair is counted once for both directions,
    and map-side aggregation prevents frequent values from causing skew.

    The input is materialized to scratch storage once. Larger inputs use fewer column pairs per
    aggregation, down to one, and each aggregation reads only the columns it needs.
    """
    materialized_df = materialize(rows.select(*dict.fromkeys(columns)), "profiled")
    pairs = list(combinations(columns, 2))
    ordered_pairs = [
        pair for left, right in pairs for pair in ((left, right), (right, left))
    ]
    batch_size = _max_pairs_per_aggregation(materialized_df)
    batch_dfs = [
        _aggregate_by_determinant(
            materialized_df, pairs[start : start + batch_size], first_id=2 * start
        )
        for start in range(0, len(pairs), batch_size)
    ]
    all_pairs_df = rows.sparkSession.range(len(ordered_pairs), numPartitions=1)
    all_pairs_df = all_pairs_df.withColumns(dict.fromkeys(_MEASURES, F.lit(0)))
    pair_names = F.get(
        array_literal(ordered_pairs, "array<string>"), F.col("id").cast("int")
    )
    return sum_by(union_all([all_pairs_df, *batch_dfs]), ["id"], _MEASURES).select(
        pair_names[0].alias("determinant"),
        pair_names[1].alias("dependent"),
        *_MEASURES,
        (F.col("violating_items") == 0).alias("holds"),
    )


def _max_pairs_per_aggregation(rows: DataFrame) -> int:
    """Return how many column pairs fit in one aggregation, assuming all rows are distinct."""
    spark = rows.sparkSession
    num_tasks = min(
        get_core_count(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    return max(1, num_tasks * _VALUE_PAIRS_PER_TASK // max(1, rows.count()))


def _aggregate_by_determinant(
    rows: DataFrame, pairs: Sequence[tuple[str, str]], first_id: int
) -> DataFrame:
    """Compute the measures per determinant value. A pair's two directions get consecutive IDs."""
    pair_structs = [
        F.struct(F.col(left).alias("one"), F.col(right).alias("other"))
        for left, right in pairs
    ]
    counts_df = (
        rows.select(F.posexplode(F.array(*pair_structs)))
        .groupBy("pos", "col.one", "col.other")
        .count()
        .select(
            "pos", "count", F.posexplode(F.array("one", "other")).alias("way", "value")
        )
    )
    grouped = counts_df.groupBy(
        (first_id + 2 * F.col("pos") + F.col("way")).alias("id"), "value"
    )
    return grouped.agg(
        F.lit(1).alias("value_count"),
        (F.count("*") > 1).cast("int").alias("conflicting_values"),
        (F.sum("count") - F.max("count")).alias("violating_items"),
    ).drop("value")
