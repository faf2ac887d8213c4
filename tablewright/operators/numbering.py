"""Consecutive row numbers, running totals and ranks over a whole table, without a global window.

Each operator partitions the ordered rows, computes a result within each partition, and adds the
cumulative offset of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.joins import lookup
from tablewright.runtime.scratch import checkpoint

# monotonically_increasing_id stores the row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1
# Each block covers a range of 2^10 consecutive parent IDs.
_BLOCK_BITS = 10


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], name: str, first: int = 1
) -> DataFrame:
    """Prepend a row number column starting at ``first``. ``order_by`` must have no ties."""
    sorted_df = _range_partition_and_sort(df, order_by)
    row_number = _partition_offset(sorted_df, F.count("*"), first) + F.col("_place")
    return sorted_df.select(row_number.alias(name), *df.columns)


def running_total(
    df: DataFrame,
    order_by: Sequence[Column | str],
    weight: str,
    name: str,
    first: int = 0,
) -> DataFrame:
    """Append ``first`` plus the sum of the integer ``weight`` column over all preceding rows.

    ``order_by`` must have no ties.
    """
    sorted_df = _range_partition_and_sort(df, order_by)
    local_total = F.sum(weight).over(
        Window.partitionBy("_range").orderBy("_place")
    ) - F.col(weight)
    global_total = _partition_offset(sorted_df, F.sum(weight), first) + local_total
    return sorted_df.select(*df.columns, global_total.alias(name))


def number_exploded_rows(
    children_df: DataFrame,
    order_by: Sequence[str],
    name: str,
    first: int = 1,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Number rows exploded from arrays like ``number_rows``, at the cost of one hash shuffle.

    ``order_by`` must start with the integer ID of the parent row that held the array. Parents with
    adjacent IDs form a block, which is small regardless of the data, so only the block sizes need
    a global sort. The child rows are neither sampled nor checkpointed.

    ``sizes`` contains the parent ID and its ``children`` count. Pass it when it is cheaper to
    compute than ``children_df``, which is otherwise evaluated twice.
    """
    parent_key = order_by[0]
    if sizes is None:
        sizes = children_df.select(parent_key, F.lit(1).alias("children"))
    block_id = F.shiftright(parent_key, _BLOCK_BITS).alias("_block")
    block_sizes_df = sizes.groupBy(block_id).agg(F.sum("children").alias("_size"))
    block_offsets_df = running_total(
        block_sizes_df, ["_block"], "_size", "_start", first
    )

    row_offset = (
        F.row_number().over(Window.partitionBy("_block").orderBy(*order_by)) - 1
    )
    return (
        children_df.select("*", block_id)
        .withColumn("_place", row_offset)
        .join(block_offsets_df, "_block")
        .select((F.col("_start") + F.col("_place")).alias(name), *children_df.columns)
    )


def rank_rows(df: DataFrame, measure: str, unique_key: str, name: str) -> DataFrame:
    """Append each row's rank by descending ``measure``, as in SQL ``RANK``.

    ``measure`` must not be null.
    """
    numbered_df = number_rows(df, [F.desc(measure), unique_key], "_position")
    ranks_df = numbered_df.groupBy(measure).agg(F.min("_position").alias(name))
    return lookup(numbered_df, ranks_df, measure, spread_by=["_position"]).select(
        *df.columns, name
    )


def next_id(df: DataFrame, key: str) -> int:
    """Return the maximum key plus 1, or 1 for an empty table."""
    return (df.agg(F.max(key)).first()[0] or 0) + 1


def _range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range partition and sort, adding a partition ID (``_range``) and 0-based offset (``_place``).

    Range boundaries are resampled on every execution of a plan, so the result is checkpointed:
    partition sizes and row numbers must be computed from the same partitions.
    """
    row_offset = F.monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return checkpoint(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_range": F.spark_partition_id(), "_place": row_offset})
    )


def _partition_offset(sorted_df: DataFrame, size_expr: Column, first: int) -> Column:
    """Return ``first`` plus the sizes of all preceding partitions. Collects one row per partition."""
    preceding_ids = range(sorted_df.rdd.getNumPartitions() - 1)
    sizes = (
        dict(sorted_df.groupBy("_range").agg(size_expr).collect())
        if preceding_ids
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in preceding_ids), initial=first
    )
    return F.get(array_literal(offsets, "bigint"), "_range")
