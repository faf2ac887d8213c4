"""Helpers for reshaping DataFrames and controlling partitioning and expression evaluation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.runtime.sizing import (
    get_core_count,
    estimated_bytes,
    get_shuffle_partitions,
)

_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10
_COPIES_PER_CHUNK = 100_000


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it resolves even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def sum_by(
    rows: DataFrame, keys: Sequence[Column | str], measures: Sequence[str]
) -> DataFrame:
    """Group by ``keys`` and sum each measure, keeping its column name."""
    return rows.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def compute_summary_rows(
    rows: DataFrame, summaries: Iterable[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row per mapping of column names to aggregates, in a single pass.

    This produces a row of statistics for each column of a table without unpivoting it. Every
    summary row is returned even when the input is empty.
    """
    structs = [
        F.struct(*[aggregate.alias(name) for name, aggregate in summary.items()])
        for summary in summaries
    ]
    return rows.agg(F.array(*structs).alias("summaries")).select(
        F.inline_outer("summaries")
    )


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each exactly once per row.

    After a plain ``withColumns``, Spark inlines an expression into every filter that references
    the column, and may re-evaluate it for each row of a later ``explode``. Passing the values
    through a single-row generator prevents both and remains compatible with codegen.
    """
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    computed = F.struct(*map(quoted, columns))
    return rows.withColumns(columns).select(
        *passthrough_cols, F.inline(F.array(computed))
    )


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a table across the cores if it is too small for the scan to parallelise.

    Highly compressed text is expensive to parse for its size. Larger tables are not shuffled.
    """
    size_bytes = estimated_bytes(rows)
    num_cores = get_core_count(rows.sparkSession)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions <= 1 or size_bytes >= num_cores * _MIN_FILE_SPLIT_BYTES // 2:
        return rows
    return rows.repartition(num_partitions, unique_key)


def repeat_rows(
    rows: DataFrame, count_col: str, key: str, copy_number_col: str
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies in ``copy_number_col``.

    Rows with a high count are split into chunks and repartitioned across all tasks, so a single
    row can expand to billions. The remaining rows are not shuffled.
    """
    count = F.col(count_col)
    chunk_start = F.col("_first_copy")
    low_count_df = rows.filter(count.between(1, _COPIES_PER_CHUNK)).withColumn(
        "_first_copy", F.lit(1)
    )
    chunks_df = (
        rows.filter(count > _COPIES_PER_CHUNK)
        .withColumn(
            "_first_copy",
            F.explode(F.sequence(F.lit(1), count, F.lit(_COPIES_PER_CHUNK))),
        )
        .repartition(get_shuffle_partitions(rows.sparkSession), key, "_first_copy")
    )
    copy_numbers = F.sequence(
        chunk_start, F.least(chunk_start + (_COPIES_PER_CHUNK - 1), count)
    )
    return (
        low_count_df.unionByName(chunks_df)
        .withColumn(copy_number_col, F.explode(copy_numbers))
        .drop("_first_copy")
    )
