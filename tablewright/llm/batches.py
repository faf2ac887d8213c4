"""Run NumPy and Arrow code inside Spark tasks, on batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from tablewright.llm.arrays import list_lengths, run_offsets, slice_by_size
from tablewright.operators.shaping import compute_once
from tablewright.runtime.shipping import ship_package
from tablewright.runtime.sizing import get_shuffle_partitions

_RESULT_COLUMN = "_tablewright_result"
# Fixed per-row overhead, so that a batch of empty rows is also bounded.
_ROW_SIZE = 16
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def sanitize_utf8(name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def text_bytes(name: str = "text") -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def row_key() -> Column:
    """Build a non-null join key that distinguishes documents even with null or duplicate IDs."""
    # Make the hash nullable to match its type when read back from Parquet. Otherwise the join
    # needs a cast, which would make Spark reshuffle rows that are already partitioned.
    return F.struct(
        "doc_id", F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash")
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    func: Callable[[pa.Array], pa.StructArray],
    schema: str,
    piece_size: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to the values of ``source``.

    Only ``source`` is serialized to Python. ``func`` receives about ``piece_size`` bytes or list
    elements at a time, always in whole rows, and returns one struct per row. Each row is evaluated
    once, even if a downstream filter uses the new columns.
    """
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            for row_slice in slice_by_size(
                _estimate_row_sizes(values) + _ROW_SIZE, piece_size
            ):
                yield func(values[row_slice]).cast(arrow_type)

    return (
        compute_once(
            df, **{_RESULT_COLUMN: F.arrow_udf(compute_columns, output_schema)(source)}
        )
        .withColumns(
            {name: F.col(_RESULT_COLUMN)[name] for name in output_schema.names}
        )
        .drop(_RESULT_COLUMN)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    piece_size: int = 1 << 20,
) -> DataFrame:
    """Map each batch of about ``piece_size`` bytes to the columns returned by ``func``."""

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                _estimate_row_sizes(batch.to_struct_array()) + _ROW_SIZE, piece_size
            ):
                yield batch[row_slice]

    return _map_in_arrow(df, rebatch, func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    piece_size: int = 1 << 20,
) -> DataFrame:
    """Like ``map_batches``, but each batch holds complete groups, sorted by their integer ``keys``.

    Small groups are batched into one call to ``func``. The caller must bound the group size.
    """

    def rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_offsets = run_offsets(*[batch[key].to_numpy() for key in keys])
            sizes = np.add.reduceat(
                _estimate_row_sizes(batch.to_struct_array()) + _ROW_SIZE,
                group_offsets[:-1],
            )
            group_slices = slice_by_size(sizes, piece_size)
            *complete, last = (
                batch[group_offsets[s.start] : group_offsets[s.stop]]
                for s in group_slices
            )
            yield from complete
            pending = [last]
        yield from pending

    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return _map_in_arrow(partitioned.sortWithinPartitions(*keys), rebatch, func, schema)


def _map_in_arrow(
    df: DataFrame, rebatch: Callable, func: Callable, schema: str
) -> DataFrame:
    _prepare_session(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def compute_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch(batches):
            yield pa.record_batch(func(batch)).select(arrow_schema.names).cast(
                arrow_schema
            )

    return df.mapInArrow(compute_rows, output_schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless already configured.

    Each batch is copied several times, off-heap in the JVM and in Python, and neither releases that
    memory. At Spark's default of 64 MB this adds hundreds of megabytes per core.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _estimate_row_sizes(values: pa.Array) -> np.ndarray:
    """Estimate each row's size as its number of string bytes plus list elements."""
    if pa.types.is_struct(values.type):
        return sum(map(_estimate_row_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        return list_lengths(values).astype(np.int64)
    if values.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    return np.zeros(len(values), np.int64)
