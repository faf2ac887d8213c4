"""Helpers for starting streaming jobs with append or upsert sinks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.runtime import filesystem
from tablewright.sources.output import InputReplaced
from tablewright.sources.warehouse import WarehouseFolder
from tablewright.streaming.arrivals import with_line_ids
from tablewright.streaming.keyed_table import KeyedTable


@dataclass(frozen=True)
class StreamJob:
    """Handle to a started streaming query, with a reader for each of its results."""

    query: StreamingQuery
    readers: Mapping[str, Callable[[], DataFrame]]

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the named result."""
        return self.readers[name]()

    def wait(self) -> StreamJob:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()
        return self


class AppendSink(NamedTuple):
    """An append-only sink, defined by a per-batch transform and an output file format."""

    derive: Callable[[DataFrame], DataFrame]
    file_format: str = "parquet"


def start_query(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    result_names: Sequence[str],
    interval: str | None,
    origin: WarehouseFolder | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` on each micro-batch of new or updated rows.

    A batch may be replayed after a restart. With a trigger ``interval`` such as ``"1 minute"`` the
    query runs until stopped. Otherwise it processes the available data and terminates, which suits
    scheduled runs.

    ``result_names`` lists the folders that ``process_batch`` writes under ``output_dir``. The
    checkpoint is named after the first, so several jobs can share an output folder.

    ``origin`` is the source warehouse, if any. If it is overwritten, the query fails rather than
    continuing or resuming, because it would otherwise ingest the rewritten files as new rows.
    """
    spark = stream_df.sparkSession
    checkpoint = filesystem.join(output_dir, "_checkpoints", result_names[0])
    if not filesystem.exists(spark, checkpoint):
        # Without a checkpoint, batch IDs restart at 0 and would collide with existing output.
        for folder in (filesystem.join(output_dir, name) for name in result_names):
            if filesystem.exists(spark, folder):
                raise FileExistsError(
                    f"{folder} exists, but its checkpoint {checkpoint} does not"
                )
    if origin is not None:
        _pin_version(spark, checkpoint, origin.version)

    def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
        if origin is not None:
            origin.require_unchanged()
        process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(validate_and_process)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=checkpoint)


def append_results(
    lines_df: DataFrame,
    parse: Callable[[DataFrame], DataFrame],
    sinks: Mapping[str, AppendSink],
    output_dir: str,
    interval: str | None,
) -> StreamJob:
    """Parse each micro-batch of lines once and write it to multiple append-only sinks.

    Each batch overwrites its own subfolder, so replaying a batch is idempotent.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse(with_line_ids(batch_df, batch_id)).persist()
        try:
            for name, (transform, file_format) in sinks.items():
                folder = filesystem.join(output_dir, name, f"batch-{batch_id}")
                transform(parsed_df).write.format(file_format).mode("overwrite").save(
                    folder
                )
        finally:
            parsed_df.unpersist()

    def read_result(name: str) -> DataFrame:
        transform, file_format = sinks[name]
        spark = lines_df.sparkSession
        folder = filesystem.join(output_dir, name)
        existing_paths = [folder] if filesystem.exists(spark, folder) else []
        schema = transform(parse(lines_df)).schema
        return spark.read.load(
            existing_paths, file_format, schema, recursiveFileLookup=True
        )

    query = start_query(lines_df, write_batch, output_dir, list(sinks), interval)
    return StreamJob(query, {name: partial(read_result, name) for name in sinks})


def upsert_result(
    aggregate_df: DataFrame,
    name: str,
    keys: Sequence[str],
    output_dir: str,
    interval: str | None,
    origin: WarehouseFolder | None = None,
) -> StreamJob:
    """Upsert a streaming aggregate into a ``KeyedTable``, writing only changed rows."""
    path = filesystem.join(output_dir, name)
    table = KeyedTable(aggregate_df.sparkSession, path, keys, aggregate_df.schema)
    query = start_query(
        aggregate_df, table.upsert, output_dir, [name], interval, origin
    )
    return StreamJob(query, {name: table.read})


def _pin_version(spark: SparkSession, checkpoint: str, version: str) -> None:
    """Record the input version in a new checkpoint, or validate it against an existing one."""
    version_path = filesystem.join(checkpoint, "input-version")
    if not filesystem.exists(spark, version_path):
        filesystem.write_text(spark, version_path, version)
    elif filesystem.read_text(spark, version_path) != version:
        raise InputReplaced(
            f"{checkpoint} is of an earlier load; start in a new output folder"
        )
