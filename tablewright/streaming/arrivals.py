"""Streaming file sources that monitor folders for new files."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.runtime import filesystem
from tablewright.runtime.sizing import get_core_count
from tablewright.sources.tables import LINES_SCHEMA
from tablewright.sources.text_files import relative_file_name, raise_if_gzip

# Process a backlog in micro-batches sized to the cluster, to limit reprocessing after a restart.
_BATCH_BYTES_PER_CORE = 256 << 20
# By default Spark silently skips a file that arrives with a modification time over a week old.
_MAX_FILE_AGE = "36500d"
# Size of the line ID range reserved for each micro-batch of text files.
_IDS_PER_BATCH = 10**12
_SPLIT_START_COLUMN = "split_start"


def stream_files(
    spark: SparkSession, location: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Stream rows from every file that arrives in a folder, or from a single file once."""
    path = str(location)
    if filesystem.is_file(spark, path):
        # The file source accepts only folders and globs, so wrap the file name in a brace glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxBytesPerTrigger", _BATCH_BYTES_PER_CORE * get_core_count(spark))
        .option("maxFileAge", _MAX_FILE_AGE)
        .load(path)
    )


def stream_lines(
    spark: SparkSession, location: str, text_files: bool = False
) -> DataFrame:
    """Stream a line table, or lines from plain or gzip files if ``text_files`` is set.

    Lines from text files have a null ``line_id`` until ``with_line_ids`` is applied to their batch.
    """
    if not text_files:
        return stream_files(spark, location, LINES_SCHEMA)
    lines_df = stream_files(spark, location, "line_text string", "text").select(
        F.lit(None).cast("long").alias("line_id"),
        relative_file_name(spark, location),
        "line_text",
        F.col("_metadata.file_block_start").alias(_SPLIT_START_COLUMN),
    )
    return lines_df.withColumn("line_text", raise_if_gzip("line_text"))


def with_line_ids(batch_df: DataFrame, batch_id: int) -> DataFrame:
    """Convert a ``stream_lines`` micro-batch to a line table, assigning IDs to text file lines.

    IDs are sequential from ``batch_id * 10**12 + 1``, in file order. A replayed batch contains the
    same files, so it gets the same IDs regardless of how the files are split.
    """
    if _SPLIT_START_COLUMN not in batch_df.columns:
        return batch_df
    lines_df = batch_df.withColumn("place", F.monotonically_increasing_id())
    split_keys = ["file_name", _SPLIT_START_COLUMN]
    splits_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("place").alias("last")
    )
    # The batch size bounds the number of splits, so an unpartitioned window is safe here.
    id_offset = (
        F.sum("lines").over(Window.orderBy(*split_keys))
        - F.col("last")
        + batch_id * _IDS_PER_BATCH
    )
    joined_df = lines_df.join(
        F.broadcast(splits_df.select(*split_keys, id_offset.alias("shift"))), split_keys
    )
    return joined_df.selectExpr("place + shift AS line_id", "file_name", "line_text")
