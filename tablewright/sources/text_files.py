"""Read lines from plain and compressed text files, with each line's file name and position.

Spark selects a compression codec by file extension. This module also checks each file's magic bytes
on the executors, and streams any file whose content does not match its extension through Python.
"""

from __future__ import annotations

import codecs
import gzip
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.operators.numbering import running_total
from tablewright.operators.shaping import quoted
from tablewright.runtime import filesystem
from tablewright.runtime.scratch import materialize
from tablewright.runtime.shipping import ship_package
from tablewright.runtime.sizing import get_core_count, get_shuffle_partitions

# Spark automatically decompresses files with these extensions, each file in a single task.
_GZIP_NAME = r"\.(?:gz|gzip)$"
_COMPRESSED_NAME = r"\.(?:gz|gzip|zst|zstd|lz4|snappy|deflate)$"
_GZIP_SIGNATURE = b"\x1f\x8b"
# Maps Hadoop URI schemes to their PyArrow equivalents, for the file systems PyArrow supports.
_ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
_BLOCK_BYTES = 4 << 20


def read_lines_with_position(
    spark: SparkSession, location: str, balanced: bool = False
) -> DataFrame:
    """Read text as ``line_id``, ``file_name`` and ``line_text``, with a position struct as the ID.

    With ``balanced``, the lines are repartitioned if unsplittable files give one task more than
    twice the average load per core. A Parquet file among the text files raises ``ValueError``.
    """
    files = _inspect_files(spark, location)
    summary = _summarize_files(files)
    if summary.parquet_file:
        raise ValueError(
            f"{summary.parquet_file} in {location} is Parquet, but other files are text"
        )

    scan = spark.read.schema("line_text string").text(
        str(location), recursiveFileLookup=True
    )
    needs_arrow = F.col("misnamed")
    if summary.plain_as_gzip:
        # Spark fails on plain text with a gzip extension, and can only prune files by name.
        scan = scan.filter(~F.col("_metadata.file_name").rlike(_GZIP_NAME))
        needs_arrow |= F.col("file_name").rlike(_GZIP_NAME)
    file_name = relative_file_name(spark, location)
    lines = scan.select(scan_position().alias("line_id"), file_name, "line_text")
    if summary.misnamed:
        arrow_files = files.filter(needs_arrow)
        arrow_file_names = arrow_files.select("file_name")
        spark_lines = lookup(
            lines, arrow_file_names, "file_name", spread_by=["line_id"], how="left_anti"
        )
        lines = _read_lines_with_arrow(arrow_files).unionByName(
            spark_lines.filter(F.lit(summary.well_named))
        )
    lines = lines.withColumn("line_text", raise_if_gzip("line_text"))
    if balanced and (summary.largest_share or 0) > 2 / get_core_count(spark):
        return lines.repartition(get_shuffle_partitions(spark), "line_id")
    return lines


def scan_position() -> Column:
    """Return a struct of the split's byte offset and a row number that is consecutive within it."""
    return _position(
        F.col("_metadata.file_block_start"), F.monotonically_increasing_id()
    )


def relative_file_name(spark: SparkSession, location: str) -> Column:
    """Return the file path relative to the base directory, to distinguish files with the same name."""
    segments = [
        segment
        for segment in filesystem.base_folder(spark, location).split("/")
        if segment
    ]
    encoded_path = F.regexp_replace(
        "_metadata.file_path", rf"\A(?:[^/]++/++){{{len(segments)}}}", ""
    )
    return F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def raise_if_gzip(line: str) -> Column:
    """Return the line, or raise an error if its magic bytes show that gzip is being read as text."""
    is_gzip = F.startswith(F.col(line).cast("binary"), F.lit(_GZIP_SIGNATURE))
    error = F.raise_error(
        F.concat("file_name", F.lit(" is gzip; give it a name that ends in .gz"))
    )
    return F.when(is_gzip, error).otherwise(F.col(line))


def assign_sequential_ids(df: DataFrame, id_column: str, first_id: int) -> DataFrame:
    """Materialize the rows and replace their positions with consecutive IDs, in file order."""
    materialized_df = materialize(df, "lines")
    split = F.col(id_column)["split"]
    place = F.col(id_column)["place"]
    keyed_df = materialized_df.withColumn("_split", split)
    keys = ["file_name", "_split"]

    split_stats = keyed_df.groupBy(*keys).agg(
        F.count("*").alias("rows"), F.min(place).alias("first_place")
    )
    offsets = running_total(split_stats, keys, "rows", "first_id", first_id).select(
        *keys, (F.col("first_id") - F.col("first_place")).alias("_shift")
    )
    return (
        lookup(keyed_df, materialize(offsets, "splits"), keys, spread_by=[id_column])
        .withColumn(id_column, place + F.col("_shift"))
        .select(*map(quoted, materialized_df.columns))
    )


def _position(split: Column, place: Column) -> Column:
    return F.struct(split.cast("long").alias("split"), place.alias("place"))


def _inspect_files(spark: SparkSession, location: str) -> DataFrame:
    """Return per-file metadata, including the scan ``task`` that would read it if unsplittable."""
    ship_package(spark)
    files = spark.read.load(
        str(location), "binaryFile", recursiveFileLookup=True
    ).select(
        relative_file_name(spark, location),
        F.col("_metadata.file_path").alias("uri"),
        F.spark_partition_id().alias("task"),
        "length",
    )
    file_name = F.col("file_name")
    magic_bytes = F.col("head")
    is_gzip = F.startswith(magic_bytes, F.lit(_GZIP_SIGNATURE))
    is_misnamed = F.coalesce(is_gzip != file_name.rlike(_GZIP_NAME), F.lit(False))
    file_flags = {
        "is_parquet": magic_bytes == filesystem.PARQUET_SIGNATURE,
        "is_gzip": is_gzip,
        "misnamed": is_misnamed,
        "unsplittable": is_misnamed | file_name.rlike(_COMPRESSED_NAME),
    }
    files_with_magic = files.withColumn(
        "head", F.arrow_udf(_read_magic_bytes, "binary")("uri")
    )
    return materialize(files_with_magic.withColumns(file_flags), "files")


def _summarize_files(files: DataFrame) -> Row:
    """Summarize the file types and the largest input share one task reads from unsplittable files."""
    indicators = {
        "misnamed": F.col("misnamed"),
        "well_named": ~F.col("misnamed"),
        "plain_as_gzip": F.col("misnamed") & ~F.col("is_gzip"),
        "parquet_file": F.when(F.col("is_parquet"), F.col("file_name")),
    }
    indicator_aggs = [F.max(name).alias(name) for name in indicators]
    unsplittable_bytes = F.sum(F.when(F.col("unsplittable"), F.col("length"))).alias(
        "whole"
    )
    size_aggs = unsplittable_bytes, F.sum("length").alias("length")
    largest_share = F.try_divide(F.max("whole"), F.sum("length")).alias("largest_share")
    task_stats = (
        files.withColumns(indicators).groupBy("task").agg(*indicator_aggs, *size_aggs)
    )
    return task_stats.agg(*indicator_aggs, largest_share).first()


def _read_magic_bytes(uris: pa.Array) -> pa.Array:
    """Return each file's magic bytes, or null if PyArrow cannot open it (its extension is trusted)."""

    def read_signature(uri: str) -> bytes | None:
        try:
            with _open_input_stream(uri) as file:
                return file.read(len(filesystem.PARQUET_SIGNATURE))
        except OSError:
            return None

    return pa.array(map(read_signature, uris.to_pylist()), pa.binary())


def _read_lines_with_arrow(files: DataFrame) -> DataFrame:
    repartitioned_files = files.repartition(
        get_shuffle_partitions(files.sparkSession), "uri"
    )
    lines = repartitioned_files.mapInArrow(
        _read_files, "file_name string, place bigint, line binary"
    )
    return lines.select(
        _position(F.lit(0), F.col("place")).alias("line_id"),
        "file_name",
        F.col("line").cast("string").alias("line_text"),
    )


def _read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for file in (row for batch in batches for row in batch.to_pylist()):
        line_offset = 0
        for lines in _iter_line_chunks(file["uri"], file["is_gzip"]):
            yield pa.record_batch(
                {
                    "file_name": pa.repeat(file["file_name"], len(lines)),
                    "place": pa.array(
                        range(line_offset, line_offset + len(lines)), pa.int64()
                    ),
                    "line": pa.array(lines, pa.binary()),
                }
            )
            line_offset += len(lines)


def _iter_line_chunks(uri: str, is_gzip: bool) -> Iterator[list[bytes]]:
    """Yield a file's lines in chunks of a few megabytes, using the same line separators as Spark."""
    with _open_input_stream(uri) as raw:
        stream = gzip.GzipFile(fileobj=raw) if is_gzip else raw
        remainder = stream.read(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8)
        while block := stream.read(_BLOCK_BYTES):
            *lines, remainder = (remainder + block).splitlines(keepends=True)
            yield [line.rstrip(b"\r\n") for line in lines]
        yield remainder.splitlines()


def _open_input_stream(uri: str) -> pa.NativeFile:
    scheme, address = uri.split(":", 1)
    if scheme not in _ARROW_SCHEMES:
        raise OSError(f"PyArrow cannot open {uri}")
    fs, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES[scheme]}:{quote(address, safe='%/:@')}"
    )
    return fs.open_input_stream(path, compression=None)
