"""Read CSV files with a header and a variable number of cells per record.

Spark's CSV reader detects a wrong cell count only if all columns are read, and cannot split files
in multiline mode. This reader scans lines as text, so parsing does not depend on the query, and
only files that actually contain multiline cells are processed sequentially.

A quote opens a quoted cell only at the start of the cell, and is escaped by doubling inside it.
Any other quote is treated as a literal.
"""

from __future__ import annotations

import csv
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.text import (
    substring_before,
    empty_as_null,
    is_blank,
    is_full_match,
)
from tablewright.operators.joins import lookup
from tablewright.operators.shaping import compute_once
from tablewright.runtime.scratch import materialize
from tablewright.sources.text_files import relative_file_name, scan_position

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_QUOTED_CELL_PATTERN = _OPEN_QUOTE_PATTERN + '"'
_ENDS_INSIDE_QUOTES_PATTERN = (
    rf'(?:(?:{_QUOTED_CELL_PATTERN}|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}'
)


class CsvFiles(NamedTuple):
    """Lowercase header names, and records with columns ``position, file_name, record, cells``."""

    header: list[str]
    records: DataFrame

    def cell(self, name: str) -> Column:
        """Return the raw value of the named column, or null if the cell is empty or missing."""
        if self.header and name.lower() not in self.header:
            raise ValueError(f"the CSV header has no column {name}")
        index = self.header.index(name.lower()) if self.header else 0
        return empty_as_null(F.get("cells", index)).alias(name)

    def surplus_cells(self) -> Column:
        """Return a record's cell count minus the header's, which is negative for short records."""
        return F.size("cells") - len(self.header)


def read_csv(spark: SparkSession, location: str) -> CsvFiles:
    """Read CSV records, skipping headers and blank lines. Mismatched headers raise an error."""
    header, line_sep = _read_first_line(spark, location)
    column_names = [name.lower() for name in next(csv.reader([header]))]
    lines = _scan_text(spark, location, line_sep).select(
        scan_position().alias("position"), relative_file_name(spark, location), "record"
    )
    record = F.col("record")
    trimmed_record = F.rtrim(record, F.lit("\r"))
    is_header = (
        F.lower(F.replace(trimmed_record, F.lit('"')))
        == header.replace('"', "").lower()
    )

    file_flags = F.bool_or(is_header).alias("has_header"), F.bool_or(
        _ends_inside_quotes(record)
    ).alias("spans")
    files = lines.filter(~is_blank(record)).groupBy("file_name").agg(*file_flags)
    flagged_files = materialize(files.filter("spans OR NOT has_header"), "files")
    first_flagged = flagged_files.orderBy("has_header").first()
    if first_flagged and not first_flagged.has_header:
        raise ValueError(
            f"{first_flagged.file_name} in {location} does not have the header {header!r}"
        )
    if first_flagged:
        multiline_files = flagged_files.select("file_name")
        join_key = "file_name"
        single_line_records = lookup(
            lines, multiline_files, join_key, spread_by=["position"], how="left_anti"
        )
        lines_to_merge = lookup(
            lines, multiline_files, join_key, spread_by=["position"], how="left_semi"
        )
        lines = _merge_multiline_records(lines_to_merge).unionByName(
            single_line_records
        )

    records = lines.filter(~is_header & ~is_blank(record)).select(
        F.col("position")
        .withField("place", F.monotonically_increasing_id())
        .alias("position"),
        "file_name",
        trimmed_record.alias("record"),
    )
    return CsvFiles(column_names, compute_once(records, cells=_split_cells(record)))


def _scan_text(spark: SparkSession, location: str, line_sep: str) -> DataFrame:
    reader = spark.read.schema("record string")
    return reader.text(str(location), lineSep=line_sep, recursiveFileLookup=True)


def _read_first_line(spark: SparkSession, location: str) -> tuple[str, str]:
    """Return the first non-blank line of an arbitrary file and its line separator (LF or CR)."""
    record = F.col("record")
    first_splits = _scan_text(spark, location, "\n").filter(
        "_metadata.file_block_start = 0"
    )
    candidates = first_splits.filter(~is_blank(record)).select(
        substring_before(record, "\r"), record.rlike("\r.")
    )
    line, has_bare_cr = candidates.first() or ("", False)
    return line, "\r" if has_bare_cr else "\n"


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & is_full_match(line, _ENDS_INSIDE_QUOTES_PATTERN)


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted cell with the previous line.

    Each line either resets the quote state to a known value, preserves it, or toggles it. The state
    after a line is therefore that of the last reset, flipped once for each toggle since then.
    """
    record = F.col("record")
    quote_states = compute_once(
        lines,
        if_closed=_ends_inside_quotes(record),
        if_open=_ends_inside_quotes(F.concat(F.lit('"'), record)),
    )
    if_closed = F.col("if_closed")
    if_open = F.col("if_open")
    window = Window.partitionBy("file_name").orderBy("position")
    toggle_count = F.count_if(if_closed & ~if_open).over(window)
    reset_state = F.when(
        if_closed == if_open, if_closed.cast("int") + F.col("reversals")
    )
    state = F.nvl(F.last(reset_state, ignorenulls=True).over(window), F.lit(0)) + F.col(
        "reversals"
    )
    is_record_end = F.col("state") % 2 == 0
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "record")))[
        "record"
    ]
    return (
        quote_states.withColumn("reversals", toggle_count)
        .withColumn("state", state)
        .withColumn(
            "number", F.count_if(is_record_end).over(window) - is_record_end.cast("int")
        )
        .groupBy("file_name", "number")
        .agg(
            F.min("position").alias("position"),
            F.array_join(sorted_lines, "\n").alias("record"),
        )
        .sortWithinPartitions("file_name", "number")
        .select("position", "file_name", "record")
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(is_full_match(cell, _QUOTED_CELL_PATTERN), unescaped).otherwise(
            cell
        )

    cell_pattern = rf"((?:{_QUOTED_CELL_PATTERN})?+[^,]*+),"
    cells = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(cell_pattern))
    has_quotes = record.contains('"')
    return F.when(has_quotes, F.transform(cells, unquote)).otherwise(
        F.split(record, ",")
    )
