"""Read gradebooks from CSV files or a Parquet table, keeping every cell as a string."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.gradebook.scheme import NAME_COLUMNS, DEFAULT_SCHEME, Scheme
from tablewright.runtime import filesystem
from tablewright.sources.csv_files import read_csv
from tablewright.sources.tables import read_table
from tablewright.sources.text_files import assign_sequential_ids


class Gradebook(NamedTuple):
    """The ``rows`` to grade, the subset ``padded`` with nulls, and ``rejects`` with too many cells.

    The last two have ``row_id``, the names, ``cell_count``, ``file_name`` and the raw ``record``.
    """

    rows: DataFrame
    padded: DataFrame
    rejects: DataFrame


def gradebook_schema(scheme: Scheme = DEFAULT_SCHEME) -> str:
    """Return the DDL schema of a gradebook table."""
    return ", ".join(
        ["row_id bigint", *[f"{name} string" for name in _text_columns(scheme)]]
    )


def raw_points_schema(scheme: Scheme = DEFAULT_SCHEME) -> str:
    """Return the DDL schema of a raw points table."""
    return ", ".join(["row_id bigint", *[f"{name} double" for name in scheme.names]])


def read_gradebook(
    spark: SparkSession, location: str, scheme: Scheme = DEFAULT_SCHEME
) -> Gradebook:
    """Read a gradebook from a Parquet table, or from a CSV file, directory or glob."""
    if not filesystem.is_parquet(spark, location):
        return read_gradebook_csv(spark, location, scheme)
    df = normalize_gradebook(
        read_table(spark, location, gradebook_schema(scheme)), scheme
    )
    audit_columns = "0L AS cell_count", "'' AS file_name", "'' AS record"
    empty_df = df.selectExpr("row_id", *NAME_COLUMNS, *audit_columns).limit(0)
    return Gradebook(df, empty_df, empty_df)


def read_gradebook_csv(
    spark: SparkSession, location: str, scheme: Scheme = DEFAULT_SCHEME
) -> Gradebook:
    """Read CSV files with a header. If ``row_id`` is absent, assign IDs from 0 in read order.

    Missing trailing cells are treated as missing scores. A record with more cells than the header
    is rejected, since a stray comma has shifted its scores into the wrong assessment columns.
    """
    files = read_csv(spark, location)
    if "row_id" in files.header:
        records = files.records.withColumn("row_id", files.cell("row_id").cast("long"))
    else:
        records_with_position = files.records.withColumnRenamed("position", "row_id")
        records = assign_sequential_ids(records_with_position, "row_id", first_id=0)

    cell_count_diff = files.surplus_cells()
    cell_count = F.size("cells").cast("long").alias("cell_count")
    audit_columns = [
        "row_id",
        *map(files.cell, NAME_COLUMNS),
        cell_count,
        "file_name",
        "record",
    ]
    return Gradebook(
        rows=records.filter(cell_count_diff <= 0).select(
            "row_id", *map(files.cell, _text_columns(scheme))
        ),
        padded=records.filter(cell_count_diff < 0).select(*audit_columns),
        rejects=records.filter(cell_count_diff > 0).select(*audit_columns),
    )


def normalize_gradebook(df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Select the gradebook columns under their canonical names, converting empty cells to null."""
    return df.select(
        F.col("row_id").cast("long").alias("row_id"),
        *[
            text.empty_as_null(F.col(name)).alias(name)
            for name in _text_columns(scheme)
        ],
    )


def _text_columns(scheme: Scheme) -> list[str]:
    return [*NAME_COLUMNS, *scheme.names]
