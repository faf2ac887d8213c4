"""Reader and input schemas for Parquet and CSV tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tablewright.runtime import filesystem
from tablewright.sources.csv_files import read_csv

LINES_SCHEMA = "line_id bigint, file_name string, line_text string"
STUDENT_RECORDS_SCHEMA = (
    "student_id bigint, full_name string, degree string, exams string, scores string"
)
CLASS_ROSTER_SCHEMA = "row_id bigint, full_name string"


def read_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from CSV files or an optionally partitioned Parquet table.

    Columns are resolved by name. A missing column raises an error, whereas passing the schema to
    Spark's reader would fill it with nulls. A CSV record with too few cells is padded with nulls,
    and one with too many fails the read, regardless of which columns are selected.
    """
    column_types = {field.name: field.dataType for field in StructType.fromDDL(schema)}
    if filesystem.is_parquet(spark, location):
        df = _read_parquet(spark, location)
    else:
        files = read_csv(spark, location)
        error = F.format_string(
            "a record of %s has too many cells: %s", "file_name", "record"
        )
        valid_records = files.records.filter(
            F.isnull(F.assert_true(files.surplus_cells() <= 0, error))
        )
        df = valid_records.select(*map(files.cell, column_types))
    return df.select(
        *[F.col(name).cast(column_types[name]).alias(name) for name in column_types]
    )


def _read_parquet(spark: SparkSession, location: str) -> DataFrame:
    """Read Parquet with partition values as strings, so that ``007`` is not inferred as ``7``."""
    base_path = filesystem.base_folder(spark, location)
    sample_file = filesystem.first_data_file(spark, location) or base_path
    subdirs = sample_file.removeprefix(base_path).split("/")[1:-1]
    partition_columns = {
        subdir.partition("=")[0] for subdir in subdirs if "=" in subdir
    }
    if not partition_columns:
        return spark.read.parquet(str(location), recursiveFileLookup=True)
    fields = [
        (
            StructField(field.name, StringType())
            if field.name in partition_columns
            else field
        )
        for field in spark.read.option("basePath", base_path)
        .parquet(str(location))
        .schema
    ]
    return (
        spark.read.option("basePath", base_path)
        .schema(StructType(fields))
        .parquet(str(location))
    )
