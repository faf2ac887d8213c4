"""Read and write nested records as JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_json(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    keep_nulls: bool = False,
    folders_by: Sequence[str] = (),
) -> None:
    """Write JSON Lines, which unlike a single JSON array can be written and read in parallel.

    Null fields are omitted unless ``keep_nulls`` is set. ``folders_by`` lists the partition
    columns, which are stored in directory names instead of in the records.
    """
    df.write.partitionBy(*folders_by).json(path, mode, ignoreNullFields=not keep_nulls)


def read_json(
    spark: SparkSession, location: str, schema: StructType | str, arrays: bool = False
) -> DataFrame:
    """Read the fields in ``schema``, failing on any record that does not conform to it.

    With ``arrays``, each file holds one JSON array that may span multiple lines. These files are
    not splittable, so read parallelism is limited by the number of files.
    """
    return spark.read.json(
        str(location),
        schema,
        multiLine=arrays,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
