"""Built-in queries over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A data directory contains one Parquet table per input, named ``<table>.parquet``. Queries that run
a job pass it a scratch output folder and return its output. Each module has a companion ``*_sql``
module with the equivalent DuckDB SQL; the tests compare their results.
"""

from __future__ import annotations

from tablewright.runtime import filesystem


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return filesystem.join(data_dir, f"{table}.parquet")
