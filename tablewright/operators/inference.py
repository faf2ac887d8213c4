"""Infer the data types of string columns from a full scan of their values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.kinds import FLOAT, INT, STR, infer_type_code
from tablewright.functions.text import empty_as_null
from tablewright.operators.shaping import quoted, compute_summary_rows


def infer_column_types(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per string column with its ``inferred_type`` and cell counts by type.

    The inferred type is the widest one present, or ``int`` for a column without values. Null and
    empty cells are ignored. All cells are scanned, in one pass, because a single value can change
    the result.
    """
    if columns is None:
        columns = [name for name, sql_type in df.dtypes if sql_type == "string"]
    type_codes_df = df.select(
        *[
            infer_type_code(empty_as_null(F.col(quoted(name)))).alias(name)
            for name in columns
        ]
    )

    def build_type_counts(name: str) -> dict[str, Column]:
        type_code = F.col(quoted(name))
        return {
            "column_name": F.lit(name),
            "int_cells": F.count_if(type_code == INT),
            "float_cells": F.count_if(type_code == FLOAT),
            "str_cells": F.count_if(type_code == STR),
        }

    widest_type = (
        F.when(F.col("str_cells") > 0, "str")
        .when(F.col("float_cells") > 0, "float")
        .otherwise("int")
    )
    return compute_summary_rows(type_codes_df, map(build_type_counts, columns)).select(
        "column_name",
        widest_type.alias("inferred_type"),
        "int_cells",
        "float_cells",
        "str_cells",
    )
