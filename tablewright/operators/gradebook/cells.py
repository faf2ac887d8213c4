"""Parse and validate gradebook score cells, which are stored as strings.

A valid cell is a percentage, the flag for suspect work, or blank. Anything else is *invalid*.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.functions.across import count_true
from tablewright.operators.gradebook.scheme import NAME_COLUMNS, DEFAULT_SCHEME, Scheme


def parse_scores(
    gradebook_df: DataFrame,
    scheme: Scheme = DEFAULT_SCHEME,
    flag_value: float | None = 0.0,
) -> DataFrame:
    """Parse score cells as doubles. Flags become ``flag_value``, and other non-numbers null."""

    def parse_score(cell: Column) -> Column:
        return F.when(cell == scheme.flag, flag_value).otherwise(text.to_number(cell))

    return gradebook_df.withColumns(
        {name: parse_score(F.col(name)) for name in scheme.names}
    )


def count_row_flags(columns: Sequence[str], scheme: Scheme = DEFAULT_SCHEME) -> Column:
    """Count how many of ``columns`` exactly match the flag in each row."""
    return count_true(F.col(name) == scheme.flag for name in columns)


def count_flags(gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Return the flag count for each row with a flag in any name or score column."""
    flag_count = count_row_flags([*NAME_COLUMNS, *scheme.names], scheme).alias(
        "AI_Count"
    )
    return gradebook_df.select("row_id", *NAME_COLUMNS, flag_count).filter(
        F.col("AI_Count") > 0
    )


def count_cells(gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Add per-row counts of blank, flagged and invalid score cells."""
    cells = [F.col(name) for name in scheme.names]
    return gradebook_df.withColumns(
        {
            "blank_cells": count_true(map(text.is_blank, cells)),
            "flagged_cells": count_row_flags(scheme.names, scheme),
            "invalid_cells": count_true(_is_invalid(cell, scheme) for cell in cells),
        }
    )


def invalid_cells(
    gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return each invalid ``cell`` with its ``assessment``. Grading treats these as missing."""
    cells_df = gradebook_df.unpivot(
        ["row_id", "username"], scheme.names, "assessment", "cell"
    )
    return cells_df.filter(_is_invalid(F.col("cell"), scheme))


def _is_invalid(cell: Column, scheme: Scheme) -> Column:
    return text.to_number(cell).isNull() & ~text.is_blank(cell) & (cell != scheme.flag)
