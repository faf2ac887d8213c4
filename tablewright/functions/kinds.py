"""Type inference for string values: int, float or str.

Type codes are ordered from narrowest to widest, so the common type of a set of values is the
``max`` of their codes, an aggregate that combines map-side and across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import NUMBER_PATTERN, is_full_match

INT, FLOAT, STR = range(3)
TYPE_NAMES = ("int", "float", "str")

_INTEGER_PATTERN = r"\s*+[+-]?+\d++\s*+"
_NON_FINITE_PATTERN = r"\s*+[+-]?+(?i:nan|infinity|inf)\s*+"


def infer_type_code(text: Column) -> Column:
    """Return ``INT`` for integers that fit in 64 bits, ``FLOAT`` for other numbers, else ``STR``.

    ``nan``, ``inf`` and ``infinity`` are treated as floats. Null input returns null.
    """
    return (
        F.when(
            is_full_match(text, _INTEGER_PATTERN) & text.try_cast("long").isNotNull(),
            INT,
        )
        .when(is_full_match(text, f"{NUMBER_PATTERN}|{_NON_FINITE_PATTERN}"), FLOAT)
        .when(text.isNotNull(), STR)
    )


def type_code_to_name(type_code: Column) -> Column:
    """Map a type code to ``int``, ``float`` or ``str``."""
    return F.get(F.lit(list(TYPE_NAMES)), type_code)
