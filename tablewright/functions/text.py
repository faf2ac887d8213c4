r"""String helpers for whitespace, delimited lists and numeric parsing.

In Java's regular expressions ``\s`` is exactly ``WHITESPACE`` and ``\d`` is ASCII only.
Quantifiers such as ``*+`` are possessive: they never backtrack, which is faster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE = "\t\n\v\f\r "

NUMBER_PATTERN = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
SMALL_INTEGER_PATTERN = r"\s*[+-]?\d{1,9}\s*"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern."""
    return text.rlike(rf"\A(?:{pattern})\z")


def all_match(text: Column, separator: str, pattern: str) -> Column:
    """Return whether every element of a delimited list matches the pattern, without splitting it.

    The quantifier is possessive, so Java loops instead of recursing and any length is safe.
    """
    return is_full_match(
        F.concat(text, F.lit(separator)), f"(?:(?:{pattern}){separator})++"
    )


def list_length(text: Column, separator: str) -> Column:
    """Count the elements of a list delimited by an ASCII separator, including empty ones."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def is_blank(text: Column) -> Column:
    """Return whether the string is null, empty or only whitespace. Never returns null."""
    return text.isNull() | (F.ltrim(text, F.lit(WHITESPACE)) == "")


def strip(text: Column) -> Column:
    """Trim leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null. Whitespace is preserved."""
    return F.when(text != "", text)


def substring_before(text: Column, separator: str) -> Column:
    """Return the substring before the first separator, or the whole string if there is none."""
    return F.substring_index(text, separator, 1)


def substring_after(text: Column, separator: str) -> Column:
    """Return the substring after the first separator, or an empty string if there is none.

    Slicing by byte offset avoids scanning the string to count characters.
    """
    start = F.octet_length(substring_before(text, separator)) + (
        len(separator.encode()) + 1
    )
    return F.substr(text.cast("binary"), start).cast("string")


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space, even when the last name is empty."""
    return F.concat(first_name, F.lit(" "), last_name)


def to_number(text: Column) -> Column:
    """Parse a string as a finite double, or return null if it is not a plain number.

    A bare cast would also accept ``1d``, ``0x1p3``, ``NaN`` and ``Infinity``.
    """
    return F.when(
        is_full_match(text, NUMBER_PATTERN), finite_or_null(text.cast("double"))
    )


def finite_or_null(value: Column) -> Column:
    """Return the double if it is finite, else null.

    Modulo infinity preserves finite values and maps the others to NaN. This evaluates the value
    only once, whereas a comparison would parse its source string twice.
    """
    return F.nanvl(value % math.inf, F.lit(None))
