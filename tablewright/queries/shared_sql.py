"""Shared DuckDB SQL expression builders for string handling, numeric parsing and rounding."""

from __future__ import annotations

SPACE = r"[\t-\r ]"
NOT_SPACE = r"[^\t-\r ]"
SMALL_INTEGER = f"{SPACE}*[+-]?[0-9]{{1,9}}{SPACE}*"

_NUMBER = rf"{SPACE}*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?{SPACE}*"


def strip(expr: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def is_blank(expr: str) -> str:
    """Check whether a string is null, empty or only whitespace."""
    return f"coalesce(regexp_full_match({expr}, '{SPACE}*'), true)"


def any_mismatch(list_expr: str, pattern: str) -> str:
    """Check whether any list element fails to fully match the pattern."""
    return f"len(list_filter({list_expr}, lambda x: NOT regexp_full_match(x, '{pattern}'))) > 0"


def parse_double(expr: str) -> str:
    """Parse a string as a double, yielding null if it is invalid or not finite."""
    parsed = f"try_cast({strip(expr)} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_NUMBER}') AND isfinite({parsed}), {parsed}, NULL)"


def infer_type_rank(expr: str) -> str:
    """Infer a string's type rank: 1 for int, 2 for float and 3 for any other non-null value."""
    return f"""CASE
        WHEN regexp_full_match({expr}, '{SPACE}*[+-]?[0-9]+{SPACE}*')
             AND try_cast({strip(expr)} AS BIGINT) IS NOT NULL THEN 1
        WHEN regexp_full_match({expr}, '{_NUMBER}|{SPACE}*[+-]?(?i:nan|inf|infinity){SPACE}*')
            THEN 2
        WHEN {expr} IS NOT NULL THEN 3 END"""


def type_name_for_rank(rank_expr: str) -> str:
    """Map a type rank to its type name."""
    return f"['int', 'float', 'str'][{rank_expr}]"


def to_double(decimal_expr: str) -> str:
    """Cast a decimal to the nearest double. Casting via VARCHAR avoids an inexact division."""
    return f"({decimal_expr})::VARCHAR::DOUBLE"


def round_money(amount: str, places: int) -> str:
    """Round a decimal half away from zero and cast it to a double."""
    return to_double(f"round({amount}, {places})")


def round_half_even(expr: str, places: int = 0) -> str:
    """Scale a double by ``10**places``, round half to even and scale it back."""
    scaled = f"(({expr}) * {10**places})"
    is_tie = f"abs({scaled} - trunc({scaled})) = 0.5"
    return (
        f"(if({is_tie}, 2 * round({scaled} / 2), round({scaled})) / {10**places} + 0)"
    )
