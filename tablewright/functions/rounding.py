"""Rounding modes: half away from zero for money, half to even for scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_price(price: Column) -> Column:
    """Cast a price to a decimal with a scale of four.

    Sums of doubles depend on partition order, which could change a rounded value or a rank.
    """
    return price.cast("decimal(18,4)")


def round_money(amount: Column | str, decimals: int) -> Column:
    """Round an exact amount half away from zero and cast it to double for reporting."""
    return F.round(amount, decimals).cast("double")


def round_score(value: Column, decimals: int = 0) -> Column:
    """Round a double half to even at the given number of decimal places.

    Unlike ``bround``, this scales in double arithmetic, as NumPy and pandas do. Adding zero
    normalizes the negative zero produced by rounding small negative values.
    """
    if decimals == 0:
        return F.rint(value) + 0.0
    scale = 10.0**decimals
    return F.rint(value * scale) / scale + 0.0
