"""Row-wise aggregations across columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return reduce(
        add, [F.when(condition, 1).otherwise(0) for condition in conditions]
    ).cast("long")


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null values, summed left to right, or null if all are null."""
    total = reduce(add, [F.coalesce(name, F.lit(0.0)) for name in columns])
    return F.try_divide(total, count_true(map(F.isnotnull, columns)))
