"""Key-value pairs built from parallel arrays.

Arrays are always truncated to the shorter length, and duplicate keys keep their last paired value.
Spark's map constructors raise an error on both mismatched lengths and duplicate keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def has_duplicates(keys: Column) -> Column:
    """Return whether an array contains duplicate elements."""
    return F.size(F.array_distinct(keys)) < F.size(keys)


def duplicate_keys(keys: Column) -> Column:
    """Return the distinct keys that occur more than once. Only these can be overridden."""
    sorted_keys = F.sort_array(keys)
    next_keys = F.slice(sorted_keys, 2, F.size(keys))
    duplicates = F.zip_with(
        sorted_keys, next_keys, lambda key, next_key: F.when(key == next_key, key)
    )
    return F.when(
        has_duplicates(keys), F.array_compact(F.array_distinct(duplicates))
    ).otherwise(F.array())


def zip_keep_last(keys: Column, values: Column) -> Column:
    """Zip two arrays into ``(key, value)`` structs with unique keys. Elements must not be null."""
    padded = F.arrays_zip(keys.alias("key"), values.alias("value"))
    pairs = F.filter(padded, lambda pair: pair.key.isNotNull() & pair.value.isNotNull())
    return deduplicate_pairs(pairs)


def deduplicate_pairs(pairs: Column) -> Column:
    """Deduplicate an array of ``(key, value)`` structs by key, keeping the last occurrence."""

    def deduplicate(entries: Column) -> Column:
        def keep_last(duplicates: Column) -> Column:
            def is_last(pair: Column, index: Column) -> Column:
                later_keys = F.slice(entries.key, index + 2, F.size(entries))
                return ~(
                    F.array_contains(duplicates, pair.key)
                    & F.array_contains(later_keys, pair.key)
                )

            return F.filter(entries, is_last)

        deduplicated = _eval_once(duplicate_keys(entries.key), keep_last)
        return F.when(has_duplicates(entries.key), deduplicated).otherwise(entries)

    return _eval_once(pairs, deduplicate)


def get_last_value(keys: Column, values: Column, key: str) -> Column:
    """Return the last value for ``key``, or null. Pass plain columns: both are read repeatedly."""
    n_pairs = F.least(F.size(keys), F.size(values))
    position_from_end = F.array_position(
        F.reverse(F.slice(keys, 1, n_pairs)), key
    ).cast("int")
    return F.when(position_from_end > 0, F.get(values, n_pairs - position_from_end))


def _eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once. Spark lambdas get no subexpression elimination."""
    return F.transform(F.array(value), func)[0]
