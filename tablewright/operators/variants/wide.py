"""Flatten variants to one typed column per INFO key, enabling Parquet predicate pushdown."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.shaping import compute_once
from tablewright.operators.variants import info, vcf
from tablewright.operators.variants.typed import CASTS, cast_variants


def build_wide_table(
    variants: DataFrame, types: DataFrame, keys: Collection[str] | None = None
) -> DataFrame:
    """Replace INFO with one typed column per key in ``types``, sorted by key.

    Each column stores its original key in its ``info_key`` metadata. If ``keys`` is given, only
    those become columns, and the rest remain as typed values in the ``other_info`` map.
    """
    selected_types = (
        types if keys is None else types.filter(F.col("info_key").isin(list(keys)))
    )
    type_by_key = dict(
        sorted(selected_types.select("info_key", "inferred_type").collect())
    )
    columns = [
        CASTS[type_by_key[key]](F.col("_values")[key]).alias(
            name, metadata={"info_key": key}
        )
        for name, key in zip(_sanitize_column_names(type_by_key), type_by_key)
    ]
    parsed = compute_once(variants, _values=info.parse_info_map())
    if keys is None:
        return (
            vcf.cast_numeric_fields(parsed)
            .select("*", *columns)
            .drop("INFO", "_values")
        )
    other_info = F.map_filter(
        "INFO", lambda key, _value: ~key.isin(list(type_by_key))
    ).alias("other_info")
    return (
        cast_variants(parsed, types)
        .select("*", *columns, other_info)
        .drop("INFO", "_values")
    )


def _sanitize_column_names(keys: Iterable[str]) -> list[str]:
    """Return column names that need no quoting and are case-insensitively unique."""
    names: dict[str, str] = {}
    for key in keys:
        name = base = "INFO_" + re.sub(r"[^0-9A-Za-z]", "_", key)
        suffix = 1
        while name.lower() in names:
            suffix += 1
            name = f"{base}_{suffix}"
        names[name.lower()] = name
    return list(names.values())
