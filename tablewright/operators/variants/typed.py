"""Cast the INFO values of variant records to the types inferred for their keys.

INFO remains a map, with values of Spark's ``variant`` type. These serialize to plain JSON numbers
and strings, and unlike a struct, the map does not require a fixed set of keys.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import finite_or_null
from tablewright.operators.joins import lookup
from tablewright.operators.variants import info, vcf

_MAX_INLINED_KEYS = 2000

# Casts from string to each inferred type. Non-finite floats become null.
CASTS: dict[str, Callable[[Column], Column]] = {
    "int": lambda value: value.try_cast("long"),
    "float": lambda value: finite_or_null(value.try_cast("double")),
    "str": lambda value: value,
}


def cast_variants(variants: DataFrame, types: DataFrame) -> DataFrame:
    """Cast POS and QUAL to numbers, and each INFO key's last value to its type in ``types``.

    With few numeric keys (the usual case), they are inlined in the expression to avoid a shuffle.
    Otherwise the entries are exploded, joined with ``types`` and regrouped by line.
    """
    numeric_types = types.filter(F.col("inferred_type") != "str").select(
        "info_key", "inferred_type"
    )
    type_rows = numeric_types.take(_MAX_INLINED_KEYS + 1)
    if len(type_rows) > _MAX_INLINED_KEYS:
        return vcf.cast_numeric_fields(_cast_info_with_join(variants, numeric_types))

    int_keys = [key for key, inferred_type in type_rows if inferred_type == "int"]
    float_keys = [key for key, inferred_type in type_rows if inferred_type == "float"]
    typed_info = F.transform_values(
        info.parse_info_map(),
        lambda key, value: _as_variant(value, key.isin(int_keys), key.isin(float_keys)),
    )
    return vcf.cast_numeric_fields(variants.withColumn("INFO", typed_info))


def explode_typed_values(records: DataFrame, types: DataFrame, *keep: str) -> DataFrame:
    """Explode string-valued INFO maps to one row per record and ``info_key``.

    Each value is cast into ``int_value``, ``float_value`` or ``str_value`` according to ``types``.
    """
    pairs = records.select(
        "line_id", *keep, F.explode("INFO").alias("info_key", "value")
    )
    value_cols = [
        F.when(F.col("inferred_type") == name, cast(F.col("value"))).alias(
            f"{name}_value"
        )
        for name, cast in CASTS.items()
    ]
    with_types = lookup(pairs, types, "info_key", spread_by=["line_id"])
    return with_types.select("line_id", *keep, "info_key", *value_cols)


def summarize_records(records: DataFrame) -> DataFrame:
    """Replace the string-valued INFO map and the SAMPLE map with the gene and entry counts."""
    value_count = F.aggregate(
        F.map_values("SAMPLE"), F.lit(0), lambda acc, call: acc + F.size(call)
    )
    sizes = {
        "info_keys": F.size("INFO"),
        "sample_count": F.size("SAMPLE"),
        "sample_values": value_count,
    }
    return records.select(
        "*",
        F.col("INFO")[info.GENE_KEY].alias("gene"),
        *[
            F.greatest(size, F.lit(0)).cast("long").alias(name)
            for name, size in sizes.items()
        ],
    ).drop("INFO", "SAMPLE")


def _as_variant(value: Column, is_int: Column, is_float: Column) -> Column:
    return (
        F.when(is_int, CASTS["int"](value).cast("variant"))
        .when(is_float, CASTS["float"](value).cast("variant"))
        .otherwise(value.cast("variant"))
    )


def _cast_info_with_join(variants: DataFrame, numeric_types: DataFrame) -> DataFrame:
    pairs = variants.select(
        "line_id", F.inline(info.deduplicated_info_pairs()).alias("info_key", "value")
    )
    inferred_type = F.col("inferred_type")
    value = _as_variant(
        F.col("value"), inferred_type == "int", inferred_type == "float"
    )
    typed_info = (
        lookup(pairs, numeric_types, "info_key", spread_by=["line_id"], how="left")
        .groupBy("line_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("info_key", value))).alias(
                "typed"
            )
        )
    )
    empty_map = F.create_map().cast("map<string,variant>")
    joined = variants.join(typed_info, "line_id", "left")
    return joined.withColumn("INFO", F.coalesce("typed", empty_map)).select(
        *variants.columns
    )
