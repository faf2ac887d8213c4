"""Profile the values, types and cardinalities of the INFO keys in a set of variant lines.

All entries are counted, including those overridden by a duplicate key. Each profile uses partial
aggregation within tasks, so a key that appears on every line does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.kinds import type_code_to_name, infer_type_code
from tablewright.functions.pairs import has_duplicates
from tablewright.functions.text import substring_before
from tablewright.operators.shaping import compute_once
from tablewright.operators.variants import info, vcf
from tablewright.runtime.scratch import materialize

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def get_distinct_info_values(variants: DataFrame) -> DataFrame:
    """Return the distinct values of each INFO key."""
    return info.explode_info(variants).distinct()


def info_types(variants: DataFrame, *group_cols: str) -> DataFrame:
    """Return each key's ``inferred_type`` (the widest type of its values) and ``entry_count``.

    ``group_cols`` are additional grouping columns. On a stream this is a running aggregate in
    which a type can only widen.
    """
    widest_type = type_code_to_name(F.max(infer_type_code(F.col("info_value"))))
    return (
        info.explode_info(variants, *group_cols)
        .groupBy("info_key", *group_cols)
        .agg(widest_type.alias("inferred_type"), F.count("*").alias("entry_count"))
    )


def infer_types_and_split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the variants' ``info_types`` and the header and rejected lines, in a single pass.

    Header and rejected lines are few, so each passes through the aggregation as its own group with
    one empty placeholder entry. Variant lines share a single group with constant grouping values.
    """
    is_variant = F.isnull("reason")
    placeholders = {"line_id": 0, "file_name": "", "line_text": "", "reason": ""}
    group_cols = [
        F.when(is_variant, placeholders[name]).otherwise(F.col(name))
        for name in placeholders
    ]
    entries = F.when(is_variant, F.col("INFO")).otherwise("=")
    validated_df = vcf.validate_lines(lines, keep_all=True)
    filtered_df = validated_df.filter(
        ~F.col("reason").eqNullSafe(vcf.NO_DATA) | vcf.is_header()
    )
    keyed_df = filtered_df.select(*group_cols, entries).toDF(*placeholders, "INFO")
    profile_df = materialize(info_types(keyed_df, *placeholders), "profile")
    is_type_row = F.col("reason") == ""
    return profile_df.filter(is_type_row).drop(*placeholders), profile_df.filter(
        ~is_type_row
    ).select(*placeholders)


def detect_type_drift(variants: DataFrame) -> DataFrame:
    """Find INFO keys whose inferred type would differ if each file were converted separately.

    Returns one row per such key and ``file_type``, with the number of files that infer that type
    and the first line in those files with an entry of exactly that type.
    """
    per_file_df = (
        info.explode_info(variants, "file_name", "line_id")
        .groupBy(
            "info_key", "file_name", infer_type_code(F.col("info_value")).alias("kind")
        )
        .agg(F.min("line_id").alias("line_id"))
        .groupBy("info_key", "file_name")
        .agg(
            F.max("kind").alias("widest"), F.max_by("line_id", "kind").alias("line_id")
        )
    )
    per_type_df = per_file_df.groupBy(
        "info_key", type_code_to_name(F.col("widest")).alias("file_type")
    ).agg(F.count("*").alias("file_count"), F.min("line_id").alias("first_line_id"))
    type_count = F.count("*").over(Window.partitionBy("info_key"))
    return (
        per_type_df.withColumn("types", type_count)
        .filter(F.col("types") > 1)
        .drop("types")
    )


def estimate_cardinalities(variants: DataFrame) -> DataFrame:
    """Return the exact line count and approximate distinct value count for each INFO key.

    Entries are aggregated into one HyperLogLog sketch per key and task, so they are never shuffled.
    Within a key, counting distinct entries is equivalent to counting distinct values.
    """
    entries = F.filter(F.split("INFO", ";"), info.is_entry)
    keys = F.transform("entries", lambda entry: substring_before(entry, "="))
    entries_df = compute_once(
        variants.select(entries.alias("entries")).withColumn("keys", keys),
        keys_if_repeated=F.when(has_duplicates(F.col("keys")), F.col("keys")),
    )
    is_duplicate_key = F.array_position("keys_if_repeated", F.col("info_key")) <= F.col(
        "index"
    )
    return (
        entries_df.select(
            "keys_if_repeated", F.posexplode_outer("entries").alias("index", "entry")
        )
        .dropna(subset="entry")
        .withColumn("info_key", substring_before(F.col("entry"), "="))
        .groupBy("info_key")
        .agg(
            (F.count("*") - F.count_if(is_duplicate_key)).alias("line_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg("entry", _HLL_LG_CONFIG_K)).alias(
                "distinct_values"
            ),
        )
    )
