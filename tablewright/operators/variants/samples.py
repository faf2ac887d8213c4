"""Parse the per-sample fields of variant lines.

Header sample names are zipped with the line's sample fields, and FORMAT keys with each field's
colon-separated values. Both zips truncate to the shorter array, then keep the last occurrence of a
duplicate name or key. Apply ``vcf.with_header`` to variant lines before passing them in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.functions.kinds import INT, type_code_to_name, infer_type_code
from tablewright.functions.pairs import zip_keep_last, get_last_value, duplicate_keys
from tablewright.operators.shaping import compute_once

# The first matching pattern sets the zygosity: all alleles 0, all equal, or any numeric alleles.
_ZYGOSITY_PATTERNS = {
    "reference": r"0+(?:[/|]0+)*+",
    "homozygous": r"(\d+)(?:[/|]\1)*+",
    "heterozygous": r"\d+(?:[/|]\d+)*+",
}


def nest_samples(variants: DataFrame) -> DataFrame:
    """Replace FORMAT and the sample fields with a ``SAMPLE`` map: name -> key -> raw value."""

    def parse_sample_field(_name: Column, field: Column) -> Column:
        return F.map_from_entries(
            zip_keep_last(F.col("format_keys"), F.split(field, ":"))
        )

    fields_by_sample = F.map_from_entries(
        zip_keep_last(_header_samples(), F.col("sample_fields"))
    )
    return (
        _with_format_keys(variants)
        .withColumn("SAMPLE", F.transform_values(fields_by_sample, parse_sample_field))
        .drop("FORMAT", "format_keys", "sample_fields", "header_samples")
    )


def serialize_samples(samples: Column | str = "SAMPLE") -> Column:
    """Serialize nested samples as tab-separated ``name:KEY=value``, sorted by name and key."""

    def serialize_sample(name: Column, values: Column) -> Column:
        pairs = F.sort_array(F.map_entries(values))
        formatted_pairs = F.transform(
            pairs, lambda pair: F.concat(pair.key, F.lit("="), pair.value)
        )
        return F.concat_ws(":", name, formatted_pairs)

    sorted_samples = F.sort_array(
        F.map_entries(F.transform_values(samples, serialize_sample))
    )
    return F.array_join(sorted_samples.value, "\t")


def explode_sample_calls(variants: DataFrame, *keep: str) -> DataFrame:
    """Explode to one row per line and ``sample_name``, with ``format_keys`` and ``pieces`` arrays.

    ``repeated_format_keys`` lists the line's duplicate FORMAT keys.
    """
    lines = compute_once(
        _with_format_keys(variants),
        repeated_names=duplicate_keys(_header_samples()),
        repeated_format_keys=duplicate_keys(F.col("format_keys")),
    )
    keep_cols = [*keep, "format_keys", "repeated_format_keys"]
    calls = _explode_pairs(
        lines, "header_samples", "sample_fields", "repeated_names", keep_cols
    )
    format_values = F.split("value", ":").alias("pieces")
    return calls.select(*keep_cols, F.col("key").alias("sample_name"), format_values)


def explode_sample_values(variants: DataFrame) -> DataFrame:
    """Explode to one row per line, sample and FORMAT value, keeping ``.`` and empty strings."""
    calls = explode_sample_calls(variants, "line_id")
    keep_cols = ["line_id", "sample_name"]
    values = _explode_pairs(
        calls, "format_keys", "pieces", "repeated_format_keys", keep_cols
    )
    return values.withColumnsRenamed({"key": "format_key", "value": "format_value"})


def infer_sample_field_types(values: DataFrame) -> DataFrame:
    """Infer each FORMAT key's type, and count its total and missing (``.``) values."""
    value = F.col("format_value")
    type_code = F.when(value == ".", INT).otherwise(infer_type_code(value))
    return values.groupBy("format_key").agg(
        type_code_to_name(F.max(type_code)).alias("inferred_type"),
        F.count("*").alias("value_count"),
        F.count_if(value == ".").alias("missing_count"),
    )


def get_format_value(format_key: str) -> Column:
    """Return a FORMAT key's value from an ``explode_sample_calls`` row, or null if absent."""
    return get_last_value(F.col("format_keys"), F.col("pieces"), format_key)


def summarize_calls(variants: DataFrame) -> DataFrame:
    """Compute per-sample call counts by zygosity and mean read depth, to detect failed samples.

    A genotype counts as missing unless all its alleles are numeric. Non-integer depths are
    ignored.
    """
    calls = compute_once(
        explode_sample_calls(variants),
        genotype=get_format_value("GT"),
        depth=get_format_value("DP"),
    )
    genotype = F.col("genotype")
    depth = F.col("depth")
    zygosity = F.coalesce(
        *[
            F.when(text.is_full_match(genotype, pattern), name)
            for name, pattern in _ZYGOSITY_PATTERNS.items()
        ],
        F.lit("missing"),
    )
    integer_depth = F.when(
        text.is_full_match(depth, text.SMALL_INTEGER_PATTERN), depth.cast("long")
    )
    counts = [
        F.count_if(F.col("zygosity") == name).alias(f"{name}_calls")
        for name in (*_ZYGOSITY_PATTERNS, "missing")
    ]
    return (
        calls.withColumn("zygosity", zygosity)
        .groupBy("sample_name")
        .agg(*counts, F.avg(integer_depth).alias("mean_depth"))
    )


def _explode_pairs(
    df: DataFrame,
    keys_col: str,
    values_col: str,
    duplicates_col: str,
    keep: Sequence[str],
) -> DataFrame:
    """Explode two arrays with ``zip_keep_last`` semantics. Avoids lambdas so codegen applies."""
    with_pair_count = compute_once(
        df, paired=F.least(F.size(keys_col), F.size(values_col))
    )
    index = F.col("index")
    key = F.get(keys_col, F.col("index"))
    later_keys = F.slice(
        keys_col, index + 2, F.greatest(F.col("paired") - index - 1, F.lit(0))
    )
    is_overridden = F.array_contains(duplicates_col, key) & F.array_contains(
        later_keys, key
    )
    return (
        with_pair_count.select(
            "*", F.posexplode_outer(values_col).alias("index", "value")
        )
        .filter(key.isNotNull() & ~is_overridden)
        .select(*keep, key.alias("key"), "value")
    )


def _header_samples() -> Column:
    return F.coalesce("header_samples", F.array())


def _with_format_keys(variants: DataFrame) -> DataFrame:
    return compute_once(variants, format_keys=F.split("FORMAT", ":"))
