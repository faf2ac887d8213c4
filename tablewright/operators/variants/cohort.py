"""Cohort allele frequencies across the samples in all files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.shaping import compute_once
from tablewright.operators.variants import samples

_ALLELE_KEY = ["CHROM", "POS", "REF", "allele"]


def compute_allele_frequencies(variants: DataFrame) -> DataFrame:
    """Compute frequencies per position and ALT allele from variant lines joined to their headers.

    A genotype is valid if every allele index refers to an allele on its line. A sample sequenced
    more than once is deduplicated to its last valid genotype in line order. ``allele_number``
    counts all called alleles in those genotypes, ``allele_count`` the copies of this allele, and
    ``carriers`` the samples with at least one copy. ``frequency`` is null for an allele with no
    valid genotypes.
    """
    lines_df = compute_once(
        variants, POS=F.col("POS").cast("long"), alleles=F.split("ALT", ",")
    )
    calls_df = samples.explode_sample_calls(
        lines_df, "line_id", *_ALLELE_KEY[:-1], "alleles"
    )
    calls_df = compute_once(
        calls_df, genotype=F.translate(samples.get_format_value("GT"), "|", "/")
    )
    calls_df = calls_df.filter(text.all_match(F.col("genotype"), "/", r"\d++"))
    calls_df = compute_once(
        calls_df, numbers=F.split("genotype", "/").try_cast("array<int>")
    )
    valid_calls_df = calls_df.filter(
        F.forall("numbers", lambda index: index <= F.size("alleles"))
    )

    matching_indices = F.filter(
        "numbers", lambda index: F.get("alleles", index - 1) == F.col("allele")
    )
    per_sample_df = (
        _explode_alleles(valid_calls_df)
        .groupBy(*_ALLELE_KEY, "sample_name")
        .agg(
            F.max_by(F.size("numbers"), "line_id").alias("pieces"),
            F.max_by(F.size(matching_indices), "line_id").alias("copies"),
        )
    )
    all_alleles_df = _explode_alleles(lines_df).selectExpr(
        *_ALLELE_KEY, "0 AS pieces", "0 AS copies"
    )
    return (
        per_sample_df.unionByName(all_alleles_df, allowMissingColumns=True)
        .groupBy(*_ALLELE_KEY)
        .agg(
            F.count("sample_name").alias("called_samples"),
            F.sum("pieces").alias("allele_number"),
            F.sum("copies").alias("allele_count"),
            F.count_if(F.col("copies") > 0).alias("carriers"),
            F.try_divide(F.sum("copies"), F.sum("pieces")).alias("frequency"),
        )
    )


def _explode_alleles(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "allele", F.explode(F.array_except("alleles", F.lit([".", ""])))
    )
