"""Predicted damage by variant, gene and sample. Each function takes a table of VCF lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import to_number
from tablewright.operators.numbering import rank_rows
from tablewright.operators.variants import predictors, samples, vcf
from tablewright.operators.variants.info import GENE_KEY, POPULATION_FREQUENCY_KEY
from tablewright.operators.variants.predictors import SCORE_SUM_COLUMN, WEIGHTS, Weights

# Matches a genotype with at least one ALT allele (an allele index above 0).
_ALT_GENOTYPE_PATTERN = r"(?:\A|[/|])0*+[1-9]\d*+(?:[/|]|\z)"


def filter_rare_damaging(
    lines: DataFrame, frequency_threshold: float = 0.01, weights: Weights = WEIGHTS
) -> DataFrame:
    """Return damaging PASS variants with a population frequency unknown or below the threshold."""
    annotated_df = predictors.score_lines(
        lines, weights, gene=GENE_KEY, frequency=POPULATION_FREQUENCY_KEY
    )
    passing_df = predictors.filter_damaging(
        predictors.filter_scored(annotated_df)
    ).filter(F.col("FILTER") == "PASS")
    return (
        vcf.cast_numeric_fields(passing_df)
        .withColumn("frequency", to_number(F.col("frequency")))
        .filter(F.coalesce(F.col("frequency") < frequency_threshold, F.lit(True)))
        .select("line_id", *vcf.SITE_KEY, "gene", "frequency", SCORE_SUM_COLUMN)
    )


def rank_genes(lines: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Rank genes by total score over their distinct sites, using each site's maximum score."""
    scored_df = predictors.filter_scored(
        predictors.score_lines(lines, weights, genes=GENE_KEY)
    )
    sites_df = (
        vcf.cast_numeric_fields(scored_df)
        .select(
            F.explode(F.split("genes", ",")).alias("gene"),
            *vcf.SITE_KEY,
            SCORE_SUM_COLUMN,
        )
        .filter(F.col("gene") != "")
        .groupBy("gene", *vcf.SITE_KEY)
        .agg(F.max(SCORE_SUM_COLUMN).alias("score"))
    )
    genes_df = sites_df.groupBy("gene").agg(
        F.count("*").alias("site_count"),
        F.count_if(F.col("score") > 0).alias("damaging_sites"),
        F.sum("score").alias("total_score"),
    )
    return rank_rows(genes_df, "total_score", "gene", "gene_rank")


def compute_sample_burden(lines: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Count each sample's distinct carried sites and damaging sites, and sum their scores.

    A line with an unknown predictor code still counts as carried, but has no score.
    """
    annotated_df = predictors.score_lines(lines, weights)
    variants_df = annotated_df.filter(
        F.isnull("reason") | (F.col("reason") == predictors.UNKNOWN_CODE)
    )
    calls_df = samples.explode_sample_calls(
        vcf.with_header(vcf.cast_numeric_fields(variants_df), lines),
        *vcf.SITE_KEY,
        SCORE_SUM_COLUMN,
    )

    # Non-carrier calls get a null site key, so they pre-aggregate to one row per sample and task.
    carried_site_key = [
        F.when(F.col("carries"), F.col(name)).alias(name) for name in vcf.SITE_KEY
    ]
    sites_df = (
        calls_df.withColumn(
            "carries", samples.get_format_value("GT").rlike(_ALT_GENOTYPE_PATTERN)
        )
        .groupBy("sample_name", *carried_site_key)
        .agg(F.max(F.when(F.col("carries"), F.col(SCORE_SUM_COLUMN))).alias("score"))
    )
    return sites_df.groupBy("sample_name").agg(
        F.count("POS").alias("carried_sites"),
        F.count_if(F.col("score") > 0).alias("damaging_sites"),
        F.coalesce(F.sum("score"), F.lit(0.0)).alias("burden"),
    )
