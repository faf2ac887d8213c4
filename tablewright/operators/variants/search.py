"""Look up variants by site, using an exact match on chromosome, position and both alleles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.variants import vcf

# INFO keys returned by default: call statistics, annotations and population frequencies.
DEFAULT_INFO_KEYS = tuple("""
    1000g2015aug_afr 1000g2015aug_all 1000g2015aug_amr 1000g2015aug_eur 1000g2015aug_sas
    AC AF AN ANNOVAR_DATE BaseQRankSum CADD13_PHRED CADD13_RawScore ClippingRankSum DP Eigen
    ExcessHet FS Func.ensGene Func.refGene Gene.ensGene Gene.refGene GeneDetail.ensGene
    GeneDetail.refGene Kaviar_AC Kaviar_AF Kaviar_AN MLEAC MLEAF MQ MQRankSum QD ReadPosRankSum
    SOR VQSLOD avsnp150 culprit cytoBand gnomAD_genome_AFR gnomAD_genome_ALL gnomAD_genome_AMR
    gnomAD_genome_ASJ gnomAD_genome_EAS gnomAD_genome_FIN gnomAD_genome_NFE gnomAD_genome_OTH
    snp138NonFlagged
    """.split())


def site_bucket(chrom: Column, pos: Column, num_buckets: int) -> Column:
    """Return the hash bucket for a chromosome and position."""
    return F.pmod(F.hash(chrom, pos.try_cast("long")), F.lit(num_buckets))


def filter_by_site(
    variants: DataFrame, chrom: str, ref: str, alt: str, pos: int
) -> DataFrame:
    """Filter variants to one site. Supports predicate pushdown to Parquet and JSON scans."""
    return variants.filter(
        (F.col("CHROM") == chrom)
        & (F.col("POS") == pos)
        & (F.col("REF") == ref)
        & (F.col("ALT") == alt)
    )


def find_variant(
    records: DataFrame,
    chrom: str,
    ref: str,
    alt: str,
    pos: int,
    info_keys: Sequence[str] = DEFAULT_INFO_KEYS,
) -> DataFrame:
    """Return all typed records at one site, with INFO filtered to ``info_keys``."""
    filtered_info = F.map_filter("INFO", lambda key, _value: key.isin(*info_keys))
    return filter_by_site(records, chrom, ref, alt, pos).withColumn(
        "INFO", filtered_info
    )


def find_file_sites(variants: DataFrame, file_name: str) -> DataFrame:
    """For each site in a file, return the match count, file count and max QUAL in other files.

    Both sides are in the same table, so this uses one scan and an aggregation, not a self-join.
    """
    per_file = (
        vcf.cast_numeric_fields(variants)
        .groupBy(*vcf.SITE_KEY, "file_name")
        .agg(F.count("*").alias("lines"), F.max("QUAL").alias("quality"))
    )
    is_other_file = F.col("file_name") != file_name
    sites = per_file.groupBy(*vcf.SITE_KEY).agg(
        F.bool_or(~is_other_file).alias("wanted"),
        F.sum(F.when(is_other_file, F.col("lines")).otherwise(0)).alias("match_count"),
        F.count_if(is_other_file).alias("file_count"),
        F.max(F.when(is_other_file, F.col("quality"))).alias("best_qual"),
    )
    return sites.filter("wanted").drop("wanted")
