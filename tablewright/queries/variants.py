"""Parsing, type inference, search and scoring for the VCF files in the ``vcf_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.variants import (
    cohort,
    damage,
    info,
    info_profile,
    pathogenicity,
    predictor_audits,
    samples,
    search,
    vcf,
)
from tablewright.plans import variants as jobs
from tablewright.queries import table_path
from tablewright.runtime.scratch import scratch_path
from tablewright.sources.lines import read_lines

COHORT_FILE = "cohort_merged.vcf.gz"


def parse_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per variant line, with its fixed fields as strings and its sample names."""
    records_df, _ = jobs.import_variants(
        spark, vcf_path(data_dir), scratch_path(spark, "variants")
    )
    return records_df.withColumn("names", F.sort_array(F.map_keys("SAMPLE"))).select(
        "line_id",
        "file_name",
        *vcf.FIXED_FIELDS,
        F.array_join("names", ",").alias("sample_names"),
        F.size("names").cast("long").alias("sample_count"),
    )


def import_vcf_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored data lines with their sample values and rejected lines with their raw text."""
    output_path = scratch_path(spark, "variants")
    records_df, rejects_df = jobs.import_variants(
        spark, vcf_path(data_dir), output_path
    )
    stored_lines_df = records_df.select(
        "line_id",
        "file_name",
        F.lit("stored").alias("status"),
        *vcf.FIXED_FIELDS,
        samples.serialize_samples().alias("sample_text"),
    )
    rejected_lines_df = rejects_df.withColumnsRenamed(
        {"reason": "status", "line_text": "rejected_text"}
    )
    return stored_lines_df.unionByName(rejected_lines_df, allowMissingColumns=True)


def parse_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode sample values using each line's own FORMAT keys."""
    return samples.explode_sample_values(_read_variants_with_headers(spark, data_dir))


def infer_sample_field_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each FORMAT key and count its missing values."""
    return samples.infer_sample_field_types(parse_samples(spark, data_dir))


def sample_call_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize reference, homozygous, heterozygous and missing calls and mean depth per sample."""
    return samples.summarize_calls(_read_variants_with_headers(spark, data_dir))


def cohort_allele_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alternate allele frequencies across the cohort, counting each sample once."""
    return cohort.compute_allele_frequencies(
        _read_variants_with_headers(spark, data_dir)
    )


def vcf_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that cannot be parsed or that lose data when parsed."""
    return jobs.audit_lines(spark, vcf_path(data_dir), scratch_path(spark, "variants"))


def extract_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw INFO string of each variant."""
    return info.extract_info(_read_variants(spark, data_dir))


def info_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct values of each INFO key."""
    return info_profile.get_distinct_info_values(_read_variants(spark, data_dir))


def infer_info_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each INFO key from all its values."""
    return info_profile.info_types(_read_variants(spark, data_dir)).drop("entry_count")


def info_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find INFO keys whose type differs across files, and the lines that cause the drift."""
    return info_profile.detect_type_drift(_read_variants(spark, data_dir))


def info_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the variant count and approximate cardinality of each INFO key."""
    return info_profile.estimate_cardinalities(_read_variants(spark, data_dir))


def vcf_to_typed_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the VCF files to typed JSON records and read back every INFO value."""
    output_path = scratch_path(spark, "variants")
    jobs.convert_to_json(spark, vcf_path(data_dir), output_path)
    return jobs.read_info_values(spark, output_path)


def variant_wide_typed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a wide variant table with one typed column per INFO key.

    Nested samples are serialized as JSON strings in the returned DataFrame.
    """
    wide_df = jobs.store_wide_table(
        spark, vcf_path(data_dir), scratch_path(spark, "variants")
    )
    return wide_df.withColumn("SAMPLE", F.to_json("SAMPLE"))


def find_variants_batch(
    spark: SparkSession, data_dir: str, file_name: str = COHORT_FILE
) -> DataFrame:
    """Look up every site from ``file_name`` in all other files in a single batch."""
    return search.find_file_sites(_read_variants(spark, data_dir), file_name)


def predictor_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the codes of all predictor-like keys, including those not recognized by scoring."""
    return predictor_audits.audit_predictor_codes(_read_vcf_lines(spark, data_dir))


def predictor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agreement rate for each pair of predictors."""
    return predictor_audits.compute_predictor_agreement(
        _read_vcf_lines(spark, data_dir)
    )


def gene_damage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genes by the total score of their distinct variants."""
    return damage.rank_genes(_read_vcf_lines(spark, data_dir))


def sample_damage_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the scores of the damaging variants that each sample carries."""
    return damage.compute_sample_burden(_read_vcf_lines(spark, data_dir))


def rare_damaging_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PASS variants that are rare in the population and called damaging by any predictor."""
    return damage.filter_rare_damaging(_read_vcf_lines(spark, data_dir))


def predictor_weight_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on clinical labels and predict each scored variant's probability of pathogenicity."""
    return pathogenicity.predict_pathogenicity(_read_vcf_lines(spark, data_dir))


def vcf_path(data_dir: str) -> str:
    """Return the path of the ``vcf_lines`` table in ``data_dir``."""
    return table_path(data_dir, "vcf_lines")


def _read_vcf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, vcf_path(data_dir))


def _read_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return vcf.parse_variant_lines(_read_vcf_lines(spark, data_dir))


def _read_variants_with_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = _read_vcf_lines(spark, data_dir)
    return vcf.with_header(vcf.parse_variant_lines(lines_df), lines_df)
