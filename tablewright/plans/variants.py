"""Convert, store, search and score variant call files.

``source`` is a file, folder or glob of plain or gzipped VCF files with any file name, or a table of
their lines. Invalid data lines are written to ``quarantine/lines`` with a rejection reason.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.variants import (
    info_profile,
    predictors,
    samples,
    search,
    typed,
    vcf,
    wide,
)
from tablewright.operators.variants.predictors import (
    SCORE_SUM_COLUMN,
    WEIGHTS,
    Weights,
    code_columns,
)
from tablewright.runtime import filesystem
from tablewright.runtime.concurrency import run_concurrently
from tablewright.runtime.scratch import materialize
from tablewright.sources import variants as stored
from tablewright.sources.lines import read_lines, stage_lines
from tablewright.sources.output import OutputFolder

CALLS = "calls"
RECORDS = "records"
INFO_TYPES = "info_types"
WIDE_TABLE = "variants"
SCORES = "scores"
DAMAGING = "harmful"
REJECTED_LINES = "quarantine/lines"
REJECTED_RECORDS = "quarantine/records"


def import_variants(
    spark: SparkSession, source: str, output: str
) -> stored.VariantCalls:
    """Write nested records to the Parquet table ``calls`` and quarantine invalid data lines.

    Return both tables, read back from storage.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    records, rejected = stored.read_vcf(spark, source)
    written = folder.write_tables({CALLS: records, REJECTED_LINES: rejected})
    return stored.VariantCalls(written[CALLS], written[REJECTED_LINES])


def audit_lines(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Quarantine malformed lines and report them along with lines that lose data when parsed."""
    folder = OutputFolder(spark, output, inputs=[source])
    lines = read_lines(spark, source)
    issues, _ = run_concurrently(
        spark,
        lambda: vcf.audit_lines(lines),
        lambda: folder.write_table(
            REJECTED_LINES, vcf.rejected_lines(vcf.validate_lines(lines))
        ),
    )
    return issues


def convert_to_json(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write one typed JSON record per variant line to ``records`` and return the stored records.

    INFO types are first inferred from the full input and written to ``info_types``. Records are
    bucketed by position, so a lookup reads only one bucket. Skewed buckets are split across tasks.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    variants, info_types = _import_with_types(read_lines(spark, source), folder)
    num_buckets = stored.estimate_bucket_count(spark, source)
    bucket = search.site_bucket(F.col("CHROM"), F.col("POS"), num_buckets)
    bucketed = variants.withColumn(stored.BUCKET, bucket).hint(
        "rebalance", stored.BUCKET
    )
    records = typed.cast_variants(samples.nest_samples(bucketed), info_types)
    records = records.select(*stored.RECORD_FIELDS, stored.BUCKET)
    written = folder.write_json(
        RECORDS, records, keep_nulls=True, folders_by=[stored.BUCKET]
    )
    stored.write_bucket_metadata(spark, filesystem.join(output, RECORDS), num_buckets)
    return written


def read_info_values(spark: SparkSession, converted_dir: str) -> DataFrame:
    """Return one typed row per INFO value from a ``convert_to_json`` output folder."""
    records = stored.read_records(spark, filesystem.join(converted_dir, RECORDS))
    info_types = spark.read.parquet(filesystem.join(converted_dir, INFO_TYPES))
    return typed.explode_typed_values(records, info_types, "CHROM", "POS", "QUAL")


def store_wide_table(
    spark: SparkSession, source: str, output: str, keys: Collection[str] | None = None
) -> DataFrame:
    """Write the Parquet table ``variants`` with one typed column per INFO key and return it.

    Rows are range-partitioned by CHROM and POS, so a site lookup can skip most row groups using
    their statistics, while a large chromosome still spans many files. If ``keys`` is given, only
    those keys become columns, and the rest keep their types in the ``other_info`` map.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    variants, info_types = _import_with_types(read_lines(spark, source), folder)
    sorted_variants = samples.nest_samples(vcf.sort_by_site(variants))
    return folder.write_table(
        WIDE_TABLE, wide.build_wide_table(sorted_variants, info_types, keys)
    )


def find_variant(
    spark: SparkSession,
    chrom: str,
    ref: str,
    alt: str,
    pos: int,
    records: str,
    arrays: bool = False,
) -> DataFrame:
    """Look up typed JSON records by site, returning fixed fields, selected INFO keys and all samples.

    Reads a single bucket for ``convert_to_json`` output and does a full scan otherwise. Set
    ``arrays`` if each file at ``records`` contains one JSON array instead of JSON Lines.
    """
    typed_records = stored.read_site_bucket(spark, records, chrom, pos, arrays)
    return search.find_variant(typed_records, chrom, ref, alt, pos)


def find_in_table(
    spark: SparkSession, chrom: str, ref: str, alt: str, pos: int, table: str
) -> DataFrame:
    """Look up a site in a stored wide table, using predicate pushdown to skip row groups."""
    return search.filter_by_site(spark.read.parquet(table), chrom, ref, alt, pos)


def score_records(
    spark: SparkSession,
    records: str,
    output: str,
    arrays: bool = False,
    weights: Weights = WEIGHTS,
) -> DataFrame:
    """Score stored JSON records, write the scored records to ``scores`` and return them.

    Records with an unknown predictor code are written to ``quarantine/records`` instead. Set
    ``arrays`` if each file at ``records`` contains one JSON array instead of JSON Lines.
    """
    folder = OutputFolder(spark, output, inputs=[records])
    evaluated = predictors.judge_records(
        stored.read_records(spark, records, arrays), weights
    )
    output_columns = ["line_id", *vcf.SITE_KEY, *code_columns(weights).values()]
    results = materialize(
        evaluated.select(*output_columns, *predictors.SCORING_COLUMNS), "verdicts"
    )
    rejected = results.dropna(subset="reason").select(*output_columns, "reason")
    scores = predictors.filter_scored(results).select(*output_columns, SCORE_SUM_COLUMN)
    return _write_scores(folder, scores, REJECTED_RECORDS, rejected)


def score_files(
    spark: SparkSession, source: str, output: str, weights: Weights = WEIGHTS
) -> DataFrame:
    """Score VCF files directly, write the scored lines to ``scores`` and return them.

    This needs no type inference or headers, so the files are read once and POS remains a string.
    Lines with an unknown predictor code are quarantined along with malformed lines.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    results = stage_lines(
        spark, source, partial(predictors.line_verdicts, weights=weights)
    )
    scores = predictors.filter_scored(results).select(
        *vcf.SITE_KEY, *code_columns(weights).values(), SCORE_SUM_COLUMN
    )
    return _write_scores(folder, scores, REJECTED_LINES, vcf.rejected_lines(results))


def keep_harmful(
    spark: SparkSession,
    scores: str,
    output: str,
    arrays: bool = False,
    weights: Weights = WEIGHTS,
) -> DataFrame:
    """Write the stored scores with a positive sum to ``harmful`` and return them.

    Set ``arrays`` if each file at ``scores`` contains one JSON array instead of JSON Lines.
    """
    damaging = predictors.filter_damaging(
        stored.read_scores(spark, scores, weights, arrays)
    )
    return OutputFolder(spark, output, inputs=[scores]).write_json(DAMAGING, damaging)


def _import_with_types(
    lines: DataFrame, folder: OutputFolder
) -> tuple[DataFrame, DataFrame]:
    """Write inferred INFO types and rejected lines; return variants with headers, and the types.

    This scans the lines once. Evaluating the returned variants triggers a second scan.
    """
    info_types, non_variant_lines = info_profile.infer_types_and_split_lines(lines)
    rejected = vcf.rejected_lines(non_variant_lines)
    variants, written = run_concurrently(
        lines.sparkSession,
        lambda: vcf.with_header(vcf.parse_variant_lines(lines), non_variant_lines),
        lambda: folder.write_tables({INFO_TYPES: info_types, REJECTED_LINES: rejected}),
    )
    return variants, written[INFO_TYPES]


def _write_scores(
    folder: OutputFolder, scores: DataFrame, quarantine_table: str, rejected: DataFrame
) -> DataFrame:
    written, _ = run_concurrently(
        scores.sparkSession,
        lambda: folder.write_json(SCORES, scores),
        lambda: folder.write_table(quarantine_table, rejected),
    )
    return written
