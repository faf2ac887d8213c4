"""Read variants from VCF files and from JSON: typed records, scores and JSON array archives."""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.variants import samples, vcf
from tablewright.operators.variants.predictors import SCORE_SUM_COLUMN, WEIGHTS, Weights
from tablewright.operators.variants.search import site_bucket
from tablewright.runtime import filesystem
from tablewright.runtime.sizing import estimated_bytes
from tablewright.sources.json_records import read_json
from tablewright.sources.lines import read_lines

_TEXT_RECORD_SCHEMA = {
    "line_id": "bigint",
    **dict.fromkeys(vcf.FIXED_FIELDS, "string"),
    "INFO": "map<string,string>",
    "SAMPLE": "map<string,map<string,string>>",
}
_TYPED_RECORD_SCHEMA = {
    **_TEXT_RECORD_SCHEMA,
    "POS": "bigint",
    "QUAL": "double",
    "INFO": "map<string,variant>",
}

RECORD_FIELDS = tuple(_TEXT_RECORD_SCHEMA)

# Typed records are partitioned by bucket, with a sidecar file that stores the bucket count.
BUCKET = "site_bucket"
_BUCKET_COUNT = "_SITE_BUCKETS"
_FEWEST_BUCKETS = 16
_MOST_BUCKETS = 1 << 16
_INPUT_BYTES_PER_BUCKET = 32 << 20


class VariantCalls(NamedTuple):
    """VCF data lines, split into parsed records and rejects with a rejection reason."""

    records: DataFrame
    rejects: DataFrame


def read_vcf(spark: SparkSession, location: str) -> VariantCalls:
    """Read plain or gzip VCF files, or their line table, applying each file's own headers.

    A record has its line ID and file name, the eight fixed fields as text and a nested ``SAMPLE``.
    """
    lines = read_lines(spark, location)
    records = samples.nest_samples(
        vcf.with_header(vcf.parse_variant_lines(lines), lines)
    )
    return VariantCalls(records, vcf.rejected_lines(vcf.validate_lines(lines)))


def estimate_bucket_count(spark: SparkSession, source: str) -> int:
    """Estimate the number of buckets from the total size of the files at ``source``."""
    files = spark.read.load(str(source), "binaryFile", recursiveFileLookup=True)
    num_buckets = ceil(estimated_bytes(files) / _INPUT_BYTES_PER_BUCKET)
    return min(max(num_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)


def write_bucket_metadata(
    spark: SparkSession, records_path: str, num_buckets: int
) -> None:
    """Write the bucket count file, which marks a directory as partitioned by ``site_bucket``."""
    filesystem.write_text(
        spark, filesystem.join(records_path, _BUCKET_COUNT), str(num_buckets)
    )


def read_site_bucket(
    spark: SparkSession, location: str, chrom: str, pos: int, arrays: bool = False
) -> DataFrame:
    """Read the typed records in a position's bucket, or all records if the data is not bucketed."""
    metadata_path = filesystem.join(location, _BUCKET_COUNT)
    if not filesystem.is_file(spark, metadata_path):
        return read_typed_records(spark, location, arrays)
    bucket = site_bucket(
        F.lit(chrom), F.lit(pos), int(filesystem.read_text(spark, metadata_path))
    )
    partition_path = filesystem.join(
        location, f"{BUCKET}={spark.range(1).select(bucket).first()[0]}"
    )
    if filesystem.exists(spark, partition_path):
        return read_typed_records(spark, partition_path)
    return spark.read.json([], _to_ddl(_TYPED_RECORD_SCHEMA))


def read_typed_records(
    spark: SparkSession, location: str, arrays: bool = False
) -> DataFrame:
    """Read typed records, preserving the JSON type of each INFO value."""
    return read_json(spark, location, _to_ddl(_TYPED_RECORD_SCHEMA), arrays)


def read_records(spark: SparkSession, location: str, arrays: bool = False) -> DataFrame:
    """Read typed or untyped records, with POS and QUAL as numbers and all INFO values as strings.

    With ``arrays``, each file is an archive that holds one indented JSON array.
    """
    return vcf.cast_numeric_fields(
        read_json(spark, location, _to_ddl(_TEXT_RECORD_SCHEMA), arrays)
    )


def read_scores(
    spark: SparkSession, location: str, weights: Weights = WEIGHTS, arrays: bool = False
) -> DataFrame:
    """Read saved predictor scores. POS is read as a string to preserve leading zeros."""
    columns = {
        **dict.fromkeys([*vcf.SITE_KEY, *weights], "string"),
        SCORE_SUM_COLUMN: "double",
    }
    return read_json(spark, location, _to_ddl(columns), arrays)


def _to_ddl(columns: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
