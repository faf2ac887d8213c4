"""Parse VCF lines into fields, and join each line to its header.

A *variant line* does not start with ``#``, has at least the eight fixed fields, and has a numeric
POS. Its *site* is its chromosome, position and both alleles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.as_of import join_as_of
from tablewright.operators.shaping import compute_once

FIXED_FIELDS = ("CHROM", "POS", "ID", "REF", "ALT", "QUAL", "FILTER", "INFO")
SITE_KEY = ("CHROM", "POS", "REF", "ALT")
NO_DATA = "no_data"

_NAMED_FIELDS = (*FIXED_FIELDS, "FORMAT")


def validate_lines(lines: DataFrame, keep_all: bool = False) -> DataFrame:
    """Split data lines into string fields, and add a rejection ``reason`` to invalid lines.

    Blank lines and lines starting with ``#`` are dropped, or marked ``NO_DATA`` if ``keep_all`` is
    set. ``sample_fields`` is an array of the fields after FORMAT. The transformation is stateless,
    so ``lines`` may be a streaming DataFrame.
    """
    line = F.col("line_text")
    is_data_line = ~line.startswith("#") & ~text.is_blank(line)
    selected_lines = lines if keep_all else lines.filter(is_data_line)
    reason = F.coalesce(
        F.when(F.lit(keep_all) & ~is_data_line, NO_DATA),
        F.when(F.size("fields") < len(FIXED_FIELDS), "few_fields"),
        F.when(
            ~text.is_full_match(
                F.get("fields", FIXED_FIELDS.index("POS")), r"\d{1,18}"
            ),
            "bad_pos",
        ),
    )
    return compute_once(selected_lines, fields=_fields(line)).select(
        *lines.columns,
        reason.alias("reason"),
        *[
            F.get("fields", index).alias(name)
            for index, name in enumerate(_NAMED_FIELDS)
        ],
        _extract_sample_fields(F.col("fields")).alias("sample_fields"),
    )


def parse_variant_lines(lines: DataFrame) -> DataFrame:
    """Parse the valid variant lines, keeping duplicates and raw field values."""
    return validate_lines(lines).filter(F.isnull("reason")).drop("reason", "line_text")


def rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, in the quarantine schema."""
    rejected = checked.filter(F.col("reason") != NO_DATA)
    return rejected.select("line_id", "file_name", "reason", "line_text")


def is_header() -> Column:
    """Return whether a line is a ``#CHROM`` header, which lists the sample names."""
    return F.col("line_text").startswith("#CHROM")


def cast_numeric_fields(variants: DataFrame) -> DataFrame:
    """Cast POS to long and QUAL to double. Invalid values become null."""
    return variants.withColumns(
        {"POS": F.col("POS").try_cast("long"), "QUAL": text.to_number(F.col("QUAL"))}
    )


def sort_by_site(variants: DataFrame) -> DataFrame:
    """Sort variants by chromosome and numeric position into roughly equal range partitions."""
    sort_keys = ["CHROM", F.col("POS").try_cast("long"), "line_id"]
    return variants.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)


def with_header(df: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``header_samples`` from the nearest preceding ``#CHROM`` line in the same file.

    Null if no header precedes the row. Merged files have multiple headers with different samples.
    """
    headers = lines.filter(is_header()).select(
        "file_name",
        "line_id",
        _extract_sample_fields(_fields(F.col("line_text"))).alias("header_samples"),
    )
    return join_as_of(df, headers, group="file_name", position="line_id")


def audit_lines(lines: DataFrame) -> DataFrame:
    """Return one row per data line and ``issue``, with a ``rejected`` flag.

    ``few_fields`` and ``bad_pos`` reject the line. The other issues cause data loss during parsing:
    ``bad_qual``, ``no_header``, and a ``sample_count`` mismatch with the header.
    """
    quality = F.col("QUAL")
    line_checks = validate_lines(lines).select(
        "line_id",
        "file_name",
        "reason",
        ((quality != ".") & text.to_number(quality).isNull()).alias("bad_qual"),
        F.size("sample_fields").alias("samples"),
    )
    data_loss_issues = F.array(
        F.when(F.col("bad_qual"), "bad_qual"),
        F.when(F.isnull("header_samples"), "no_header").when(
            F.size("header_samples") != F.col("samples"), "sample_count"
        ),
    )
    is_rejected = F.isnotnull("reason")
    issues = F.explode(
        F.when(is_rejected, F.array("reason")).otherwise(data_loss_issues)
    )
    return (
        with_header(line_checks, lines)
        .select(
            "line_id", "file_name", issues.alias("issue"), is_rejected.alias("rejected")
        )
        .dropna(subset="issue")
    )


def _fields(line: Column) -> Column:
    """Split a line into the named fields, followed by one string holding all sample fields."""
    return F.split(line, "\t", len(_NAMED_FIELDS) + 1)


def _extract_sample_fields(fields: Column) -> Column:
    return F.coalesce(F.split(F.get(fields, len(_NAMED_FIELDS)), "\t"), F.array())
