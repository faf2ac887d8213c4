"""Streaming jobs for variant call (VCF) lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.variants import info_profile, predictors, vcf
from tablewright.operators.variants.predictors import SCORE_SUM_COLUMN, WEIGHTS, Weights
from tablewright.streaming.jobs import (
    AppendSink,
    StreamJob,
    append_results,
    upsert_result,
)

DAMAGING = "harmful"
REJECTED_LINES = "quarantine/lines"
INFO_TYPES = "info_types"


def publish_damaging(
    lines_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    weights: Weights = WEIGHTS,
) -> StreamJob:
    """Append variants that any predictor classifies as damaging to the JSON folder ``harmful``.

    Scoring does not require a header. Malformed lines and lines with unknown codes are quarantined.
    """
    score_lines = partial(predictors.line_verdicts, weights=weights)
    sinks = {
        DAMAGING: AppendSink(_select_damaging, "json"),
        REJECTED_LINES: AppendSink(vcf.rejected_lines),
    }
    return append_results(lines_df, score_lines, sinks, output_dir, interval)


def track_info_types(
    lines_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamJob:
    """Maintain ``info_types``, the inferred type of each INFO key, widened as lines arrive."""
    types_df = info_profile.info_types(vcf.parse_variant_lines(lines_df))
    return upsert_result(types_df, INFO_TYPES, ["info_key"], output_dir, interval)


def _select_damaging(verdicts: DataFrame) -> DataFrame:
    damaging_df = predictors.filter_damaging(predictors.filter_scored(verdicts))
    return damaging_df.select(
        "line_id", "file_name", *vcf.SITE_KEY, "predictor_count", SCORE_SUM_COLUMN
    ).withColumn("POS", F.col("POS").cast("long"))
