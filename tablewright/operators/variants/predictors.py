"""Score variants by summing the weights of their damage predictor codes.

A variant is *scored* if it has a code from at least one predictor and no unknown codes.
Scoring is a per-row projection without type inference or a shuffle, so it also runs on streams.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.shaping import compute_once, quoted
from tablewright.operators.variants import info, vcf

Weights = Mapping[str, Mapping[str, float]]

# Code weights by predictor INFO key. Keys must match exactly, so the common spelling
# "fathmm-MKL_coding_pred" is not scored unless the caller's weights include it.
WEIGHTS: Weights = {
    "FATHMM_pred": {"D": 1.0, "T": 0.0},
    "LRT_pred": {"D": 1.0, "N": 0.0, "U": 0.0},
    "MetaLR_pred": {"D": 1.0, "T": 0.0},
    "MetaSVM_pred": {"D": 1.0, "T": 0.0},
    "MutationAssessor_pred": {"H": 1.0, "M": 0.5, "L": 0.25, "N": 0.0},
    "MutationTaster_pred": {"D": 1.0, "A": 1.0, "P": 0.0, "N": 0.0},
    "PROVEAN_pred": {"D": 1.0, "N": 0.0},
    "Polyphen2_HDIV_pred": {"D": 1.0, "P": 0.5, "B": 0.0},
    "Polyphen2_HVAR_pred": {"D": 1.0, "P": 0.5, "B": 0.0},
    "SIFT_pred": {"D": 1.0, "T": 0.0},
    "fathmm_MKL_coding_pred": {"D": 1.0, "N": 0.0},
}
SCORE_SUM_COLUMN = "sum_predictor_values"
UNKNOWN_CODE = "unknown_code"
# The columns that scoring adds alongside the predictor codes.
SCORING_COLUMNS = ("predictor_count", SCORE_SUM_COLUMN, "reason")


def score_lines(
    lines: DataFrame, weights: Weights = WEIGHTS, **info_keys: str
) -> DataFrame:
    """Annotate each data line with its predictor codes, their count, the score and a ``reason``.

    The rejection reason is null for valid lines. ``info_keys`` maps additional output columns to
    INFO keys; each column holds its key's last value.
    """
    keys_by_column = {**{key: key for key in weights}, **info_keys}
    return _score_predictor_codes(
        info.with_info_values(vcf.validate_lines(lines), keys_by_column), weights
    )


def line_verdicts(lines: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Return one row per line with only the columns needed for the score and quarantine outputs."""
    validated_df = vcf.validate_lines(lines, keep_all=True)
    annotated_df = _score_predictor_codes(
        info.with_info_values(validated_df, {key: key for key in weights}), weights
    )
    rejected_text = F.when(F.col("reason") != vcf.NO_DATA, F.col("line_text")).alias(
        "line_text"
    )
    return annotated_df.select(
        "line_id",
        "file_name",
        *vcf.SITE_KEY,
        *code_columns(weights).values(),
        *SCORING_COLUMNS,
        rejected_text,
    )


def judge_records(records: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Score stored records, whose INFO is a map of strings, in the same way as ``score_lines``.

    A null map value represents a non-finite float and is treated as an unknown code.
    """
    info_map = F.col("INFO")
    code_cols = {
        key: F.when(
            F.map_contains_key(info_map, key), F.coalesce(info_map[key], F.lit(""))
        )
        for key in weights
    }
    return _score_predictor_codes(
        records.withColumns({**code_cols, "reason": F.lit(None).cast("string")}),
        weights,
    )


def filter_scored(annotated_df: DataFrame) -> DataFrame:
    """Return valid rows with at least one predictor code, including those with a score of 0."""
    return annotated_df.filter(F.isnull("reason") & (F.col("predictor_count") > 0))


def filter_damaging(scored_df: DataFrame) -> DataFrame:
    """Return the scored rows with a positive score."""
    return scored_df.filter(F.col(SCORE_SUM_COLUMN) > 0)


def code_columns(weights: Weights) -> dict[str, Column]:
    """Map each predictor's INFO key to its code column, quoted because keys may contain dots."""
    return {key: F.col(quoted(key)) for key in weights}


def lookup_weight(code: Column, code_weights: Mapping[str, float]) -> Column:
    """Return a predictor code's weight: 0 if the code is missing, or null if it is unknown."""
    weight = F.when(code.isNull(), 0.0)
    for known_code, value in code_weights.items():
        weight = weight.when(code == known_code, value)
    return weight


def _score_predictor_codes(df: DataFrame, weights: Weights) -> DataFrame:
    code_cols = code_columns(weights)
    total_score = reduce(
        add, [lookup_weight(code, weights[key]) for key, code in code_cols.items()]
    )
    count = reduce(add, [code.isNotNull().cast("long") for code in code_cols.values()])
    annotated_df = compute_once(
        df, predictor_count=count, **{SCORE_SUM_COLUMN: total_score}
    )
    return annotated_df.withColumn(
        "reason", F.coalesce("reason", F.when(F.isnull(SCORE_SUM_COLUMN), UNKNOWN_CODE))
    )
