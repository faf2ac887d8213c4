"""Audits of predictor code frequencies and pairwise agreement between predictors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.variants import info, predictors, vcf
from tablewright.operators.variants.predictors import WEIGHTS, Weights


def audit_predictor_codes(lines: DataFrame, weights: Weights = WEIGHTS) -> DataFrame:
    """Count the codes of all ``*_pred`` keys, flagging unknown codes and unscored keys."""
    counts_df = (
        vcf.parse_variant_lines(lines)
        .select(
            F.inline(info.deduplicated_info_pairs("_pred")).alias("info_key", "code")
        )
        .groupBy("info_key", "code")
        .agg(F.count("*").alias("line_count"))
    )
    key, code = F.col("info_key"), F.col("code")
    weight = F.coalesce(
        *[
            F.when(key == name, predictors.lookup_weight(code, codes))
            for name, codes in weights.items()
        ]
    )
    status = (
        F.when(~key.isin(*weights), "ignored_key")
        .when(F.isnull("weight"), predictors.UNKNOWN_CODE)
        .otherwise("weighted")
    )
    return counts_df.withColumn("weight", weight).select(
        key, code, status.alias("status"), "weight", "line_count"
    )


def compute_predictor_agreement(
    lines: DataFrame, weights: Weights = WEIGHTS
) -> DataFrame:
    """Compute pairwise predictor agreement (damaging or benign) over the scored lines.

    Lines are pre-aggregated by prediction pattern, which has low cardinality. Only those counts
    are exploded over the fixed list of predictor pairs.
    """
    pairs = array_literal(
        [
            {"a": a, "predictor_a": predictor_a, "b": b, "predictor_b": predictor_b}
            for (a, predictor_a), (b, predictor_b) in combinations(
                enumerate(sorted(weights)), 2
            )
        ],
        "struct<a: int, predictor_a: string, b: int, predictor_b: string>",
    )
    damaging_count = F.get("verdicts", "a") + F.get("verdicts", "b")
    conditions = {
        "both_present": damaging_count.isNotNull(),
        "both_harmful": damaging_count == 2,
        "both_harmless": damaging_count == 0,
    }
    line_counts = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    agreement_count = F.col("both_harmful") + F.col("both_harmless")
    return (
        _count_prediction_patterns(lines, weights)
        .select("*", F.inline(pairs))
        .groupBy("predictor_a", "predictor_b")
        .agg(*line_counts)
        .withColumn("agreement", F.try_divide(agreement_count, "both_present"))
    )


def _count_prediction_patterns(lines: DataFrame, weights: Weights) -> DataFrame:
    """Count scored lines by ``verdicts``, an array of predictions ordered by predictor name.

    A prediction is 1 for damaging, 0 for benign and null if missing. A zero-count placeholder row
    is added so that every predictor pair is listed even when no lines are scored.
    """
    code_cols = predictors.code_columns(weights)
    predictions = [
        F.when(
            code_cols[key].isNotNull(),
            predictors.lookup_weight(code_cols[key], weights[key]) > 0,
        )
        for key in sorted(weights)
    ]
    scored_df = predictors.filter_scored(predictors.score_lines(lines, weights))
    patterns_df = scored_df.groupBy(
        F.array(*predictions).cast("array<tinyint>").alias("verdicts")
    ).count()
    placeholder_df = lines.sparkSession.range(1, numPartitions=1).select(
        F.lit(0).alias("count")
    )
    return patterns_df.unionByName(placeholder_df, allowMissingColumns=True)
