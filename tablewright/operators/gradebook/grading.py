"""Impute missing scores and compute weighted final grades.

All operations are row-wise projections, so they need no shuffle and support streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.across import row_mean
from tablewright.functions.rounding import round_score
from tablewright.operators.gradebook.cells import parse_scores
from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME, Scheme


def grade(
    gradebook_df: DataFrame,
    scheme: Scheme = DEFAULT_SCHEME,
    flag_value: float | None = 0.0,
) -> DataFrame:
    """Parse, impute and grade a gradebook. ``flag_value=None`` treats flagged cells as missing."""
    return compute_final_grades(
        fill_missing_scores(parse_scores(gradebook_df, scheme, flag_value), scheme),
        scheme,
    )


def fill_missing_scores(
    scores_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Impute missing scores with the row's mean for their assessment group, then round all scores.

    If every score in a group is missing, they all remain null.
    """
    group_means = {
        f"_{group}_mean": row_mean(names) for group, names in scheme.groups.items()
    }
    imputed_scores = {
        assessment.name: round_score(
            F.coalesce(assessment.name, f"_{assessment.group}_mean")
        )
        for assessment in scheme.assessments
    }
    return (
        scores_df.withColumns(group_means)
        .withColumns(imputed_scores)
        .drop(*group_means)
    )


def compute_final_grades(
    scores_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Add ``Grade`` and ``LetterGrade``, computed from imputed percentage scores."""
    graded_df = scores_df.withColumn("Grade", scheme.grade())
    return graded_df.withColumn("LetterGrade", scheme.letter(F.col("Grade")))


def impute_scores(
    gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Return one row per score with its ``origin``: ``given``, ``flag``, ``filled`` or ``missing``."""
    score_array = F.array(*scheme.names)
    parsed_df = parse_scores(gradebook_df.withColumn("cell", score_array), scheme)
    imputed_df = fill_missing_scores(
        parsed_df.withColumn("parsed", score_array), scheme
    )
    zipped_scores = F.arrays_zip(
        F.lit(scheme.names).alias("assessment"),
        "cell",
        "parsed",
        score_array.alias("score"),
    )
    origin = (
        F.when(F.col("cell") == scheme.flag, "flag")
        .when(F.isnotnull("parsed"), "given")
        .when(F.isnotnull("score"), "filled")
        .otherwise("missing")
    )
    exploded_df = imputed_df.select("row_id", F.inline(zipped_scores))
    return exploded_df.select("row_id", "assessment", "score", origin.alias("origin"))
