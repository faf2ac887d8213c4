"""Transformations for the class list and raw points tables, which join on ``row_id``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.functions.across import count_true
from tablewright.functions.rounding import round_score
from tablewright.operators.gradebook.grading import (
    fill_missing_scores,
    compute_final_grades,
)
from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME, Assessment, Scheme
from tablewright.operators.shaping import compute_summary_rows

# Range of numeric suffixes for generated usernames.
_USERNAME_SUFFIX_RANGE = range(1000, 9999)


def build_roster(class_list_df: DataFrame, seed: int = 0) -> DataFrame:
    """Split ``full_name`` at the first space and generate a username. Blank names yield nulls.

    A username is the lowercased first two characters of the first name plus a four-digit suffix,
    and is not guaranteed to be unique. The suffix is a hash of ``seed`` and ``row_id``, because
    Spark's seeded random values depend on the partitioning.
    """
    full_name = text.empty_as_null(text.strip(F.col("full_name")))
    first_name = text.substring_before(full_name, " ")
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    suffix = hash_value % len(_USERNAME_SUFFIX_RANGE) + _USERNAME_SUFFIX_RANGE.start
    return class_list_df.select(
        "row_id",
        F.concat(F.lower(F.substring(first_name, 1, 2)), suffix.cast("string")).alias(
            "username"
        ),
        first_name.alias("first_name"),
        text.substring_after(full_name, " ").alias("last_name"),
    )


def clip_scores(raw_points_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Clip points to each assessment's range and round them. Null and NaN yield null."""
    clipped_columns = []
    for assessment in scheme.assessments:
        points = F.col(assessment.name)
        clipped_points = (
            F.when(F.isnan(points), None)
            .when(points < 0, 0.0)
            .when(points > assessment.maximum, float(assessment.maximum))
            .otherwise(points)
        )
        clipped_columns.append(round_score(clipped_points).alias(assessment.name))
    return raw_points_df.select("row_id", *clipped_columns)


def scale_scores(
    roster_df: DataFrame, points_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Convert points to whole-number percentages and full outer join them to the roster."""
    percentages = [
        round_score(F.col(assessment.name) / assessment.maximum * 100).alias(
            assessment.name
        )
        for assessment in scheme.assessments
    ]
    return roster_df.join(points_df.select("row_id", *percentages), "row_id", "full")


def grade_raw_points(
    class_list_df: DataFrame, raw_points_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compute grades directly from raw points and count the imputed scores in each row."""
    scaled_df = scale_scores(class_list_df, clip_scores(raw_points_df, scheme), scheme)
    null_count = count_true(map(F.isnull, scheme.names))
    imputed_df = fill_missing_scores(
        scaled_df.withColumn("missing_before", null_count), scheme
    )
    return compute_final_grades(imputed_df, scheme).select(
        "row_id",
        "full_name",
        (F.col("missing_before") - null_count).alias("filled_cells"),
        "Grade",
        "LetterGrade",
    )


def compare_score_stats(
    points_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compare each assessment's mean and standard deviation to the expected values in one pass."""

    def build_comparison(assessment: Assessment) -> dict[str, Column]:
        mean = F.avg(assessment.name)
        std = F.stddev_samp(assessment.name)
        return {
            "assessment": F.lit(assessment.name),
            "mean": mean,
            "std": std,
            "mean_theoretical": F.lit(float(assessment.expected_mean)),
            "std_theoretical": F.lit(float(assessment.expected_std)),
            "abs_mean_diff": F.abs(mean - assessment.expected_mean),
            "abs_std_diff": F.abs(std - assessment.expected_std),
        }

    stats_df = compute_summary_rows(
        points_df, map(build_comparison, scheme.assessments)
    )
    numeric_columns = [name for name in stats_df.columns if name != "assessment"]
    return stats_df.withColumns(
        {name: round_score(F.col(name), 2) for name in numeric_columns}
    )
