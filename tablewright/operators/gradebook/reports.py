"""Gradebook reports: class summary, distributions, and the impact of flags on grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_score
from tablewright.operators.gradebook.cells import count_row_flags, parse_scores
from tablewright.operators.gradebook.grading import grade
from tablewright.operators.gradebook.scheme import NAME_COLUMNS, DEFAULT_SCHEME, Scheme
from tablewright.operators.shaping import compute_summary_rows
from tablewright.runtime.sizing import get_shuffle_partitions

_QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def grade_report(graded_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Return the graded rows, labelled by ``row_id``, followed by class ``mean`` and ``std`` rows."""
    numeric_columns = [*scheme.names, "Grade"]
    students_df = graded_df.select(
        F.col("row_id").cast("string").alias("row_label"),
        *NAME_COLUMNS,
        *numeric_columns,
        "LetterGrade",
    )
    summaries = [
        {
            "row_label": F.lit(label),
            **{name: round_score(agg_func(name)) for name in numeric_columns},
        }
        for label, agg_func in (("mean", F.avg), ("std", F.stddev_samp))
    ]
    return students_df.unionByName(
        compute_summary_rows(graded_df, summaries), allowMissingColumns=True
    )


def letter_distribution(
    gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Count students by letter grade and by whether they have a flagged score."""
    with_flag_df = gradebook_df.withColumn(
        "flagged", count_row_flags(scheme.names, scheme) > 0
    )
    return (
        grade(with_flag_df, scheme)
        .groupBy("LetterGrade", "flagged")
        .agg(
            F.count("*").alias("students"),
            F.count_if(F.isnull("Grade")).alias("ungraded"),
            F.avg("Grade").alias("mean_grade"),
        )
    )


def flag_impact(gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME) -> DataFrame:
    """Compare each flagged row's grade with flagged scores set to zero versus imputed."""
    passthrough_columns = ["row_id", "username", "flagged_cells"]
    flagged_df = gradebook_df.withColumns(
        {
            "flagged_cells": count_row_flags(scheme.names, scheme),
            "cells": F.struct(*scheme.names),
        }
    ).filter(F.col("flagged_cells") > 0)

    def grade_cells(df: DataFrame, flag_value: float | None) -> DataFrame:
        # Expanding the struct with a generator puts each grading pass in its own codegen method.
        # A single combined method would be too large for the JVM to compile.
        return grade(df.select("*", F.inline(F.array("cells"))), scheme, flag_value)

    excused_df = grade_cells(
        flagged_df.select(*passthrough_columns, "cells"), flag_value=None
    ).select(*passthrough_columns, "cells", F.col("Grade").alias("excused_grade"))
    return grade_cells(excused_df, flag_value=0.0).select(
        *passthrough_columns,
        "Grade",
        "LetterGrade",
        "excused_grade",
        scheme.letter(F.col("excused_grade")).alias("excused_letter"),
        (F.col("excused_grade") - F.col("Grade")).alias("points_lost"),
    )


def score_quartiles(
    gradebook_df: DataFrame, scheme: Scheme = DEFAULT_SCHEME, accuracy: int = 1000
) -> DataFrame:
    """Return each assessment's count, min, max and quartiles, with flags as zero and no imputation.

    Quartiles are approximated with a mergeable sketch, with a relative rank error of at most
    1 / ``accuracy``.
    """

    def build_summary(name: str) -> dict[str, Column]:
        quartiles = F.percentile_approx(name, list(_QUARTILES.values()), accuracy)
        return {
            "assessment": F.lit(name),
            "score_count": F.count(name),
            "min_score": F.min(name),
            **{
                label: F.get(quartiles, index) for index, label in enumerate(_QUARTILES)
            },
            "max_score": F.max(name),
        }

    # A single task merges all partial sketches, so cap the partition count for large inputs.
    scores_df = parse_scores(gradebook_df, scheme)
    max_partitions = get_shuffle_partitions(gradebook_df.sparkSession)
    if scores_df.rdd.getNumPartitions() > max_partitions:
        scores_df = scores_df.repartition(max_partitions, "row_id")
    return compute_summary_rows(scores_df, map(build_summary, scheme.names))
