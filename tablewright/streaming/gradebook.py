"""Streaming job for gradebook rows and regrades."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.operators.gradebook import grading
from tablewright.operators.gradebook.scheme import NAME_COLUMNS, DEFAULT_SCHEME, Scheme
from tablewright.sources.gradebook import normalize_gradebook
from tablewright.streaming.jobs import StreamJob, upsert_result

GRADES = "grades"


def track_latest_grades(
    gradebook_df: DataFrame,
    output_dir: str,
    interval: str | None = None,
    scheme: Scheme = DEFAULT_SCHEME,
) -> StreamJob:
    """Upsert each student's latest grade, by highest ``row_id``, into ``grades``.

    Students are keyed by username, first name and last name. A late-arriving older row updates
    only the student's ``version_count``.
    """
    latest_df = (
        grading.grade(normalize_gradebook(gradebook_df, scheme), scheme)
        .groupBy(*NAME_COLUMNS)
        .agg(
            F.max("row_id").alias("row_id"),
            F.max_by("Grade", "row_id").alias("Grade"),
            F.count("*").alias("version_count"),
        )
    )
    letter_grade = scheme.letter(F.col("Grade")).alias("LetterGrade")
    grades_df = latest_df.select(
        "row_id", *NAME_COLUMNS, "Grade", letter_grade, "version_count"
    )
    return upsert_result(grades_df, GRADES, NAME_COLUMNS, output_dir, interval)
