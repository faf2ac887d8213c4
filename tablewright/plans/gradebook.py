"""Prepare class scores and compute grades from a gradebook."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.gradebook import cells, grading, points, reports
from tablewright.operators.gradebook.scheme import DEFAULT_SCHEME, Scheme
from tablewright.sources.gradebook import raw_points_schema, read_gradebook
from tablewright.sources.output import OutputFolder
from tablewright.sources.tables import CLASS_ROSTER_SCHEMA, read_table

GRADES = "grades"
PADDED_RECORDS = "padded_records"
REJECTED_RECORDS = "quarantine/records"


def flag_report(
    spark: SparkSession,
    source: str,
    scheme: Scheme = DEFAULT_SCHEME,
    output: str | None = None,
) -> DataFrame:
    """Return the rows with flagged work from the gradebook at ``source`` (CSV files or a table).

    CSV records with too many cells are written to ``quarantine/records`` under ``output``. Without
    an output folder they fail the job, so that no flag is silently dropped.
    """
    gradebook = read_gradebook(spark, source, scheme)
    if output is not None:
        OutputFolder(spark, output, inputs=[source]).write_table(
            REJECTED_RECORDS, gradebook.rejects
        )
    elif rejected := gradebook.rejects.first():
        raise ValueError(
            f"row {rejected.row_id} has too many cells; name an output for quarantine"
        )
    return cells.count_flags(gradebook.rows, scheme)


def grade_gradebook(
    spark: SparkSession, source: str, output: str, scheme: Scheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compute grades for the gradebook at ``source``, and return them with the class summary.

    Graded rows are written to ``grades``. Invalid cells (not a number, flag or blank) and omitted
    trailing CSV cells are graded as missing, and listed for review in ``invalid_cells`` and
    ``padded_records`` respectively. Records with too many cells go to ``quarantine/records``.
    """
    gradebook = read_gradebook(spark, source, scheme)
    written = OutputFolder(spark, output, inputs=[source]).write_tables(
        {
            GRADES: grading.grade(gradebook.rows, scheme),
            "invalid_cells": cells.invalid_cells(gradebook.rows, scheme),
            PADDED_RECORDS: gradebook.padded,
            REJECTED_RECORDS: gradebook.rejects,
        }
    )
    return reports.grade_report(written[GRADES], scheme)


def prepare_class(
    spark: SparkSession,
    class_list: str,
    raw_points: str,
    output: str,
    scheme: Scheme = DEFAULT_SCHEME,
) -> dict[str, DataFrame]:
    """Write the ``percents`` (with usernames), ``score_stats`` and ``grades`` for a class."""
    roster = read_table(spark, class_list, CLASS_ROSTER_SCHEMA)
    raw_scores = read_table(spark, raw_points, raw_points_schema(scheme))
    clipped_scores = points.clip_scores(raw_scores, scheme)
    return OutputFolder(spark, output, inputs=[class_list, raw_points]).write_tables(
        {
            "percents": points.scale_scores(
                points.build_roster(roster), clipped_scores, scheme
            ),
            "score_stats": points.compare_score_stats(clipped_scores, scheme),
            GRADES: points.grade_raw_points(roster, raw_scores, scheme),
        }
    )
