"""Normalize wide student records into four tables, and build five reports from them."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.students import records, reports
from tablewright.runtime.concurrency import map_concurrently
from tablewright.sources.output import OutputFolder
from tablewright.sources.tables import STUDENT_RECORDS_SCHEMA, read_table

REJECTED_RECORDS = "quarantine/records"


class StudentResults(NamedTuple):
    """The written tables and reports, keyed by name."""

    tables: dict[str, DataFrame]
    reports: dict[str, DataFrame]


def load_and_report(spark: SparkSession, source: str, output: str) -> StudentResults:
    """Write the ``degrees``, ``exams``, ``students`` and ``scores`` tables and their reports.

    Reports are written under ``reports/`` with a ``position`` column. An invalid record is
    quarantined and excluded from ``scores``, but its student and well-formed exams are still loaded.
    """
    folder = OutputFolder(spark, output, inputs=[source])
    raw_records = read_table(spark, source, STUDENT_RECORDS_SCHEMA)
    tables = folder.write_tables(
        {
            "degrees": records.build_degrees(raw_records),
            "exams": records.build_exams(raw_records),
            "students": records.build_students(raw_records),
            "scores": records.build_exam_scores(raw_records),
            REJECTED_RECORDS: records.find_invalid_records(raw_records),
        }
    )
    exams = tables["exams"]
    students = tables["students"]
    scores = tables["scores"]
    reports_by_name = {
        "exams_by_year": reports.exams_by_year(exams),
        "degree_counts": reports.degree_counts(students),
        "exam_averages": reports.exam_averages(scores, exams),
        "degree_averages": reports.degree_averages(scores, students),
        "top_students": reports.top_students(scores, students),
    }

    def write_report(name: str) -> DataFrame:
        return folder.write_table(f"reports/{name}", reports_by_name[name].numbered())

    return StudentResults(
        tables, map_concurrently(spark, write_report, reports_by_name)
    )


def load_scores(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write only the ``scores`` table and the quarantined records, and return the scores."""
    raw_records = read_table(spark, source, STUDENT_RECORDS_SCHEMA)
    written = OutputFolder(spark, output, inputs=[source]).write_tables(
        {
            "scores": records.build_exam_scores(raw_records),
            REJECTED_RECORDS: records.find_invalid_records(raw_records),
        }
    )
    return written["scores"]


def quarantine_records(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write the unusable records to ``quarantine/records``, and return them."""
    invalid_records = records.find_invalid_records(
        read_table(spark, source, STUDENT_RECORDS_SCHEMA)
    )
    return OutputFolder(spark, output, inputs=[source]).write_table(
        REJECTED_RECORDS, invalid_records
    )
