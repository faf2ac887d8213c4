"""Tables and reports built from the denormalized ``student_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.shaping import union_all
from tablewright.operators.students import difficulty, records, reports
from tablewright.plans import students as jobs
from tablewright.queries import table_path
from tablewright.runtime.scratch import scratch_path
from tablewright.sources.tables import STUDENT_RECORDS_SCHEMA, read_table

# The (label, measure) columns selected from each report for the combined listing.
_HEADLINES = {
    "exams_by_year": ("Exam", "Year"),
    "degree_counts": ("Degree", "Count"),
    "exam_averages": ("Exam", "average"),
    "degree_averages": ("Degree", "Average"),
    "top_students": ("Last_Name", "average"),
}


def build_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct degrees in order of first appearance."""
    return records.build_degrees(_read_student_records(spark, data_dir))


def build_exams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exam catalogue, sorted by name and year."""
    return records.build_exams(_read_student_records(spark, data_dir)).orderBy(
        "Exam", "Year"
    )


def build_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student table, splitting full names into first and last names."""
    return records.build_students(_read_student_records(spark, data_dir))


def build_exam_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the score table, with one row per exam taken."""
    return jobs.load_scores(
        spark, _source_path(data_dir), scratch_path(spark, "students")
    )


def student_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose exam and score lists cannot be paired, with the rejection reason."""
    return jobs.quarantine_records(
        spark, _source_path(data_dir), scratch_path(spark, "students")
    )


def student_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate student IDs and count their distinct records, names and degrees."""
    return records.find_id_conflicts(_read_student_records(spark, data_dir))


def exams_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exam catalogue with row numbers ordered by year."""
    return reports.exams_by_year(
        records.build_exams(_read_student_records(spark, data_dir))
    ).numbered()


def degree_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students per degree."""
    return reports.degree_counts(build_students(spark, data_dir)).sorted()


def exam_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average score per exam, highest first."""
    records_df = _read_student_records(spark, data_dir)
    scores_df = records.build_exam_scores(records_df)
    exams_df = records.build_exams(records_df)
    return reports.exam_averages(scores_df, exams_df).sorted()


def degree_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average of all exam scores per degree."""
    records_df = _read_student_records(spark, data_dir)
    scores_df = records.build_exam_scores(records_df)
    students_df = records.build_students(records_df)
    return reports.degree_averages(scores_df, students_df).sorted()


def top_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten students by average score."""
    records_df = _read_student_records(spark, data_dir)
    scores_df = records.build_exam_scores(records_df)
    students_df = records.build_students(records_df)
    return reports.top_students(scores_df, students_df).sorted()


def exam_adjusted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exam averages adjusted for the ability of the students who took each exam."""
    return difficulty.compute_adjusted_averages(
        records.build_exam_scores(_read_student_records(spark, data_dir))
    )


def student_load_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four tables and five reports, and list each report row's label and measure."""
    results = jobs.load_and_report(
        spark, _source_path(data_dir), scratch_path(spark, "students")
    )
    return union_all(
        results.reports[name].select(
            F.lit(name).alias("report"),
            "position",
            F.col(label_col).alias("label"),
            F.col(measure_col).cast("double").alias("measure"),
        )
        for name, (label_col, measure_col) in _HEADLINES.items()
    )


def _source_path(data_dir: str) -> str:
    return table_path(data_dir, "student_records")


def _read_student_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, _source_path(data_dir), STUDENT_RECORDS_SCHEMA)
