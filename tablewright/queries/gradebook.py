"""Score and grade queries over the ``class_roster``, ``raw_scores`` and ``gradebook`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import inference
from tablewright.operators.gradebook import cells, grading, points, prediction, reports
from tablewright.plans import gradebook as jobs
from tablewright.queries import table_path
from tablewright.runtime.scratch import scratch_path
from tablewright.sources.gradebook import raw_points_schema, read_gradebook
from tablewright.sources.tables import CLASS_ROSTER_SCHEMA, read_table


def build_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the class roster with first names, last names and usernames."""
    return points.build_roster(_read_class_roster(spark, data_dir))


def clip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip raw points to each assessment's range and round them."""
    return points.clip_scores(_read_raw_points(spark, data_dir))


def compare_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each assessment's observed mean and standard deviation with the expected values."""
    return points.compare_score_stats(clip_scores(spark, data_dir))


def class_scores_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine usernames, first and last names, and percentage scores in one table."""
    return points.scale_scores(
        build_roster(spark, data_dir), clip_scores(spark, data_dir)
    )


def raw_scores_to_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute grades directly from raw points."""
    return points.grade_raw_points(
        _read_class_roster(spark, data_dir), _read_raw_points(spark, data_dir)
    )


def gradebook_flag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows with work flagged as suspicious, along with their flag counts."""
    return jobs.flag_report(spark, table_path(data_dir, "gradebook"))


def gradebook_invalid_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find score cells that are not numeric, flagged or blank. Grading treats them as missing."""
    return cells.invalid_cells(_read_gradebook_rows(spark, data_dir))


def impute_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score and its origin after zeroing flagged scores and imputing missing ones."""
    return grading.impute_scores(_read_gradebook_rows(spark, data_dir))


def final_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final numeric and letter grade for each gradebook row."""
    graded = grading.grade(_read_gradebook_rows(spark, data_dir))
    return graded.select("row_id", "username", "Grade", "LetterGrade")


def gradebook_grade_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed scores and grades per row, followed by the class mean and standard deviation."""
    output = scratch_path(spark, "gradebook")
    return jobs.grade_gradebook(spark, table_path(data_dir, "gradebook"), output)


def letter_grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count letter grades separately for students with and without flagged work."""
    return reports.letter_distribution(_read_gradebook_rows(spark, data_dir))


def flag_grade_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the grade each flagged student would receive if the flagged work were excused."""
    return reports.flag_impact(_read_gradebook_rows(spark, data_dir))


def score_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the score range and approximate quartiles for each assessment."""
    return reports.score_quartiles(_read_gradebook_rows(spark, data_dir))


def exam4_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict Exam4 from the other scores, with row-mean imputation as a baseline."""
    return prediction.predict_assessment(_read_gradebook_rows(spark, data_dir), "Exam4")


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each string column in the gradebook contains integers, floats or text."""
    return inference.infer_column_types(
        spark.read.parquet(table_path(data_dir, "gradebook"))
    )


def _read_class_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "class_roster"), CLASS_ROSTER_SCHEMA)


def _read_raw_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "raw_scores"), raw_points_schema())


def _read_gradebook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_gradebook(spark, table_path(data_dir, "gradebook")).rows
