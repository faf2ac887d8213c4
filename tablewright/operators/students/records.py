"""Normalise wide student records.

A record has ``student_id``, ``full_name`` ("Last, First"), ``degree``, and two comma-separated
lists: ``exams``, with elements such as ``exam2 (2019)``, and ``scores``. Records and IDs may be
duplicated, and this module does not deduplicate them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions import text
from tablewright.operators.joins import lookup
from tablewright.operators.numbering import number_rows
from tablewright.operators.shaping import compute_once
from tablewright.runtime.scratch import materialize_unless_broadcastable

# A well-formed exam is a name without whitespace, followed by whitespace and a year in parentheses.
_NAME_PATTERN = r"\s*+([^\s,]++)"
_YEAR_PATTERN = r"\s++\((\d{4})\)\s*+"


def build_degrees(records: DataFrame) -> DataFrame:
    """Return the distinct degrees, including null, numbered in order of their lowest student ID."""
    degrees_df = records.groupBy(F.col("degree").alias("Degree")).agg(
        F.min("student_id").alias("first_student")
    )
    return number_rows(degrees_df, ["first_student", "Degree"], "position").drop(
        "first_student"
    )


def build_exams(records: DataFrame) -> DataFrame:
    """Return the distinct ``Exam`` and ``Year`` of well-formed exams, even from invalid records."""
    # The elements have low cardinality, so deduplicate them before applying the regex.
    elements_df = records.select(
        F.explode(F.split("exams", ",")).alias("element")
    ).distinct()
    exam_pattern = rf"\A{_NAME_PATTERN}{_YEAR_PATTERN}\z"
    exams_df = compute_once(
        elements_df,
        Exam=F.regexp_extract("element", exam_pattern, 1),
        Year=F.regexp_extract("element", exam_pattern, 2).try_cast("long"),
    )
    return exams_df.dropna(subset="Year").select("Exam", "Year").distinct()


def build_students(records: DataFrame) -> DataFrame:
    """Return one student row per record, splitting the name at the first whitespace.

    The split is not at the comma, so a surname containing a space is truncated: "De Varo, Ila"
    yields the last name "De" and the first name "Varo, Ila".
    """
    name = F.col("full_name")
    first_name = F.regexp_replace(name, r"\A\s*+\S*+\s*+", "")
    first_token = F.regexp_substr(name, F.lit(r"\S++"))
    return records.select(
        F.col("student_id").alias("StudentID"),
        text.empty_as_null(first_name).alias("First_Name"),
        F.replace(first_token, F.lit(",")).alias("Last_Name"),
        F.col("degree").alias("Degree"),
    )


def build_exam_scores(records: DataFrame) -> DataFrame:
    """Return one ``StudentID, Exam, Score`` row per exam taken, skipping invalid records.

    Exams and scores are zipped by position. A single score applies to every exam in its record.
    """
    separator_pattern = rf"{_YEAR_PATTERN},?\s*+"
    valid_df = (
        _with_rejection_reason(records)
        .filter(F.isnull("reason"))
        .select(
            F.col("student_id").alias("StudentID"),
            F.array_remove(
                F.split(text.strip(F.col("exams")), separator_pattern), ""
            ).alias("Exam"),
            F.split("scores", ",").try_cast("array<bigint>").alias("given"),
        )
    )
    raw_scores = F.col("given")
    scores = F.when(
        F.size(raw_scores) == 1, F.array_repeat(raw_scores[0], F.size("Exam"))
    ).otherwise(raw_scores)
    return valid_df.select(
        "StudentID", F.inline(F.arrays_zip("Exam", scores.alias("Score")))
    )


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return records whose exams and scores cannot be paired, with the first rejection reason."""
    return (
        _with_rejection_reason(records)
        .filter(F.col("reason").isNotNull())
        .select("student_id", "reason", "exams", "scores")
        .toDF("StudentID", "reason", "Exams", "Scores")
    )


def find_id_conflicts(records: DataFrame) -> DataFrame:
    """Find student IDs with multiple records. Reports count their scores once per record.

    A single distinct record indicates exact duplicates. Multiple names suggest that different
    people share the ID.
    """
    record_struct = F.struct("full_name", "degree", "exams", "scores")
    duplicate_ids_df = (
        records.groupBy("student_id").count().filter("count > 1").select("student_id")
    )
    duplicate_ids_df = materialize_unless_broadcastable(duplicate_ids_df, "repeated")
    conflicts_df = lookup(
        records, duplicate_ids_df, "student_id", spread_by=["scores"], how="left_semi"
    )
    return conflicts_df.groupBy(F.col("student_id").alias("StudentID")).agg(
        F.count("*").alias("record_count"),
        F.count_distinct(record_struct).alias("distinct_records"),
        F.count_distinct("full_name").alias("distinct_names"),
        F.count_distinct("degree").alias("distinct_degrees"),
    )


def _with_rejection_reason(records: DataFrame) -> DataFrame:
    """Add a ``reason`` column with the first failed exam or score check, or null if all pass."""
    exams, scores = F.col("exams"), F.col("scores")
    has_valid_length = text.list_length(scores, ",").isin(
        F.lit(1), text.list_length(exams, ",")
    )
    reason = (
        F.when(text.is_blank(exams), "no_exams")
        .when(text.is_blank(scores), "no_scores")
        .when(~text.all_match(exams, ",", _NAME_PATTERN + _YEAR_PATTERN), "bad_exam")
        .when(~text.all_match(scores, ",", text.SMALL_INTEGER_PATTERN), "bad_score")
        .when(~has_valid_length, "length_mismatch")
    )
    return compute_once(records, reason=reason)
