"""Reports on the exam, student and score tables.

Scores are aggregated before every join, which reduces a skewed exam or student key to a single
row. Averages are rounded half to even at two decimal places; sorting uses the unrounded values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.rounding import round_score
from tablewright.operators.numbering import number_rows


@dataclass(frozen=True)
class Report:
    """Report rows and their sort order, which may use columns that are not in the output."""

    rows: DataFrame
    columns: Sequence[str]
    order: Sequence[Column | str]

    def sorted(self) -> DataFrame:
        """Sort the rows and select the output columns."""
        return self.rows.orderBy(*self.order).select(*self.columns)

    def numbered(self) -> DataFrame:
        """Prepend a 1-based ``position`` to the output columns so the order survives a write."""
        return number_rows(self.rows, self.order, "position").select(
            "position", *self.columns
        )


def exams_by_year(exams: DataFrame) -> Report:
    """List the exams, sorted by year and then name."""
    return Report(exams, ["Exam", "Year"], order=["Year", "Exam"])


def degree_counts(students: DataFrame) -> Report:
    """Count student rows per non-null degree, sorted by degree descending."""
    counts_df = (
        students.dropna(subset="Degree")
        .groupBy("Degree")
        .agg(F.count("*").alias("Count"))
    )
    return Report(counts_df, ["Degree", "Count"], order=[F.desc("Degree")])


def exam_averages(scores: DataFrame, exams: DataFrame) -> Report:
    """Report each exam's average, highest first. ``Year`` is the truncated mean of its years."""
    years_df = exams.groupBy("Exam").agg(F.floor(F.avg("Year")).alias("Year"))
    report_df = _average_scores_by(scores, "Exam").join(years_df, "Exam", "left")
    return Report(
        report_df, ["Exam", "Year", "average"], order=[F.desc("mean"), "Exam"]
    )


def degree_averages(scores: DataFrame, students: DataFrame) -> Report:
    """Report the average score per non-null degree, sorted by degree.

    A score counts once for every student row with its ID. To avoid join fan-out, each student's
    totals are weighted by that row count.
    """
    totals_df = scores.groupBy("StudentID").agg(
        F.sum("Score").alias("points"), F.count("*").alias("taken")
    )
    enrolments_df = (
        students.dropna(subset="Degree").groupBy("StudentID", "Degree").count()
    )
    weight = F.col("count").cast("decimal(18,0)")
    score_sum, score_count = (
        F.sum(weight * F.col(name)).cast("double") for name in ("points", "taken")
    )
    report_df = (
        enrolments_df.join(totals_df, "StudentID")
        .groupBy("Degree")
        .agg(round_score(score_sum / score_count, 2).alias("Average"))
    )
    return Report(report_df, ["Degree", "Average"], order=["Degree"])


def top_students(scores: DataFrame, students: DataFrame, top_n: int = 10) -> Report:
    """Report at most ``top_n`` student rows by highest average, breaking ties by lowest ID.

    Every ID with scores has a student row, so only the top ``top_n`` IDs need to be joined.
    """
    rank_order = [F.desc("mean"), "StudentID"]
    top_ids_df = (
        _average_scores_by(scores, "StudentID").orderBy(*rank_order).limit(top_n)
    )
    order = [*rank_order, "Degree", "Last_Name", "First_Name"]
    report_df = (
        students.join(F.broadcast(top_ids_df), "StudentID").orderBy(*order).limit(top_n)
    )
    return Report(report_df, ["First_Name", "Last_Name", "Degree", "average"], order)


def _average_scores_by(scores: DataFrame, key: str) -> DataFrame:
    means_df = scores.groupBy(key).agg(F.avg("Score").alias("mean"))
    return means_df.withColumn("average", round_score(F.col("mean"), 2))
