"""Exam averages adjusted for the ability of the students who took each exam."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import array_literal
from tablewright.operators.joins import lookup
from tablewright.operators.numbering import number_rows
from tablewright.operators.shaping import compute_once
from tablewright.runtime.scratch import (
    checkpoint,
    materialize,
    materialize_unless_broadcastable,
)

# Up to this many exams, the effects are sent to the tasks as one array literal (at most 800 kB).
_MAX_VECTOR_EXAMS = 100_000


def compute_adjusted_averages(scores: DataFrame, iterations: int = 10) -> DataFrame:
    """Fit ``Score = student ability + exam effect`` by alternating means, starting at zero effects.

    Returns each ``Exam`` with its ``score_count``, ``raw_average`` and ``adjusted_average`` (the
    global mean plus the exam effect). Repeat attempts are pre-aggregated, so each iteration reads
    one entry per student and exam.
    """
    attempts_df = materialize(
        scores.groupBy("StudentID", "Exam").agg(
            F.count("*").alias("taken"), F.sum("Score").alias("points")
        ),
        "sittings",
    )
    totals = [F.sum(name).alias(name) for name in ("taken", "points")]
    exams = number_rows(
        attempts_df.groupBy("Exam").agg(*totals), ["Exam"], "index", first=0
    )
    exam_count, global_mean = exams.agg(
        F.count("*"), F.sum("points") / F.sum("taken")
    ).first()

    if exam_count <= _MAX_VECTOR_EXAMS:
        effects = _fit_as_vector(attempts_df, exams, exam_count, iterations)
        fitted_df = exams.withColumn(
            "effect", F.get(effects, F.col("index").cast("int"))
        )
    else:
        fitted_df = exams.join(_fit_as_table(attempts_df, exams, iterations), "Exam")
    return fitted_df.select(
        "Exam",
        F.col("taken").alias("score_count"),
        (F.col("points") / F.col("taken")).alias("raw_average"),
        (F.col("effect") + global_mean).alias("adjusted_average"),
    )


def _fit_as_vector(
    attempts_df: DataFrame, exams: DataFrame, size: int, iterations: int
) -> Column:
    """Fit the exam effects and return them as an array ordered by exam ``index``.

    Each student's attempts, at most one entry per exam, are collected into an array once. Each
    iteration then computes the student's ability (``level``) within the row and shuffles only one
    partial sum per exam and task.
    """
    exam_index_df = materialize_unless_broadcastable(
        exams.select("Exam", F.col("index").cast("int")), "exams"
    )
    students_df = checkpoint(
        lookup(attempts_df, exam_index_df, "Exam", spread_by=["StudentID"])
        .groupBy("StudentID")
        .agg(
            F.collect_list(F.struct("index", "taken", "points")).alias("sittings"),
            F.sum("taken").alias("all_taken"),
            F.sum("points").cast("double").alias("all_points"),
        )
    )

    def update_effects(effects: Column) -> Column:
        def subtract_effect(acc: Column, attempt: Column) -> Column:
            return acc - attempt["taken"] * effects[attempt["index"]]

        residual_sum = F.aggregate("sittings", "all_points", subtract_effect)
        abilities_df = compute_once(
            students_df, level=residual_sum / F.col("all_taken")
        )
        means_df = _mean_residual(
            abilities_df.select("level", F.inline("sittings")), "level", "index"
        )
        return array_literal(
            [effect for _, effect in sorted(means_df.collect())], "double"
        )

    effects = array_literal([0.0] * size, "double")
    for _ in range(iterations):
        effects = update_effects(effects)
    return effects


def _fit_as_table(
    attempts_df: DataFrame, exams: DataFrame, iterations: int
) -> DataFrame:
    """Fit the ``effect`` of each ``Exam`` using joins, for any number of exams or student rows."""
    effects_df = exams.select("Exam", F.lit(0.0).alias("mean"))
    for _ in range(iterations):
        with_effects_df = lookup(
            attempts_df, effects_df, "Exam", spread_by=["StudentID"]
        )
        abilities_df = materialize(
            _mean_residual(with_effects_df, "mean", "StudentID"), "levels"
        )
        with_abilities_df = lookup(
            attempts_df, abilities_df, "StudentID", spread_by=["Exam"]
        )
        effects_df = materialize(
            _mean_residual(with_abilities_df, "mean", "Exam"), "effects"
        )
    return effects_df.withColumnRenamed("mean", "effect")


def _mean_residual(attempts_df: DataFrame, estimate_col: str, key: str) -> DataFrame:
    """Compute the ``mean`` residual (score minus ``estimate_col``) for each ``key``."""
    residual = F.col("points") - F.col("taken") * F.col(estimate_col)
    return attempts_df.groupBy(key).agg(
        (F.sum(residual) / F.sum("taken")).alias("mean")
    )
