"""Tests for scoring and grading, using synthetic gradebooks with hand-computed results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablewright.operators.gradebook import grading, points
from tablewright.operators.gradebook.scheme import Assessment, Scheme
from tablewright.plans import gradebook as jobs
from tablewright.sources.gradebook import gradebook_schema, raw_points_schema
from tablewright.sources.tables import CLASS_ROSTER_SCHEMA
from tests.awkward_data import make_df, write_parquet_file
from tests.comparison import rows_of

RAW_SCORES_SCHEMA = raw_points_schema()
GRADEBOOK_CSV = """username,first_name,last_name,Hw1,Hw2,Hw3,Hw4,Hw5,Exam1,Exam2,Exam3,Exam4
bo1234,Bo,Ng,80,AI_ISSUE,,90,70,70,excused,75,72
em5678,Em,Ray,,,,,,90,90,90,90
"""


def test_grades_csv_file(spark, tmp_path):
    (tmp_path / "book.csv").write_text(GRADEBOOK_CSV)
    report_df = jobs.grade_gradebook(
        spark, str(tmp_path / "book.csv"), str(tmp_path / "out")
    )
    assert rows_of(report_df) == [
        ("0", "bo1234", "Bo", "Ng", 80, 0, 60, 90, 70, 70, 72, 75, 72, 69, "C"),
        ("1", "em5678", "Em", "Ray", *[None] * 5, 90, 90, 90, 90, None, "F"),
        ("mean", None, None, None, 80, 0, 60, 90, 70, 80, 81, 82, 81, 69, None),
        ("std", None, None, None, *[None] * 5, 14, 13, 11, 13, None, None),
    ]
    invalid_df = spark.read.parquet(str(tmp_path / "out" / "invalid_cells"))
    assert rows_of(invalid_df) == [(0, "bo1234", "Exam2", "excused")]
    flagged_df = jobs.flag_report(spark, str(tmp_path / "book.csv"))
    assert rows_of(flagged_df) == [(0, "bo1234", "Bo", "Ng", 1)]


def test_clip_scores_rounds_half_to_even_and_is_idempotent(spark):
    values = [-3.0, 34.5, 35.5, 61.0, None, math.nan]
    raw_df = make_df(
        spark,
        RAW_SCORES_SCHEMA,
        [(row_id, *[value] * 9) for row_id, value in enumerate(values)],
    )
    clipped_df = points.clip_scores(raw_df)
    assert [row[1] for row in rows_of(clipped_df)] == [0, 34, 36, 50, None, None]
    assert rows_of(points.clip_scores(clipped_df)) == rows_of(clipped_df)


def test_prepare_class_full_outer_joins_roster_and_scores(spark, tmp_path):
    roster_path = tmp_path / "names.parquet"
    scores_path = tmp_path / "points.parquet"
    write_parquet_file(
        roster_path, CLASS_ROSTER_SCHEMA, [(0, " Dr. Em  Ray "), (1, "Ö")]
    )
    write_parquet_file(
        scores_path, RAW_SCORES_SCHEMA, [(1, *[25.0] * 9), (2, *[15.0] * 9)]
    )
    outputs = jobs.prepare_class(
        spark, str(roster_path), str(scores_path), str(tmp_path / "out")
    )
    initials = F.regexp_replace("username", r"\d{4}$", "")
    assert rows_of(
        outputs["percents"].select("row_id", initials, "last_name", "Hw3")
    ) == [
        (0, "dr", "Em  Ray", None),
        (1, "ö", "", 62.0),
        (2, None, None, 38.0),
    ]


def test_username_suffixes_are_uniform_and_independent_of_partitioning(spark):
    names_df = spark.range(90_000).selectExpr("id AS row_id", "'Bo Ng' AS full_name")
    roster = rows_of(points.build_roster(names_df))
    suffixes = [int(row[1][2:]) for row in roster]
    assert (min(suffixes), max(suffixes)) == (1000, 9998)
    assert all(
        9500 < count < 10_500 for count in Counter(n // 1000 for n in suffixes).values()
    )
    assert rows_of(points.build_roster(names_df.repartition(3))) == roster
    assert rows_of(points.build_roster(names_df, seed=1)) != roster


def test_grades_with_custom_scheme(spark):
    scheme = Scheme(
        (
            Assessment("Quiz", "all", 0.25, 10, 5, 1),
            Assessment("Final", "all", 0.75, 20, 9, 2),
        ),
        cutoffs=(("pass", 60),),
        failing_letter="fail",
        flag="COPIED",
    )
    gradebook_df = make_df(
        spark, "Quiz string, Final string", [("COPIED", "80"), ("59", None)]
    )
    assert rows_of(grading.grade(gradebook_df, scheme)) == [
        (0, 80, 60, "pass"),
        (59, 59, 59, "fail"),
    ]


def test_score_overflow_does_not_produce_top_grade(spark):
    gradebook_df = make_df(
        spark, gradebook_schema(), [(0, "u", "f", "l", *["1e308"] * 5, *["-1e308"] * 4)]
    )
    assert grading.grade(gradebook_df).first().LetterGrade == "F"


def test_short_records_are_graded_and_long_records_are_quarantined(spark, tmp_path):
    # Synthetic gradebook: one record is truncated and one has an extra field from a decimal comma.
    header = "username,first_name,last_name,Hw1,Hw2,Hw3,Hw4,Hw5,Exam1,Exam2,Exam3,Exam4"
    records = [
        "short,,,AI_ISSUE,100,100,100,100,60",
        "long,,,72,5,AI_ISSUE,1,1,1,1,1,1,1",
    ]
    input_path = tmp_path / "book.csv"
    output_dir = str(tmp_path / "out")
    input_path.write_text("\n".join([header, *records]))

    jobs.grade_gradebook(spark, str(input_path), output_dir)
    outputs = {
        name: rows_of(
            spark.read.parquet(f"{output_dir}/{name}").select("username", column)
        )
        for name, column in [
            (jobs.GRADES, "Grade"),
            (jobs.PADDED_RECORDS, "cell_count"),
            (jobs.REJECTED_RECORDS, "cell_count"),
        ]
    }
    assert list(outputs.values()) == [[("short", 65)], [("short", 9)], [("long", 13)]]
    flagged_df = jobs.flag_report(spark, str(input_path), output=output_dir)
    assert rows_of(flagged_df) == [(0, "short", None, None, 1)]
    with pytest.raises(ValueError, match="row 1 has too many cells"):
        jobs.flag_report(spark, str(input_path))
