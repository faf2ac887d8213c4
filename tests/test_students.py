"""Test the student tables and reports on synthetic records with hand-calculated expected results."""

import pytest

from tablewright.operators.students import records, reports
from tablewright.plans.students import load_and_report
from tablewright.queries import students, students_sql
from tablewright.sources.tables import STUDENT_RECORDS_SCHEMA
from tests.awkward_data import make_df, write_parquet_file
from tests.comparison import rows_of, run_sql

RECORDS = [
    (1, "Ng, Bo", "graduate", "exam2 (2019), exam10 (2020)", "80, 71"),
    (2, "De Luca, Em", "undergraduate", "exam2 (2019), exam10 (2020)", "60"),
    (3, "Varo,Ila", None, "exam2 (2022), exam3 (2022), exam4 (2022)", "1, 2"),
]


def test_job_writes_tables_reports_and_quarantine(spark, tmp_path):
    write_parquet_file(tmp_path / "records.parquet", STUDENT_RECORDS_SCHEMA, RECORDS)
    results = load_and_report(
        spark, str(tmp_path / "records.parquet"), str(tmp_path / "out")
    )
    rows_by_table = {name: rows_of(df) for name, df in results.tables.items()}
    assert rows_by_table["degrees"] == [
        (1, "graduate"),
        (2, "undergraduate"),
        (3, None),
    ]
    assert rows_by_table["students"] == [
        (1, "Bo", "Ng", "graduate"),
        (2, "Luca, Em", "De", "undergraduate"),
        (3, None, "VaroIla", None),
    ]
    assert rows_by_table["scores"] == [
        (1, "exam10", 71),
        (1, "exam2", 80),
        (2, "exam10", 60),
        (2, "exam2", 60),
    ]
    assert rows_by_table["quarantine/records"] == [
        (3, "length_mismatch", *RECORDS[2][3:])
    ]
    averages_df = spark.read.parquet(
        str(tmp_path / "out" / "reports" / "exam_averages")
    )
    assert rows_of(averages_df) == [(1, "exam2", 2020, 70.0), (2, "exam10", 2020, 65.5)]


def test_top_students_breaks_ties_by_lowest_id(spark):
    rows = [
        (i, f"N{i}, F", "d", "e (2020)", "90" if i == 12 else "50") for i in range(13)
    ]
    records_df = make_df(spark, STUDENT_RECORDS_SCHEMA, rows + rows[:1])
    top_students = reports.top_students(
        records.build_exam_scores(records_df), records.build_students(records_df)
    )
    last_names = [row.Last_Name for row in top_students.sorted().collect()]
    assert last_names == ["N12", "N0", *[f"N{i}" for i in range(8)]]


def test_exam_missing_from_exams_table_has_null_year(spark):
    scores_df = make_df(
        spark, "StudentID bigint, Exam string, Score bigint", [(1, "new", 50)]
    )
    exams_df = make_df(spark, "Exam string, Year bigint", [("old", 2020)])
    assert rows_of(reports.exam_averages(scores_df, exams_df).sorted()) == [
        ("new", None, 50.0)
    ]


@pytest.mark.parametrize(
    ("query", "label"),
    [
        (students.degree_counts, "Degree"),
        (students.exam_averages, "Exam"),
        (students.degree_averages, "Degree"),
        (students.top_students, "Last_Name"),
    ],
)
def test_reports_are_sorted(spark, sample_dir, as_if_large, query, label):
    report_rows = sorted(run_sql(sample_dir, students_sql.REPORT_LISTING))
    expected = [row[2] for row in report_rows if row[0] == query.__name__]
    assert [row[label] for row in query(spark, sample_dir).collect()] == expected


def test_exams_are_sorted_lexicographically(spark, sample_dir, as_if_large):
    exam_names = [row.Exam for row in students.build_exams(spark, sample_dir).collect()]
    assert exam_names == sorted(exam_names) and exam_names.index(
        "exam10"
    ) < exam_names.index("exam2")
