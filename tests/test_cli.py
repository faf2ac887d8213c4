"""Tests for the command-line interface."""

import json

import pytest

from tablewright import cli
from tablewright.queries.sales_reports_sql import REGION_TOTALS
from tests.comparison import assert_matches_sql, rows_of


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: tablewright {command}" in capsys.readouterr().out


def test_find_variant_reads_vcf_to_json_output(spark, tmp_path, capsys):
    # Synthetic variant.
    (tmp_path / "a.vcf").write_text("7\t42\tvx1\tA\tG\t.\tPASS\tAC=3;Other=1\n")
    cli.main(
        ["--show", "0", "vcf-to-json", str(tmp_path / "a.vcf"), str(tmp_path / "out")]
    )
    assert capsys.readouterr().out == ""
    cli.main(["find-variant", "7", "A", "G", "42", str(tmp_path / "out" / "records")])
    stdout = capsys.readouterr().out
    assert "vx1" in stdout and "{AC -> 3}" in stdout


def test_grade_loads_scheme_from_file(spark, tmp_path):
    quiz = dict(
        name="Quiz", group="all", weight=1, maximum=10, expected_mean=5, expected_std=1
    )
    scheme = {
        "assessments": [quiz],
        "cutoffs": {"pass": 50, "merit": 75},
        "flag": "COPIED",
    }
    (tmp_path / "scheme.json").write_text(json.dumps(scheme))
    # Synthetic gradebook.
    rows = ["username,first_name,last_name,Quiz", "a,,,80", "b,,,60", "c,,,COPIED"]
    (tmp_path / "book.csv").write_text("\n".join(rows))

    cli.main(
        f"grade {tmp_path}/book.csv {tmp_path}/out --scheme {tmp_path}/scheme.json".split()
    )
    grades_df = spark.read.parquet(f"{tmp_path}/out/grades").select(
        "username", "Grade", "LetterGrade"
    )
    assert rows_of(grades_df) == [("a", 80, "merit"), ("b", 60, "pass"), ("c", 0, "F")]


def test_score_vcf_loads_weights_from_file(spark, tmp_path):
    # Synthetic variant.
    (tmp_path / "a.vcf").write_text(
        "7\t42\t.\tA\tG\t.\tPASS\tM-CAP_pred=D;SIFT_pred=D\n"
    )
    (tmp_path / "w.json").write_text('{"M-CAP_pred": {"D": 2, "T": 0}}')
    cli.main(
        f"score-vcf {tmp_path}/a.vcf {tmp_path}/out --weights {tmp_path}/w.json".split()
    )
    scores_df = spark.read.json(f"{tmp_path}/out/scores")
    assert rows_of(scores_df.select("sum_predictor_values")) == [(2.0,)]


@pytest.mark.parametrize(
    ("command", "option"), [("grade", "--scheme"), ("score-vcf", "--weights")]
)
@pytest.mark.parametrize("content", ["{", '{"assessments": [{"name": "Quiz"}]}'])
def test_invalid_config_fails_fast(tmp_path, capsys, command, option, content):
    (tmp_path / "broken.json").write_text(content)
    with pytest.raises(SystemExit):
        cli.main([command, "input", "output", option, str(tmp_path / "broken.json")])
    assert "broken.json" in capsys.readouterr().err


def test_multi_output_job_prints_row_counts(spark, tmp_path, capsys):
    # Synthetic student record.
    rows = [
        "student_id,full_name,degree,exams,scores",
        '1,"Ng, Bo",law,"a (2019), b (2020)",70',
    ]
    (tmp_path / "records.csv").write_text("\n".join(rows))
    cli.main(
        [
            "load-and-report-students",
            str(tmp_path / "records.csv"),
            str(tmp_path / "out"),
        ]
    )
    lines = capsys.readouterr().out.splitlines()
    assert {
        "scores: 2 rows",
        "quarantine/records: 0 rows",
        "exam_averages: 2 rows",
    } < set(lines)


def test_builtin_query_writes_output(spark, awkward_dir, tmp_path):
    cli.main(["query", "region_totals", awkward_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(str(tmp_path / "region_totals"))
    assert_matches_sql(output_df, awkward_dir, REGION_TOTALS)
