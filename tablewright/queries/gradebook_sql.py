"""DuckDB reference SQL for the score and grade queries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from tablewright.queries.shared_sql import (
    round_half_even,
    is_blank,
    infer_type_rank,
    type_name_for_rank,
    parse_double,
    strip,
)

_HOMEWORK = ("Hw1", "Hw2", "Hw3", "Hw4", "Hw5")
_EXAMS = ("Exam1", "Exam2", "Exam3", "Exam4")
_SCORES = _HOMEWORK + _EXAMS
_NAME_COLUMNS = ("username", "first_name", "last_name")

# Maximum points, expected mean and expected standard deviation per assessment.
_MAX_POINTS = dict(zip(_SCORES, (50, 100, 40, 60, 50, 100, 50, 60, 50)))
_MEAN = dict(zip(_SCORES, (35, 75, 25, 45, 45, 75, 25, 45, 35)))
_STD = dict(zip(_SCORES, (9, 15, 7, 10, 5, 20, 8, 9, 10)))


def _select_list(
    expression: Callable[[str], str], columns: Iterable[str] = _SCORES
) -> str:
    return ", ".join(f"{expression(name)} AS {name}" for name in columns)


def _count_matching(
    condition: Callable[[str], str], columns: Iterable[str] = _SCORES
) -> str:
    return (
        "("
        + " + ".join(f"if({condition(name)}, 1, 0)" for name in columns)
        + ")::BIGINT"
    )


def _is_flag(cell: str) -> str:
    return f"{cell} = 'AI_ISSUE'"


def _is_invalid(cell: str) -> str:
    return f"NOT {is_blank(cell)} AND NOT {_is_flag(cell)} AND {parse_double(cell)} IS NULL"


def _parse_scores(flag_value: str) -> str:
    return _select_list(
        lambda name: f"if({_is_flag(name)}, {flag_value}, {parse_double(name)})"
    )


def _clip_score(name: str) -> str:
    clipped = f"CASE WHEN NOT isnan({name}) THEN least(greatest({name}, 0), {_MAX_POINTS[name]}) END"
    return round_half_even(clipped)


def _row_mean(columns: tuple[str, ...]) -> str:
    total = " + ".join(f"coalesce({name}, 0)" for name in columns)
    return f"({total}) / nullif({_count_matching(lambda name: f'{name} IS NOT NULL', columns)}, 0)"


def _build_grading_query(scores_sql: str) -> str:
    """Build a query that imputes, rounds and grades the nine DOUBLE scores from ``scores_sql``."""
    imputed_columns = _select_list(
        lambda name: round_half_even(
            f"coalesce({name}, {'hw' if name in _HOMEWORK else 'exam'}_mean)"
        )
    )
    weighted_sum = """0.05::DOUBLE * (Hw1 + Hw2 + Hw3 + Hw4 + Hw5)
        + 0.2::DOUBLE * (Exam1 + Exam2 + Exam3) + 0.15::DOUBLE * Exam4"""
    return f"""
    WITH means AS (
        SELECT *, {_row_mean(_HOMEWORK)} AS hw_mean, {_row_mean(_EXAMS)} AS exam_mean FROM ({scores_sql})
    ),
    filled AS (SELECT * REPLACE ({imputed_columns}) FROM means)
    SELECT *, CASE WHEN Grade >= 80 THEN 'A' WHEN Grade >= 70 THEN 'B' WHEN Grade >= 50 THEN 'C'
                   WHEN Grade >= 40 THEN 'D' ELSE 'F' END AS LetterGrade
    FROM (SELECT *, {round_half_even(weighted_sum)} AS Grade FROM filled)"""


_IDENTITY_COLUMNS = "row_id, " + _select_list(
    lambda name: f"nullif({name}, '')", _NAME_COLUMNS
)
_ALL_SCORES = ", ".join(_SCORES)
_GRADED = _build_grading_query(
    f"SELECT {_IDENTITY_COLUMNS}, {_count_matching(_is_flag)} AS flags, {_parse_scores('0')} FROM gradebook"
)

ROSTER = f"""
SELECT row_id,
       lower(first_name[:2]) || (1000 + ('0x' || md5('0:' || row_id)[:8])::BIGINT % 8999)
           AS username,
       first_name, name[length(first_name) + 2:] AS last_name
FROM (
    SELECT row_id, nullif({strip("full_name")}, '') AS name,
           string_split(name, ' ')[1] AS first_name
    FROM class_roster
)
"""

CLIPPED_SCORES = f"SELECT row_id, {_select_list(_clip_score)} FROM raw_scores"

_PERCENTS = f"""
SELECT row_id, {_select_list(lambda name: round_half_even(f"{name} / {_MAX_POINTS[name]} * 100"))}
FROM ({CLIPPED_SCORES})"""

CLASS_PERCENTS = f"SELECT * FROM ({ROSTER}) FULL JOIN ({_PERCENTS}) USING (row_id)"

SCORE_STATS = f"WITH clipped AS ({CLIPPED_SCORES})" + " UNION ALL ".join(f"""
    SELECT '{name}' AS assessment, {round_half_even(f"avg({name})", 2)} AS mean,
           {round_half_even(f"stddev_samp({name})", 2)} AS std,
           {_MEAN[name]}::DOUBLE AS mean_theoretical, {_STD[name]}::DOUBLE AS std_theoretical,
           {round_half_even(f"abs(avg({name}) - {_MEAN[name]})", 2)} AS abs_mean_diff,
           {round_half_even(f"abs(stddev_samp({name}) - {_STD[name]})", 2)} AS abs_std_diff
    FROM clipped""" for name in _SCORES)

_NULL_SCORE_COUNT = _count_matching(lambda name: f"{name} IS NULL")
_CLASS_SCORES = f"SELECT *, {_NULL_SCORE_COUNT} AS gaps FROM class_roster FULL JOIN ({_PERCENTS}) USING (row_id)"

GRADES_FROM_RAW_POINTS = f"""
SELECT row_id, full_name, gaps - {_NULL_SCORE_COUNT} AS filled_cells, Grade, LetterGrade
FROM ({_build_grading_query(_CLASS_SCORES)})
"""

FLAGGED_ROWS = f"""
SELECT * FROM (SELECT {_IDENTITY_COLUMNS}, {_count_matching(_is_flag, _NAME_COLUMNS + _SCORES)} AS AI_Count FROM gradebook)
WHERE AI_Count > 0
"""

INVALID_CELLS = " UNION ALL ".join(f"""
    SELECT row_id, nullif(username, '') AS username, '{name}' AS assessment, {name} AS cell
    FROM gradebook WHERE {_is_invalid(name)}""" for name in _SCORES)

IMPUTED_SCORES = f"WITH graded AS MATERIALIZED ({_GRADED})" + " UNION ALL ".join(f"""
    SELECT row_id, '{name}' AS assessment, graded.{name} AS score,
           CASE WHEN {parse_double(f"book.{name}")} IS NOT NULL THEN 'given'
                WHEN {_is_flag(f"book.{name}")} THEN 'flag'
                WHEN graded.{name} IS NULL THEN 'missing' ELSE 'filled' END AS origin
    FROM graded JOIN gradebook AS book USING (row_id)""" for name in _SCORES)

FINAL_GRADES = f"SELECT row_id, username, Grade, LetterGrade FROM ({_GRADED})"

GRADE_REPORT = f"""
WITH graded AS MATERIALIZED ({_GRADED})
SELECT row_id::VARCHAR AS row_label, {", ".join(_NAME_COLUMNS)}, {_ALL_SCORES}, Grade, LetterGrade
FROM graded
UNION ALL BY NAME
SELECT 'mean' AS row_label, {_select_list(lambda name: round_half_even(f"avg({name})"), (*_SCORES, "Grade"))}
FROM graded
UNION ALL BY NAME
SELECT 'std' AS row_label,
       {_select_list(lambda name: round_half_even(f"stddev_samp({name})"), (*_SCORES, "Grade"))}
FROM graded
"""

LETTER_DISTRIBUTION = f"""
SELECT LetterGrade, flags > 0 AS flagged, count(*) AS students, count(*) - count(Grade) AS ungraded,
       avg(Grade) AS mean_grade
FROM ({_GRADED}) GROUP BY 1, 2
"""

FLAG_IMPACT = f"""
SELECT row_id, username, flags AS flagged_cells, strict.Grade, strict.LetterGrade,
       excused.Grade AS excused_grade, excused.LetterGrade AS excused_letter,
       excused.Grade - strict.Grade AS points_lost
FROM ({_GRADED}) AS strict
JOIN ({_build_grading_query(f"SELECT row_id, {_parse_scores('NULL')} FROM gradebook")}) AS excused USING (row_id)
WHERE flags > 0
"""

LATEST_GRADES = f"""
SELECT row_id, username, first_name, last_name, Grade, LetterGrade,
       count(*) OVER student AS version_count
FROM ({_GRADED})
WINDOW student AS (PARTITION BY username, first_name, last_name)
QUALIFY row_id = max(row_id) OVER student
"""

PARSED_SCORES = f"SELECT row_id, {_parse_scores('0')} FROM gradebook"

COLUMN_TYPES = " UNION ALL ".join(
    f"""
    SELECT '{name.lower()}' AS column_name, {type_name_for_rank("coalesce(max(level), 1)")} AS inferred_type,
           count(*) FILTER (level = 1) AS int_cells, count(*) FILTER (level = 2) AS float_cells,
           count(*) FILTER (level = 3) AS str_cells
    FROM (SELECT {infer_type_rank(name)} AS level FROM gradebook WHERE {name} <> '')"""
    for name in _NAME_COLUMNS + _SCORES
)

LAST_EXAM_AND_ROW_MEAN = f"""
SELECT row_id, Exam4 AS actual, {_row_mean(_EXAMS[:-1])} AS row_mean, row_id % 4 = 0 AS held_out
FROM (SELECT row_id, {_parse_scores("NULL")} FROM gradebook)
"""
