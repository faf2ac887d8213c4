"""DuckDB SQL for the student tables and reports."""

from __future__ import annotations

from tablewright.queries.shared_sql import (
    NOT_SPACE,
    SMALL_INTEGER,
    SPACE,
    any_mismatch,
    round_half_even,
    is_blank,
    strip,
)

_EXAM_PATTERN = rf"({NOT_SPACE}+){SPACE}+\(([0-9]{{4}})\)"
_NAME_PATTERN = f"(?s)^{SPACE}*({NOT_SPACE}+){SPACE}*(.*)$"

_TABLE_CTES = f"""
lists AS (
    SELECT *, list_transform(string_split(exams, ','), lambda x: {strip("x")}) AS exam_list,
           list_transform(string_split(scores, ','), lambda x: {strip("x")}) AS score_list
    FROM student_records
),
checked AS MATERIALIZED (
    SELECT *, CASE
        WHEN {is_blank("exams")} THEN 'no_exams'
        WHEN {is_blank("scores")} THEN 'no_scores'
        WHEN {any_mismatch("exam_list", _EXAM_PATTERN)} THEN 'bad_exam'
        WHEN {any_mismatch("score_list", SMALL_INTEGER)} THEN 'bad_score'
        WHEN len(score_list) NOT IN (1, len(exam_list)) THEN 'length_mismatch'
    END AS reason
    FROM lists
),
catalogue AS (
    SELECT DISTINCT regexp_extract(element, '{_EXAM_PATTERN}', 1) AS Exam,
           regexp_extract(element, '{_EXAM_PATTERN}', 2)::BIGINT AS Year
    FROM (SELECT unnest(exam_list) AS element FROM lists)
    WHERE regexp_full_match(element, '{_EXAM_PATTERN}')
),
students AS (
    SELECT student_id AS StudentID,
           nullif(regexp_extract(full_name, '{_NAME_PATTERN}', 2), '') AS First_Name,
           replace(nullif(regexp_extract(full_name, '{_NAME_PATTERN}', 1), ''), ',', '') AS Last_Name,
           degree AS Degree
    FROM student_records
),
score_rows AS (
    SELECT student_id AS StudentID, regexp_extract(exam_list[i], '{_EXAM_PATTERN}', 1) AS Exam,
           score_list[least(i, len(score_list))]::BIGINT AS Score
    FROM (SELECT *, generate_subscripts(exam_list, 1) AS i FROM checked WHERE reason IS NULL)
),
exams_by_year AS (SELECT row_number() OVER (ORDER BY Year, Exam) AS position, * FROM catalogue),
degree_counts AS (
    SELECT row_number() OVER (ORDER BY Degree DESC) AS position, Degree, count(*) AS Count
    FROM students WHERE Degree IS NOT NULL GROUP BY Degree
),
exam_averages AS (
    SELECT row_number() OVER (ORDER BY mean DESC, Exam) AS position, Exam, Year,
           {round_half_even("mean", 2)} AS average
    FROM (SELECT Exam, sum(Score)::DOUBLE / count(*) AS mean FROM score_rows GROUP BY Exam)
    JOIN (SELECT Exam, (sum(Year) // count(*))::BIGINT AS Year FROM catalogue GROUP BY Exam)
        USING (Exam)
),
degree_averages AS (
    SELECT row_number() OVER (ORDER BY Degree) AS position, Degree,
           {round_half_even("sum(Score)::DOUBLE / count(*)", 2)} AS Average
    FROM students JOIN score_rows USING (StudentID) WHERE Degree IS NOT NULL GROUP BY Degree
),
top_students AS (
    SELECT row_number() OVER (
               ORDER BY mean DESC, StudentID, Degree NULLS FIRST, Last_Name NULLS FIRST,
                        First_Name NULLS FIRST
           ) AS position, First_Name, Last_Name, Degree, {round_half_even("mean", 2)} AS average
    FROM students
    JOIN (SELECT StudentID, sum(Score)::DOUBLE / count(*) AS mean FROM score_rows GROUP BY 1)
        USING (StudentID)
    QUALIFY position <= 10
)"""

DEGREES = """
SELECT row_number() OVER (ORDER BY min(student_id), degree NULLS FIRST) AS position,
       degree AS Degree
FROM student_records GROUP BY degree
"""

EXAMS = f"WITH {_TABLE_CTES} SELECT * FROM catalogue"
STUDENTS = f"WITH {_TABLE_CTES} SELECT * FROM students"
EXAM_SCORES = f"WITH {_TABLE_CTES} SELECT * FROM score_rows"
EXAMS_BY_YEAR = f"WITH {_TABLE_CTES} SELECT * FROM exams_by_year"
DEGREE_COUNTS = f"WITH {_TABLE_CTES} SELECT * EXCLUDE (position) FROM degree_counts"
EXAM_AVERAGES = f"WITH {_TABLE_CTES} SELECT * EXCLUDE (position) FROM exam_averages"
DEGREE_AVERAGES = f"WITH {_TABLE_CTES} SELECT * EXCLUDE (position) FROM degree_averages"
TOP_STUDENTS = f"WITH {_TABLE_CTES} SELECT * EXCLUDE (position) FROM top_students"

REJECTED_RECORDS = f"""
WITH {_TABLE_CTES}
SELECT student_id AS StudentID, reason, exams AS Exams, scores AS Scores
FROM checked WHERE reason IS NOT NULL
"""

ID_CONFLICTS = """
SELECT student_id AS StudentID, count(*) AS record_count,
       count(DISTINCT [full_name, degree, exams, scores]) AS distinct_records,
       count(DISTINCT full_name) AS distinct_names, count(DISTINCT degree) AS distinct_degrees
FROM student_records GROUP BY student_id HAVING record_count > 1
"""

REPORT_LISTING = f"""
WITH {_TABLE_CTES}
SELECT 'exams_by_year' AS report, position, Exam AS label, Year::DOUBLE AS measure
FROM exams_by_year
UNION ALL SELECT 'degree_counts', position, Degree, Count FROM degree_counts
UNION ALL SELECT 'exam_averages', position, Exam, average FROM exam_averages
UNION ALL SELECT 'degree_averages', position, Degree, Average FROM degree_averages
UNION ALL SELECT 'top_students', position, Last_Name, average FROM top_students
"""
