-- Pearson's r for all pairs of columns, each over the rows that have both.
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM student_records),
cells AS (
    SELECT line, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM numbered UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly, placement_status
    ))
)
SELECT
    a.column_name AS column_a,
    b.column_name AS column_b,
    count(a.value + b.value) AS n,
    nullif(corr(a.value, b.value), 'NaN') AS r
FROM cells AS a JOIN cells AS b USING (line)
GROUP BY ALL
