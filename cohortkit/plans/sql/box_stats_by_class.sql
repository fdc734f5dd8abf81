-- Quartiles, whiskers and outliers of eight features in each placement class.
WITH cells AS (
    SELECT placement_status, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cgpa, attendance_percent, internships, projects, aptitude_test_score, soft_skills_rating,
        coding_test_score, mock_interview_score
    ))
),
fenced AS (
    SELECT
        *,
        quantile_cont(value, 0.25) OVER box AS q1,
        quantile_cont(value, 0.5) OVER box AS median,
        quantile_cont(value, 0.75) OVER box AS q3,
        value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
    FROM cells
    WHERE value IS NOT NULL AND placement_status IS NOT NULL
    WINDOW box AS (PARTITION BY column_name, placement_status)
)
SELECT
    column_name AS feature,
    placement_status,
    count(*) AS n,
    q1,
    median,
    q3,
    least(q1, min(value) FILTER (inside)) AS low_whisker,
    greatest(q3, max(value) FILTER (inside)) AS high_whisker,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY column_name, placement_status, q1, median, q3
