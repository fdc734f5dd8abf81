-- The numeric features, ranked by the strength of their correlation with placement.
WITH cells AS (
    SELECT placement_status, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly
    ))
)
SELECT
    column_name AS feature,
    count(value + placement_status) AS n,
    nullif(corr(value, placement_status), 'NaN') AS r,
    row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, column_index)::INTEGER AS position
FROM cells JOIN duckdb_columns() USING (column_name)
WHERE table_name = 'student_records'
GROUP BY column_name, column_index
