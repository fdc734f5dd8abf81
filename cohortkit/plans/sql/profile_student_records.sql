-- The mean of each main feature in each placement class.
WITH cells AS (
    SELECT placement_status, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular
    ))
)
SELECT column_name AS feature, placement_status, count(value) AS n, avg(value) AS mean
FROM cells
WHERE placement_status IS NOT NULL
GROUP BY ALL
