-- The final counts and moments of each numeric column of all raw records.
WITH cells AS (
    SELECT column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly, placement_status, salary_package
    ))
),
checked AS (
    SELECT
        *,
        CASE
            WHEN column_name LIKE 'sgpa_sem%' OR column_name = 'cgpa' THEN value BETWEEN 0 AND 10
            WHEN column_name = 'attendance_percent' THEN value BETWEEN 0 AND 100
            WHEN column_name IN (
                'internships', 'projects', 'workshops', 'certifications', 'publications'
            ) THEN value >= 0
            ELSE true
        END AS in_range
    FROM cells
)
SELECT
    column_name,
    count(*) - count(value) AS n_missing,
    count(value) FILTER (NOT in_range) AS n_out_of_range,
    count(value) FILTER (in_range) AS n_valid,
    avg(value) FILTER (in_range) AS mean,
    stddev_pop(value) FILTER (in_range) AS std
FROM checked
GROUP BY column_name
