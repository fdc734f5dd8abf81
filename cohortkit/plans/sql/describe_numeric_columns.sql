-- Count, moments, extremes and exact quartiles of each numeric raw column.
WITH cells AS (
    SELECT column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        student_id, college_id, batch_year, sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5,
        sgpa_sem6, sgpa_sem7, sgpa_sem8, cgpa, attendance_percent, internships, projects,
        workshops, certifications, publications, aptitude_test_score, soft_skills_rating,
        coding_test_score, mock_interview_score, extra_curricular, is_anomaly, placement_status,
        salary_package
    ))
)
SELECT
    column_name,
    count(value) AS n,
    avg(value) AS mean,
    stddev_samp(value) AS std,
    min(value) AS min,
    quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.5) AS median,
    quantile_cont(value, 0.75) AS q3,
    max(value) AS max
FROM cells
GROUP BY column_name
