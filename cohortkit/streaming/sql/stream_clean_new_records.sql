-- All distinct raw records, blanked and filled with the graduates' medians.
WITH raw AS (
    SELECT
        student_id, college_id, batch_year, gender, city, branch, specialisation, hostel,
        history_of_backlogs, college_tier, cgpa_tier,
        nullif(COLUMNS([
            'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6',
            'sgpa_sem7', 'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects',
            'workshops', 'certifications', 'publications', 'aptitude_test_score',
            'soft_skills_rating', 'coding_test_score', 'mock_interview_score', 'extra_curricular',
            'is_anomaly', 'placement_status', 'salary_package'
        ])::DOUBLE, 'NaN') AS "\0"
    FROM student_records
),
versions AS MATERIALIZED (
    SELECT *, row_number() OVER () AS version FROM (SELECT DISTINCT * FROM raw)
),
cells AS (
    SELECT version, student_id, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM (FROM versions UNION ALL BY NAME FROM graduates)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly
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
        END AS in_range,
        median(value) FILTER (version IS NULL) OVER (PARTITION BY column_name) AS saved_median
    FROM cells
),
filled AS (
    SELECT
        version, student_id, column_name,
        coalesce(if(in_range, value, NULL), saved_median) AS value
    FROM checked
    WHERE version IS NOT NULL
)
SELECT * EXCLUDE (version)
FROM (
    PIVOT filled ON column_name IN (
        'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
        'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
        'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
        'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly'
    ) USING first(value) GROUP BY version, student_id
)
