-- What each cleaning step finds and changes in each numeric column.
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
    SELECT *, row_number() OVER () AS version
    FROM (SELECT *, count(*) AS copies FROM raw GROUP BY ALL)
),
cells AS (
    SELECT version, copies, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM versions UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly, placement_status, salary_package
    ))
),
steps AS (
    SELECT
        *,
        CASE WHEN column_name IN (
            'workshops', 'aptitude_test_score', 'soft_skills_rating', 'coding_test_score',
            'mock_interview_score'
        ) THEN median(value) OVER (PARTITION BY column_name) END AS first_median,
        coalesce(value, first_median) AS first,
        CASE
            WHEN column_name LIKE 'sgpa_sem%' OR column_name = 'cgpa' THEN first BETWEEN 0 AND 10
            WHEN column_name = 'attendance_percent' THEN first BETWEEN 0 AND 100
            WHEN column_name IN (
                'internships', 'projects', 'workshops', 'certifications', 'publications'
            ) THEN first >= 0
            ELSE true
        END AS in_range,
        if(in_range, first, NULL) AS valid
    FROM cells
),
finished AS (SELECT *, median(valid) OVER (PARTITION BY column_name) AS last_median FROM steps),
cleaned AS (
    SELECT DISTINCT
        student_id, college_id, batch_year, gender, city, branch, specialisation, hostel,
        history_of_backlogs, college_tier, cgpa_tier, numbers
    FROM versions JOIN (
        SELECT version, list(coalesce(valid, last_median) ORDER BY column_name) AS numbers
        FROM finished
        GROUP BY version
    ) USING (version)
)
SELECT
    column_name,
    sum(if(value IS NULL, copies, 0))::BIGINT AS missing_raw,
    count(first) - count(value) AS prefilled,
    if(prefilled > 0, max(first_median), NULL) AS prefill_value,
    count(first) - count(valid) AS out_of_range,
    count(coalesce(valid, last_median)) - count(valid) AS filled,
    if(filled > 0, max(last_median), NULL) AS fill_value,
    count(*) - count(coalesce(valid, last_median)) AS missing_after,
    sum(copies)::BIGINT AS raw_rows,
    raw_rows - count(*) AS duplicates_before,
    count(*) - (SELECT count(*) FROM cleaned) AS duplicates_after
FROM finished
GROUP BY column_name
