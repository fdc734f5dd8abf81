-- Each raw column's position, type, kind and number of values.
WITH raw AS (
    SELECT
        student_id, college_id, batch_year, gender, city, branch, specialisation, hostel,
        history_of_backlogs, college_tier, cgpa_tier,
        list_filter([COLUMNS([
            'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6',
            'sgpa_sem7', 'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects',
            'workshops', 'certifications', 'publications', 'aptitude_test_score',
            'soft_skills_rating', 'coding_test_score', 'mock_interview_score', 'extra_curricular',
            'is_anomaly', 'placement_status', 'salary_package'
        ])::DOUBLE], lambda x: NOT isnan(x))[1] AS "\0"
    FROM student_records
),
counts AS (
    SELECT column_name, n_values
    FROM (SELECT count(COLUMNS(*)) FROM raw) UNPIVOT (n_values FOR column_name IN (COLUMNS(*)))
),
layout AS (
    SELECT column_name, column_index AS position, data_type
    FROM duckdb_columns()
    WHERE table_name = 'student_records'
)
SELECT
    column_name,
    position,
    if(data_type = 'VARCHAR', 'string', lower(data_type)) AS data_type,
    if(data_type = 'VARCHAR', 'categorical', 'numeric') AS kind,
    (SELECT count(*) FROM raw) AS n_rows,
    n_values
FROM counts JOIN layout USING (column_name)
