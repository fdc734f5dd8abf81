-- Students with several raw rows, and how many of those are exact repeats.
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
)
SELECT
    student_id,
    count(*) AS n_rows,
    count(DISTINCT raw) AS n_versions,
    n_rows - n_versions AS n_repeats
FROM raw
GROUP BY student_id
HAVING n_rows > 1
