-- All graduates' numeric features, scaled to the range of the training rows.
WITH split_rows AS (
    SELECT
        *,
        if(
            row_number() OVER (ORDER BY md5('42:split:' || record_id))
                <= ceil(count(*) OVER () / 5),
            'test', 'train'
        ) AS split
    FROM graduates
),
cells AS (
    SELECT record_id, split, column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM split_rows UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications,
        aptitude_test_score, soft_skills_rating, coding_test_score, mock_interview_score,
        extra_curricular, is_anomaly
    ))
),
ranges AS (
    SELECT column_name, min(value) AS low, max(value) AS high
    FROM cells
    WHERE split = 'train'
    GROUP BY column_name
),
scaled AS (
    SELECT record_id, split, column_name, (value - low) / if(high = low, 1, high - low) AS value
    FROM cells LEFT JOIN ranges USING (column_name)
)
PIVOT scaled ON column_name IN (
    'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
    'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
    'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
    'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly'
) USING first(value) GROUP BY record_id, split
