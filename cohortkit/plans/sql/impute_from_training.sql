-- All graduates, their gaps filled with training medians and commonest training values.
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
filled AS (
    SELECT
        * EXCLUDE (value),
        coalesce(value, median(value) FILTER (split = 'train') OVER per_column) AS value
    FROM cells
    WINDOW per_column AS (PARTITION BY column_name)
),
texts AS (
    SELECT record_id, split, feature, category
    FROM split_rows UNPIVOT INCLUDE NULLS (category FOR feature IN (
        gender, city, branch, specialisation, hostel, history_of_backlogs, college_tier, cgpa_tier
    ))
),
modes AS (
    SELECT feature, category AS commonest
    FROM texts
    WHERE split = 'train' AND category IS NOT NULL
    GROUP BY feature, category
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) = 1
),
worded AS (
    SELECT record_id, split, feature AS column_name, coalesce(category, commonest) AS value
    FROM texts LEFT JOIN modes USING (feature)
)
SELECT *
FROM (
    PIVOT worded ON column_name IN (
        'gender', 'city', 'branch', 'specialisation', 'hostel', 'history_of_backlogs',
        'college_tier', 'cgpa_tier'
    ) USING first(value) GROUP BY record_id, split
) JOIN (
    PIVOT filled ON column_name IN (
        'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
        'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
        'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
        'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly'
    ) USING first(value) GROUP BY record_id
) USING (record_id)
