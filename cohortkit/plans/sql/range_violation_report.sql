-- Impossible values in each raw column that has a rule.
WITH cells AS (
    SELECT column_name, nullif(value::DOUBLE, 'NaN') AS value
    FROM student_records UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        sgpa_sem1, sgpa_sem2, sgpa_sem3, sgpa_sem4, sgpa_sem5, sgpa_sem6, sgpa_sem7, sgpa_sem8,
        cgpa, attendance_percent, internships, projects, workshops, certifications, publications
    ))
)
SELECT
    column_name,
    count(value) AS n_values,
    count(*) FILTER (
        NOT CASE
            WHEN column_name LIKE 'sgpa_sem%' OR column_name = 'cgpa' THEN value BETWEEN 0 AND 10
            WHEN column_name = 'attendance_percent' THEN value BETWEEN 0 AND 100
            WHEN column_name IN (
                'internships', 'projects', 'workshops', 'certifications', 'publications'
            ) THEN value >= 0
            ELSE true
        END
    ) AS n_out_of_range
FROM cells
GROUP BY column_name
