-- Mean and deviation of all z-scored cells in each part of the split.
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
    SELECT split, column_name, nullif(value::DOUBLE, 'NaN') AS value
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
scaled AS (
    SELECT
        * EXCLUDE (value),
        coalesce(
            (value - avg(value) FILTER (split = 'train') OVER per_column)
            / coalesce(nullif(stddev_pop(value) FILTER (split = 'train') OVER per_column, 0), 1),
            0
        ) AS value
    FROM filled
    WINDOW per_column AS (PARTITION BY column_name)
)
SELECT split, count(*) AS n_cells, round(avg(value), 4) AS mean, round(stddev_pop(value), 4) AS std
FROM scaled
GROUP BY split
