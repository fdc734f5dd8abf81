-- All graduates, filled, scaled and encoded as learned from the stratified training rows.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY placement_status ORDER BY md5('42:split:' || record_id)
        ) AS class_rank,
        count(*) OVER () AS n,
        sum(placement_status) OVER () AS placed,
        (n + 4) // 5 AS n_test,
        (2 * n_test * placed + n) // (2 * n) AS placed_test,
        if(placement_status = 1, placed_test, n_test - placed_test) AS test_quota
    FROM graduates
),
split_rows AS (SELECT *, if(class_rank <= test_quota, 'test', 'train') AS split FROM ranked),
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
),
numbers AS (
    PIVOT scaled ON column_name IN (
        'sgpa_sem1', 'sgpa_sem2', 'sgpa_sem3', 'sgpa_sem4', 'sgpa_sem5', 'sgpa_sem6', 'sgpa_sem7',
        'sgpa_sem8', 'cgpa', 'attendance_percent', 'internships', 'projects', 'workshops',
        'certifications', 'publications', 'aptitude_test_score', 'soft_skills_rating',
        'coding_test_score', 'mock_interview_score', 'extra_curricular', 'is_anomaly'
    ) USING first(value) GROUP BY record_id, split
),
texts AS (
    SELECT record_id, split, feature, category
    FROM split_rows UNPIVOT INCLUDE NULLS (category FOR feature IN (
        gender, city, branch, specialisation, hostel, history_of_backlogs, college_tier, cgpa_tier
    ))
),
vocabularies AS (
    SELECT feature, list(DISTINCT category ORDER BY category NULLS LAST) AS known
    FROM texts
    WHERE split = 'train'
    GROUP BY feature
),
encoded AS (
    SELECT
        record_id,
        feature,
        list_position([
            'gender', 'city', 'branch', 'specialisation', 'hostel', 'history_of_backlogs'
        ], feature) AS block,
        [(value IS NOT DISTINCT FROM category)::INTEGER FOR value IN known] AS flags,
        if(category IS NULL, -1, coalesce(list_position(known, category) - 1, -1)) AS code
    FROM texts JOIN vocabularies USING (feature)
),
categories AS (
    SELECT
        record_id,
        flatten(list(flags ORDER BY block) FILTER (block IS NOT NULL)) AS indicators,
        max(code) FILTER (feature = 'college_tier') AS college_tier,
        max(code) FILTER (feature = 'cgpa_tier') AS cgpa_tier
    FROM encoded
    GROUP BY record_id
)
SELECT *
FROM numbers
JOIN categories USING (record_id)
JOIN (SELECT record_id, placement_status FROM graduates) USING (record_id)
