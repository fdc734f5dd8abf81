-- Each category value's rows and shares in each placement class.
WITH texts AS (
    SELECT placement_status, feature, category
    FROM student_records UNPIVOT (category FOR feature IN (
        gender, city, branch, specialisation, hostel, history_of_backlogs, college_tier, cgpa_tier
    ))
),
counts AS (SELECT *, count(*) AS n FROM texts WHERE placement_status IS NOT NULL GROUP BY ALL)
SELECT
    feature,
    category,
    placement_status,
    coalesce(n, 0) AS n,
    round_even(1000 * coalesce(n, 0) / total, 0) / 1000 AS share
FROM (SELECT feature, category, sum(n) AS total FROM counts GROUP BY ALL)
JOIN (SELECT DISTINCT feature, placement_status FROM counts) USING (feature)
LEFT JOIN counts USING (feature, category, placement_status)
