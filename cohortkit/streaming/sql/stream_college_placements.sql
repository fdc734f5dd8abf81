-- The final figures of each college, from every student's newest report.
WITH newest AS (
    SELECT *
    FROM outcome_reports
    QUALIFY row_number() OVER (
        PARTITION BY student_id ORDER BY reported_at DESC, report_id DESC
    ) = 1
)
SELECT
    college_id,
    count(*) AS n,
    count(*) FILTER (placed) AS n_placed,
    100 * n_placed / n AS placed_pct,
    avg(nullif(salary, 'NaN')) FILTER (placed) AS avg_salary
FROM newest
WHERE college_id IS NOT NULL
GROUP BY college_id
