-- The dashboard's figures and the median salary of every college.
SELECT
    college_id,
    college_name,
    college_tier,
    count(student_id) AS n,
    count(*) FILTER (placed) AS n_placed,
    100 * n_placed / nullif(n, 0) AS placed_pct,
    avg(if(isnan(salary), NULL, salary)) FILTER (placed) AS avg_salary,
    median(if(isnan(salary), NULL, salary)) FILTER (placed) AS median_salary,
    avg(if(isnan(cgpa), NULL, cgpa)) AS avg_cgpa
FROM colleges LEFT JOIN student_roster USING (college_id)
GROUP BY college_id, college_name, college_tier
