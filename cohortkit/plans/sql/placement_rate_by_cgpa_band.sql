-- The placement rate in each band of the overall grade.
SELECT
    low || '-' || (low + 1) AS band,
    count(student_id) AS n,
    count(*) FILTER (placed) AS n_placed,
    100 * n_placed / nullif(n, 0) AS placed_pct
FROM range(6, 10) AS bands (low)
LEFT JOIN student_roster ON low = if(cgpa = 10, 9, floor(cgpa))
GROUP BY low
