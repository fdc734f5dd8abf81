-- The placement rate of each graduating batch.
SELECT
    batch_year,
    count(*) AS n,
    count(*) FILTER (placed) AS n_placed,
    100 * n_placed / n AS placed_pct
FROM student_roster
WHERE batch_year IS NOT NULL
GROUP BY batch_year
