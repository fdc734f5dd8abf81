-- Count and percent of each known placement status in the raw export.
SELECT placement_status, n, round_even(10000 * n / sum(n) OVER (), 0) / 100 AS percent
FROM (SELECT placement_status, count(*) AS n FROM student_records GROUP BY ALL)
WHERE placement_status IS NOT NULL
