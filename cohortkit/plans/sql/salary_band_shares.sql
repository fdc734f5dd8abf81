-- The percent of placed students in each salary band.
WITH placed AS (SELECT salary FROM student_roster WHERE placed)
SELECT
    low || '-' || (low + 2) AS band,
    count(salary) AS n,
    100 * count(salary) / (SELECT nullif(count(*), 0) FROM placed) AS percent
FROM range(0, 12, 2) AS bands (low)
LEFT JOIN placed ON salary >= low AND salary < low + 2
GROUP BY low
