-- The descent in closed form: each epoch closes a fifth of the gap to the best line.
WITH placed AS (SELECT * FROM graduates WHERE NOT isnan(cgpa) AND salary_package > 0),
points AS (
    SELECT
        avg(cgpa) OVER () AS mean,
        stddev_pop(cgpa) OVER () AS deviation,
        (cgpa - mean) / deviation AS x,
        salary_package AS y
    FROM placed
),
epochs AS (
    SELECT *, unnest(range(1, 201))::INTEGER AS epoch
    FROM (SELECT *, avg(y) OVER () AS best0, avg(x * y) OVER () AS best1 FROM points)
),
errors AS (
    SELECT
        *,
        best0 * (1 - pow(0.8, epoch)) AS theta0,
        best1 * (1 - pow(0.8, epoch)) AS theta1,
        theta0 + theta1 * x - y AS error
    FROM epochs
)
SELECT
    epoch,
    theta0,
    theta1,
    avg(error * error) AS mse,
    theta1 / deviation AS slope,
    theta0 - theta1 / deviation * mean AS intercept
FROM errors
GROUP BY ALL
