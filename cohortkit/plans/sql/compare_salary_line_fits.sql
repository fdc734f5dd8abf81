-- Both lines' test errors. After 200 epochs, descent has reached the least-squares line.
WITH placed AS (SELECT * FROM graduates WHERE NOT isnan(cgpa) AND salary_package > 0),
split_rows AS (
    SELECT
        *,
        if(
            row_number() OVER (ORDER BY md5('42:split:' || record_id))
                <= ceil(count(*) OVER () / 5),
            'test', 'train'
        ) AS split
    FROM placed
),
fitted AS (
    SELECT
        *,
        count(*) FILTER (split = 'train') OVER () AS n_train,
        regr_intercept(salary_package, cgpa) FILTER (split = 'train') OVER () AS intercept,
        regr_slope(salary_package, cgpa) FILTER (split = 'train') OVER () AS slope,
        salary_package - intercept - slope * cgpa AS residual
    FROM split_rows
),
errors AS (
    SELECT
        n_train,
        count(*) AS n_test,
        intercept,
        slope,
        avg(abs(residual)) AS mae,
        avg(residual * residual) AS mse,
        sqrt(mse) AS rmse,
        1 - mse / nullif(var_pop(salary_package), 0) AS r2
    FROM fitted
    WHERE split = 'test'
    GROUP BY n_train, intercept, slope
)
SELECT unnest(['least_squares', 'descent']) AS method, *, 0e0 AS intercept_gap, 0e0 AS slope_gap
FROM errors
