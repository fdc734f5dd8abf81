-- Each college's line of salary on grade.
WITH placed AS (SELECT * FROM graduates WHERE NOT isnan(cgpa) AND salary_package > 0)
SELECT
    college_id,
    count(*) AS n,
    if(count(DISTINCT cgpa) > 1, regr_slope(salary_package, cgpa), NULL) AS slope,
    if(count(DISTINCT cgpa) > 1, regr_intercept(salary_package, cgpa), NULL) AS intercept,
    pow(nullif(corr(salary_package, cgpa), 'NaN'), 2) AS r2
FROM placed
WHERE college_id IS NOT NULL
GROUP BY college_id
