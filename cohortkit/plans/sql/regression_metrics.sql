-- The errors of each logged salary model.
WITH estimates AS (
    SELECT DISTINCT *, actual_salary - estimated_salary AS residual
    FROM salary_estimates
    WHERE NOT isnan(actual_salary) AND NOT isnan(estimated_salary)
)
SELECT
    model_name,
    count(*) AS n,
    avg(abs(residual)) AS mae,
    avg(residual * residual) AS mse,
    sqrt(mse) AS rmse,
    1 - mse / nullif(var_pop(actual_salary), 0) AS r2
FROM estimates
GROUP BY model_name
