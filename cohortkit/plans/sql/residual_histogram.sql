-- Each salary model's residuals in 40 equal-width bins.
WITH estimates AS (
    SELECT DISTINCT *, actual_salary - estimated_salary AS residual
    FROM salary_estimates
    WHERE NOT isnan(actual_salary) AND NOT isnan(estimated_salary)
),
bins AS (
    SELECT
        model_name,
        min(residual) - if(count(DISTINCT residual) = 1, 0.5, 0) AS low,
        max(residual) + if(count(DISTINCT residual) = 1, 0.5, 0) AS high,
        unnest(range(40))::INTEGER AS bin
    FROM estimates
    GROUP BY model_name
)
SELECT
    model_name,
    bin,
    low + bin * (high - low) / 40 AS bin_low,
    low + (bin + 1) * (high - low) / 40 AS bin_high,
    count(*) FILTER (least(floor((40 * (residual - low)) / (high - low)), 39) = bin) AS n
FROM bins JOIN estimates USING (model_name)
GROUP BY ALL
