-- The final weekly figures of each logged model.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT
    model_name,
    date_trunc('week', scored_at)::DATE AS week_start,
    count(*) FILTER (true_label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (true_label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (true_label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (true_label = 1 AND score > 0.5) AS tp,
    (tp + tn) / count(*) AS accuracy,
    avg(pow(score - true_label, 2)) AS brier
FROM scores
GROUP BY model_name, week_start
