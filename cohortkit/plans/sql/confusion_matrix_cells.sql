-- Each logged model's confusion matrix, one row per cell.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT
    model_name,
    (cell // 2)::INTEGER AS label,
    (cell % 2)::INTEGER AS prediction,
    count(*) FILTER (2 * true_label + (score > 0.5)::INTEGER = cell) AS n
FROM (SELECT *, unnest(range(4)) AS cell FROM scores)
GROUP BY ALL
