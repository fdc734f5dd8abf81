-- Each logged model's accuracy, Brier score and ROC area within each college.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
),
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name, college_id ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, college_id, score) - 1) / 2 AS midrank
    FROM scores
    WHERE college_id IS NOT NULL
)
SELECT
    model_name,
    college_id,
    count(*) AS n,
    sum(true_label)::BIGINT AS positives,
    avg(((score > 0.5) = (true_label = 1))::INTEGER) AS accuracy,
    avg(pow(score - true_label, 2)) AS brier,
    (sum(true_label * midrank) - positives * (positives + 1) / 2)
        / nullif(positives * (n - positives), 0) AS roc_auc
FROM ranked
GROUP BY model_name, college_id
