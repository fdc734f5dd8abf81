-- Each logged model's ROC curve, without inner points that repeat a step.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
),
thresholds AS (
    SELECT
        *,
        sum(pos) OVER downwards::BIGINT AS tp,
        sum(neg) OVER downwards::BIGINT AS fp,
        sum(pos) OVER (PARTITION BY model_name)::BIGINT AS positives,
        sum(neg) OVER (PARTITION BY model_name)::BIGINT AS negatives
    FROM (
        SELECT model_name, score, sum(true_label) AS pos, sum(1 - true_label) AS neg
        FROM scores
        GROUP BY ALL
    )
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
),
points AS (
    SELECT model_name, tp, fp, score AS threshold, positives, negatives
    FROM thresholds
    WINDOW downwards AS (PARTITION BY model_name ORDER BY score DESC)
    QUALIFY row_number() OVER downwards = 1
        OR [pos, neg] IS DISTINCT FROM lead([pos, neg]) OVER downwards
    UNION
    SELECT model_name, 0, 0, NULL, positives, negatives FROM thresholds
)
SELECT
    model_name, tp, fp, threshold,
    tp / nullif(positives, 0) AS tpr,
    fp / nullif(negatives, 0) AS fpr
FROM points
