-- Each logged model's precision, recall and F1 at every cutoff.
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
)
SELECT
    model_name,
    tp,
    fp,
    score AS threshold,
    tp / (tp + fp) AS precision,
    tp / nullif(positives, 0) AS recall,
    2 * tp / (tp + fp + positives) AS f1
FROM thresholds
UNION
SELECT model_name, 0, 0, NULL, 1, 0, NULL FROM thresholds
