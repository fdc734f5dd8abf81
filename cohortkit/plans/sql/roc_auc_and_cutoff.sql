-- Each logged model's ROC area, by the rank-sum formula, and its best cutoff.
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
ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY model_name ORDER BY score)
            + (count(*) OVER (PARTITION BY model_name, score) - 1) / 2 AS midrank
    FROM scores
),
areas AS (
    SELECT
        model_name,
        sum(true_label)::BIGINT AS positives,
        count(*) - positives AS negatives,
        (sum(true_label * midrank) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS roc_auc
    FROM ranked
    GROUP BY model_name
),
cutoffs AS (
    SELECT
        model_name,
        score AS threshold,
        tp / positives AS tpr,
        fp / negatives AS fpr,
        tpr - fpr AS youden_j
    FROM thresholds
    WHERE positives > 0 AND negatives > 0
    QUALIFY row_number() OVER (
        PARTITION BY model_name ORDER BY tp * negatives - fp * positives DESC, score DESC
    ) = 1
)
SELECT * FROM areas LEFT JOIN cutoffs USING (model_name)
