-- Each logged model's precision-recall areas and its best-F1 cutoff.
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
    SELECT
        *,
        tp / (tp + fp) AS exactness,
        lag(tp / (tp + fp), 1, 1) OVER (PARTITION BY model_name ORDER BY score DESC) AS before,
        2 * tp / (tp + fp + positives) AS f1
    FROM thresholds
    WHERE positives > 0 AND negatives > 0
),
areas AS (
    SELECT
        model_name,
        sum(pos / positives * (exactness + before) / 2) AS pr_auc,
        sum(pos / positives * exactness) AS average_precision,
        first(score ORDER BY f1 DESC, score) AS threshold,
        first(exactness ORDER BY f1 DESC, score) AS precision,
        first(tp / positives ORDER BY f1 DESC, score) AS recall,
        max(f1) AS best_f1
    FROM points
    GROUP BY model_name
)
SELECT *
FROM (SELECT model_name, count(*) AS n, avg(true_label) AS prevalence FROM scores GROUP BY ALL)
LEFT JOIN areas USING (model_name)
