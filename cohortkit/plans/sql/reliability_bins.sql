-- Each logged model's mean score and share of positives in ten right-closed bins.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT
    model_name,
    len([edge FOR edge IN range(1, 10) IF edge / 10 < score])::INTEGER AS bin,
    count(*) AS n,
    avg(score) AS mean_score,
    avg(true_label) AS positive_share
FROM scores
GROUP BY 1, 2
