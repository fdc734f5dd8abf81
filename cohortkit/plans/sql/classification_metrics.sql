-- Each logged model's confusion counts and ratios at the cutoff 0.5.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT
    model_name,
    count(*) AS n,
    count(*) FILTER (true_label = 0 AND score <= 0.5) AS tn,
    count(*) FILTER (true_label = 0 AND score > 0.5) AS fp,
    count(*) FILTER (true_label = 1 AND score <= 0.5) AS fn,
    count(*) FILTER (true_label = 1 AND score > 0.5) AS tp,
    (tp + tn) / n AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM scores
GROUP BY model_name
