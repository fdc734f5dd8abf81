-- Each logged model's Brier score and log loss.
WITH scores AS (
    SELECT DISTINCT * FROM model_scores WHERE true_label IN (0, 1) AND score BETWEEN 0 AND 1
)
SELECT
    model_name,
    count(*) AS n,
    avg(pow(score - true_label, 2)) AS brier,
    avg(-ln(least(greatest(given, pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM (SELECT *, if(true_label = 1, score, 1 - score) AS given FROM scores)
GROUP BY model_name
