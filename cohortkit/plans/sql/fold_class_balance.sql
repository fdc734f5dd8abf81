-- The share of placed students in each class-balanced fold, and overall.
WITH folded AS (
    SELECT placement_status, ((row_number() OVER by_class - 1) % 5 + 1)::INTEGER AS fold
    FROM graduates
    WINDOW by_class AS (ORDER BY placement_status, md5('42:fold:' || record_id))
)
SELECT
    fold,
    count(*) AS n,
    sum(placement_status)::BIGINT AS positives,
    avg(placement_status) AS positive_share
FROM folded
GROUP BY ROLLUP (fold)
