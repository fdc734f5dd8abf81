-- Each row's shuffled and class-balanced fold.
SELECT
    record_id,
    ((row_number() OVER shuffled - 1) % 5 + 1)::INTEGER AS plain_fold,
    ((row_number() OVER by_class - 1) % 5 + 1)::INTEGER AS stratified_fold
FROM graduates
WINDOW
    shuffled AS (ORDER BY md5('42:fold:' || record_id)),
    by_class AS (ORDER BY placement_status, md5('42:fold:' || record_id))
