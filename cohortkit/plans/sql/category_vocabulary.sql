-- Every category value with its code among the training values, and its row counts.
WITH split_rows AS (
    SELECT
        *,
        if(
            row_number() OVER (ORDER BY md5('42:split:' || record_id))
                <= ceil(count(*) OVER () / 5),
            'test', 'train'
        ) AS split
    FROM graduates
),
texts AS (
    SELECT split, feature, category
    FROM split_rows UNPIVOT (category FOR feature IN (
        gender, city, branch, specialisation, hostel, history_of_backlogs, college_tier, cgpa_tier
    ))
),
counts AS (
    SELECT
        feature,
        category,
        count(*) FILTER (split = 'train') AS n_train,
        count(*) FILTER (split = 'test') AS n_test
    FROM texts
    GROUP BY ALL
)
SELECT
    feature,
    category,
    if(n_train > 0, row_number() OVER in_order - 1, -1)::INTEGER AS code,
    if(n_train > 0, feature || '_' || category, NULL) AS indicator_name,
    n_train,
    n_test
FROM counts
WINDOW in_order AS (PARTITION BY feature, n_train > 0 ORDER BY category)
