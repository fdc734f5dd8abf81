-- The 60/20/20 split of the modelling file, with equal class shares.
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (
            PARTITION BY placement_status ORDER BY md5('42:split:' || record_id)
        ) AS class_rank,
        count(*) OVER () AS n,
        sum(placement_status) OVER () AS placed,
        (n + 4) // 5 AS n_test,
        (2 * n_test * placed + n) // (2 * n) AS placed_test,
        if(placement_status = 1, placed_test, n_test - placed_test) AS test_quota
    FROM graduates
),
quotas AS (
    SELECT
        *,
        n - n_test AS rest,
        (rest + 3) // 4 AS n_validation,
        (2 * n_validation * (placed - placed_test) + rest) // (2 * rest) AS placed_validation,
        if(placement_status = 1, placed_validation, n_validation - placed_validation) AS next_quota
    FROM ranked
)
SELECT
    record_id,
    placement_status,
    CASE
        WHEN class_rank <= test_quota THEN 'test'
        WHEN class_rank <= test_quota + next_quota THEN 'validation'
        ELSE 'train'
    END AS split
FROM quotas
