-- The class balance of the modelling file, and its feature columns.
WITH features AS (
    SELECT column_name, column_index
    FROM duckdb_columns()
    WHERE table_name = 'graduates' AND column_name NOT IN (
        'record_id', 'student_id', 'college_id', 'batch_year', 'placement_status', 'salary_package'
    )
)
SELECT
    placement_status,
    n,
    round_even(10000 * n / sum(n) OVER (), 0) / 100 AS percent,
    (SELECT count(*)::INTEGER FROM features) AS feature_count,
    (SELECT string_agg(column_name, ',' ORDER BY column_index) FROM features) AS feature_names
FROM (SELECT placement_status, count(*) AS n FROM graduates GROUP BY ALL)
